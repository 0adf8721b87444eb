"""Derive labels from analyst reviews and backtest anomaly rule parameters against them."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
)

from tallywire.operators.anomalies import (
    AnomalyRule,
    build_account_timeline,
    filter_valid_transactions,
)
from tallywire.operators.skew import find_hot_keys, join_salted


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_spurious`` value for each reviewed transaction ID as ``label``."""
    labeled_reviews = reviews.where(
        col("transaction_id").isNotNull() & col("is_spurious").isNotNull()
    )
    latest_label = max_by("is_spurious", struct("reviewed_at", "review_id"))
    return labeled_reviews.groupBy("transaction_id").agg(latest_label.alias("label"))


def backtest_rules(
    transactions: DataFrame,
    reviews: DataFrame,
    min_history_values: Sequence[int] = (3, 5, 10),
    multipliers: Sequence[int] = (2, 3, 4, 6, 8),
) -> DataFrame:
    """Compute alert counts, precision and recall for every combination of the two parameters in one pass."""
    with_history = build_account_timeline(
        filter_valid_transactions(transactions)
    ).rows()
    label = col("label")

    def aggregate_metrics(rule: AnomalyRule) -> Column:
        is_flagged = rule.flags()
        return struct(
            lit(rule.min_history).alias("min_history"),
            lit(rule.multiplier).alias("multiplier"),
            count_if(is_flagged).alias("flagged_count"),
            count_if(is_flagged & label).alias("true_alerts"),
            count_if(is_flagged & ~label).alias("false_alerts"),
            count_if(~is_flagged & label).alias("missed"),
        )

    rule_metrics = [
        aggregate_metrics(AnomalyRule(*params))
        for params in product(min_history_values, multipliers)
    ]
    join_keys = ["transaction_id"]
    true_positives = col("true_alerts")
    return (
        join_salted(
            with_history,
            get_latest_labels(reviews),
            join_keys,
            "left",
            find_hot_keys(transactions, join_keys),
        )
        .agg(array(*rule_metrics).alias("scorecards"))
        .select(inline("scorecards"))
        .withColumn(
            "alert_precision",
            try_divide(true_positives, true_positives + col("false_alerts")),
        )
        .withColumn(
            "alert_recall", try_divide(true_positives, true_positives + col("missed"))
        )
    )
