"""Unsupervised outlier scoring based on how unlikely a transaction is given the account's other transactions.

Amount, time of day, source system and time since the previous transaction are binned, and each combination
of bins forms a cell. A cell's probability is its frequency among the account's other transactions. For sparse
accounts it is smoothed towards the product of the account's marginal frequencies, which are in turn smoothed
towards the global frequencies. Amount bins widen by a factor of e, so the probability of a bin above the
account's mean bin is scaled down by its relative width.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    create_map,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    nullif,
    signum,
    struct,
    when,
)

from tallywire.functions.amounts import finite_or_null
from tallywire.functions.clock import elapsed_micros, to_micros, utc_hour
from tallywire.operators.anomalies import ACCOUNT_KEYS
from tallywire.operators.skew import find_hot_keys, join_salted
from tallywire.operators.timeline import Timeline, running_max
from tallywire.schemas import EVENT_ORDER, SOURCE_SYSTEMS
from tallywire.storage.folders import materialize

# Smoothing pseudo-counts: the weight of the prior, in transactions, for a single feature and for a cell.
_FEATURE_PRIOR = 5
_CELL_PRIOR = 200

_TIME_GAP_BOUNDS = (
    timedelta(seconds=10),
    timedelta(minutes=2),
    timedelta(minutes=30),
    timedelta(hours=12),
)
# Sentinel above any real bin: the largest double falls in bin 710.
_MISSING_BIN = 1000


def _bin_features() -> dict[str, Column]:
    """Return the bin index expression for each feature. Missing values get their own bin."""
    amount = col("amount")
    time_gap = elapsed_micros("previous_time", "event_time")
    bins = {
        "amount": signum(amount) * ceil(log1p(F.abs(amount))),
        "hour": floor(utc_hour("event_time") / 6),
        "source_system": array_position(
            lit(list(SOURCE_SYSTEMS)), col("source_system")
        ),
        "pace": sum(
            (time_gap > to_micros(bound)).cast("int") for bound in _TIME_GAP_BOUNDS
        ),
    }
    return {
        f"{name}_band": coalesce(bin_index.cast("int"), lit(_MISSING_BIN))
        for name, bin_index in bins.items()
    }


def score_outliers(transactions: DataFrame) -> DataFrame:
    """Return each transaction's ``outlier_score`` in nats and ``rarest_trait``, its rarest feature for the account."""
    df = transactions.select(
        "transaction_id",
        *ACCOUNT_KEYS,
        "source_system",
        finite_or_null().alias("amount"),
        "event_time",
    )
    features = _bin_features()
    timeline = Timeline.of(df, ACCOUNT_KEYS, [*EVENT_ORDER, "source_system"])
    binned_df = (
        timeline.before(previous_time=running_max("event_time"))
        .rows()
        .withColumns(features)
    )
    binned_df = materialize(binned_df.drop("previous_time"))
    join_keys = [*ACCOUNT_KEYS, *features]
    scored_df = join_salted(
        binned_df,
        _score_cells(binned_df, list(features)),
        join_keys,
        "inner",
        find_hot_keys(binned_df, join_keys),
    )
    return scored_df.select(*df.columns, "outlier_score", "rarest_trait")


def _score_cells(binned_df: DataFrame, features: list[str]) -> DataFrame:
    """Compute scores per account and cell. The number of cells is bounded, so window partitions stay small."""
    global_freqs = _compute_bin_frequencies(binned_df, features)

    def leave_one_out_count(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*ACCOUNT_KEYS, *columns)) - 1

    marginal_probs = {
        f"{feature}_chance": (
            leave_one_out_count(feature) + _FEATURE_PRIOR * global_freqs[feature]
        )
        / (leave_one_out_count() + _FEATURE_PRIOR)
        for feature in features
    }
    independent_prob = math.prod(map(col, marginal_probs))
    joint_prob = (col("count") - 1 + _CELL_PRIOR * independent_prob) / (
        col("others") + _CELL_PRIOR
    )
    magnitude_bin = F.abs(nullif("amount_band", lit(_MISSING_BIN)))
    weight = when(magnitude_bin.isNotNull(), col("count"))
    account_window = Window.partitionBy(*ACCOUNT_KEYS)
    width_penalty = greatest(
        magnitude_bin
        - F.sum(magnitude_bin * weight).over(account_window)
        / F.sum(weight).over(account_window),
        lit(0.0),
    )
    candidates = [
        struct(col(name).alias("chance"), lit(name.split("_band")[0]).alias("trait"))
        for name in marginal_probs
    ]
    return (
        binned_df.groupBy(*ACCOUNT_KEYS, *features)
        .count()
        .repartition(*ACCOUNT_KEYS)
        .withColumns({**marginal_probs, "others": leave_one_out_count()})
        .withColumns(
            {
                "outlier_score": width_penalty - ln(joint_prob),
                "rarest_trait": least(*candidates)["trait"],
            }
        )
        .select(*ACCOUNT_KEYS, *features, "outlier_score", "rarest_trait")
    )


def _compute_bin_frequencies(
    binned_df: DataFrame, features: list[str]
) -> dict[str, Column]:
    """Return the global relative frequency of a row's bin for each feature. Collects fewer than 1,500 bins."""
    bin_counts = (
        binned_df.unpivot([], features, "trait", "band")
        .groupBy("trait", "band")
        .count()
        .collect()
    )
    row_count = sum(row["count"] for row in bin_counts) / len(features)

    def lookup_frequency(feature: str) -> Column:
        map_args = [
            lit(item)
            for row in bin_counts
            if row.trait == feature
            for item in (row.band, row["count"] / row_count)
        ]
        return create_map(*map_args)[col(feature)] if map_args else lit(1.0)

    return {feature: lookup_frequency(feature) for feature in features}
