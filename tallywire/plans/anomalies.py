"""Batch jobs that apply the anomaly rule and its variants to stored postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from tallywire.functions.amounts import finite_or_null, snap_to_zero
from tallywire.operators import anomalies, baselines
from tallywire.operators.anomalies import (
    DEFAULT_ANOMALY_RULE,
    to_anomaly_flag,
    find_anomalies,
    filter_valid_transactions,
)
from tallywire.operators.lateness import drop_late_rows
from tallywire.operators.reviews import backtest_rules
from tallywire.operators.unmasked import detect_anomalies_excluding_flagged
from tallywire.plans.live import ALERT_COLUMNS
from tallywire.plans.replay import resolve_workspace
from tallywire.schemas import ARRIVAL_ORDER
from tallywire.sources.events import as_transactions
from tallywire.sources.tables import read_table
from tallywire.storage.folders import materialize
from tallywire.storage.tables import publish


def anomaly_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the alert table in event-time order in one batch run, overwriting any existing table."""
    alerts = find_anomalies(read_table(spark, data_dir, "posted_txns")).select(
        *ALERT_COLUMNS,
        "event_time",
        to_anomaly_flag(lit(True)),
        current_timestamp().alias("detected_at"),
    )
    return publish(alerts, f"{resolve_workspace(spark, root)}/alerts").drop(
        "detected_at"
    )


def baseline_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with the baseline it was evaluated against, to explain why it was or was not flagged."""
    postings = read_table(spark, data_dir, "posted_txns").where(
        col("event_time").isNotNull()
    )
    history = anomalies.build_account_timeline(
        postings.withColumn("amount", finite_or_null())
    ).rows()
    return history.withColumn(
        "running_mean_before", snap_to_zero("running_mean_before")
    ).select(
        *ALERT_COLUMNS,
        "event_time",
        "prior_count",
        to_anomaly_flag(DEFAULT_ANOMALY_RULE.flags()),
    )


def events_dataset_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the anomaly rule on a generic event table, mapping users to accounts and values to amounts."""
    transactions = as_transactions(read_table(spark, data_dir, "events"))
    alerts = find_anomalies(
        transactions, order=["event_time", "event_id", "amount", "source_system"]
    )
    return alerts.select(*ALERT_COLUMNS, "source_system", "event_time")


def anomalies_excluding_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers against a baseline that excludes earlier flagged amounts, so one spike cannot mask the next."""
    return detect_anomalies_excluding_flagged(
        read_table(spark, data_dir, "posted_txns")
    )


def anomalies_without_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in arrival order, after dropping postings over 3 minutes behind the latest event time seen."""
    postings = filter_valid_transactions(
        read_table(spark, data_dir, "posted_txns")
    ).select("account_id", *ARRIVAL_ORDER)
    on_time_df = materialize(drop_late_rows(postings))
    return find_anomalies(on_time_df, ARRIVAL_ORDER).select(
        *ALERT_COLUMNS, "event_time"
    )


def anomaly_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings flagged differently by the live stream (arrival order) and a backfill (event-time order)."""
    return anomalies.find_ordering_mismatches(
        read_table(spark, data_dir, "posted_txns")
    )


def anomaly_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule's minimum history and multiplier against analyst review labels."""
    return backtest_rules(
        read_table(spark, data_dir, "posted_txns"),
        read_table(spark, data_dir, "txn_reviews"),
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's alerts into incidents with a 30-minute gap, so that a burst pages only once."""
    return anomalies.group_into_incidents(read_table(spark, data_dir, "posted_txns"))


def rollups_net_of_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each 2-minute total into revenue from unflagged and flagged postings."""
    return anomalies.split_totals_by_anomaly(read_table(spark, data_dir, "posted_txns"))


def anomalies_trailing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers against the account's trailing 24-hour window instead of its full history."""
    return baselines.find_trailing_anomalies(read_table(spark, data_dir, "posted_txns"))


def anomalies_median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts far above or below the account's median, a baseline that is robust to spikes."""
    return baselines.find_median_outliers(read_table(spark, data_dir, "posted_txns"))


def converged_clean_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's mean absolute amount, iteratively trimming values above four times that mean."""
    return baselines.compute_trimmed_baselines(
        read_table(spark, data_dir, "posted_txns")
    )
