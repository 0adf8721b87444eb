"""Stateful streaming jobs that maintain account baselines across micro-batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywire.operators.saved_state import get_latest_baselines, parse_saved_state
from tallywire.plans.live import ALERT_COLUMNS
from tallywire.plans.replay import (
    CUTOVER,
    replay_postings_with_restart,
    target,
    resolve_workspace,
)
from tallywire.schemas import ARRIVAL_ORDER
from tallywire.sources.tables import read_table, stream_table
from tallywire.storage.tables import publish
from tallywire.streaming.detectors import (
    RunningMeanDetector,
    SessionMeanDetector,
    EwmaDetector,
    WindowSpikeDetector,
    account_baselines,
)
from tallywire.streaming.runner import Target
from tallywire.streaming.sinks import to_upserts


def _detect_across_restart(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    cutover: datetime,
    table: str,
    rule: SessionMeanDetector | EwmaDetector,
) -> DataFrame:
    root = resolve_workspace(spark, root)
    sink = Target.under(root, table)
    alerts = replay_postings_with_restart(
        spark, data_dir, root, cutover, lambda postings: rule.start(postings, sink)
    )
    return alerts.drop("detected_at")


def stream_account_baselines(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Upsert each account's running count and mean into a table, restarting the stream at ``cutover``."""
    root = resolve_workspace(spark, root)
    sink = Target.under(root, "account_baselines")
    return replay_postings_with_restart(
        spark,
        data_dir,
        root,
        cutover,
        lambda postings: to_upserts(account_baselines(postings), sink, ["account_id"]),
    )


def migrate_saved_baselines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Migrate saved state in either layout to one baseline per account, and quarantine invalid rows."""
    root = resolve_workspace(spark, root)
    state_df = read_table(spark, data_dir, "saved_baselines")
    parsed_df = parse_saved_state(state_df)
    invalid_df = parsed_df.where(col("reason").isNotNull()).select(
        *state_df.columns, "reason"
    )
    publish(invalid_df, f"{root}/quarantined_baselines")
    return publish(get_latest_baselines(parsed_df), f"{root}/migrated_baselines")


def warm_start_anomaly_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Start the alert stream with saved baselines as its initial state, so accounts need not rebuild their history."""
    saved_baselines = get_latest_baselines(
        parse_saved_state(read_table(spark, data_dir, "saved_baselines"))
    )
    postings = stream_table(spark, data_dir, "posted_txns")
    sink = target(spark, root, "warm_alerts")
    return (
        RunningMeanDetector(ARRIVAL_ORDER)
        .start(postings, sink, saved=saved_baselines)
        .result()
        .select(*ALERT_COLUMNS, "prior_count")
    )


def stream_anomalies_idle_reset(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Stream alerts with a restart at ``cutover``, resetting a baseline after 30 minutes without new postings."""
    return _detect_across_restart(
        spark, data_dir, root, cutover, "spell_alerts", SessionMeanDetector()
    )


def stream_anomalies_weighted_mean(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Stream alerts with a restart at ``cutover``, using an exponentially weighted mean that adapts to drift."""
    return _detect_across_restart(
        spark, data_dir, root, cutover, "weighted_alerts", EwmaDetector()
    )


def stream_rollup_spike_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream alerts on finalised window totals to detect bursts of individually normal amounts."""
    postings = stream_table(spark, data_dir, "posted_txns")
    return (
        WindowSpikeDetector()
        .start(postings, target(spark, root, "window_alerts"))
        .result()
        .drop("detected_at")
    )
