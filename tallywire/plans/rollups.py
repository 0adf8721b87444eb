"""Windowed aggregations of postings and late-data analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywire.functions.amounts import finite_or_null
from tallywire.functions.clock import DAY
from tallywire.operators import lateness
from tallywire.operators.restatements import merge_late_rows, publish_rollups
from tallywire.operators.rollups import (
    RollupSpec,
    compute_account_sessions,
    flatten,
    compute_hourly_rollups,
    rollup,
    compute_sliding_revenue,
)
from tallywire.plans.replay import REPLAY_TRIGGER, target, resolve_workspace
from tallywire.sources.deliveries import Deliveries
from tallywire.sources.tables import read_table, stream_table
from tallywire.storage.tables import publish
from tallywire.streaming.runner import stopping
from tallywire.streaming.sinks import to_parquet


def rollup_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill all 2-minute rollups in one batch run, overwriting any existing table."""
    totals = flatten(rollup(read_table(spark, data_dir, "posted_txns")))
    return publish(totals, f"{resolve_workspace(spark, root)}/rollups")


def daily_rollup_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill rollups per UTC day, account and source system, for consumers that only need daily granularity."""
    totals = flatten(
        rollup(read_table(spark, data_dir, "posted_txns"), RollupSpec(window=DAY))
    )
    return publish(totals, f"{resolve_workspace(spark, root)}/daily_rollups")


def stream_rollups_late_drop(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process a backlog one arrival day per micro-batch, dropping rows that fall behind the watermark."""
    root = resolve_workspace(spark, root)
    deliveries = Deliveries.daily(
        read_table(spark, data_dir, "posted_txns"),
        "arrived_at",
        f"{root}/replayed_days",
    )
    # Disable no-data micro-batches: a stream with a backlog never runs them, and they would advance the watermark
    # early. Instead, an empty delivery after the last day closes the remaining windows.
    sink_target = replace(
        target(spark, root, "caught_up_rollups"),
        every=REPLAY_TRIGGER,
        idle_batches=False,
    )
    backlog = deliveries.pending()
    handle = to_parquet(rollup(deliveries.stream()), sink_target)
    with stopping([handle.query]):
        for day in [*backlog, max(backlog, default=0) + 1]:
            deliveries.release(day)
            handle.query.processAllAvailable()
    return flatten(handle.read())


def stream_hourly_from_rollups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate finalised 2-minute rollups into hourly rollups per source system in a single streaming query."""
    hourly_rollups = compute_hourly_rollups(
        stream_table(spark, data_dir, "posted_txns")
    )
    return to_parquet(hourly_rollups, target(spark, root, "hourly_figures")).result()


def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream revenue per source system and currency over a 10-minute window that slides every 2 minutes."""
    sliding_revenue = compute_sliding_revenue(
        stream_table(spark, data_dir, "posted_txns")
    )
    return to_parquet(sliding_revenue, target(spark, root, "sliding_revenue")).result()


def stream_account_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream a summary of each account session once it closes after 30 minutes of inactivity."""
    sessions = compute_account_sessions(stream_table(spark, data_dir, "posted_txns"))
    return to_parquet(sessions, target(spark, root, "account_sessions")).result()


def late_dropped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that the streaming rollup drops as late with a 30-second trigger interval."""
    late_postings = lateness.with_watermark(
        read_table(spark, data_dir, "posted_txns")
    ).where("is_late")
    txn_columns = [
        "transaction_id",
        "account_id",
        "source_system",
        finite_or_null().alias("amount"),
    ]
    return late_postings.select(
        *txn_columns, "event_time", "arrived_at", "window_end", "watermark"
    )


def late_correction_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish rollups of on-time postings, upsert the late ones, and return the totals before and after."""
    postings = lateness.with_watermark(read_table(spark, data_dir, "posted_txns"))
    table = publish_rollups(
        postings.where(~col("is_late")),
        f"{resolve_workspace(spark, root)}/restated_rollups",
    )
    merge_late_rows(table, postings.where("is_late"))
    return table.read()


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and amount that each candidate watermark delay would drop."""
    return lateness.compute_watermark_delay_losses(
        read_table(spark, data_dir, "posted_txns")
    )


def future_dated_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose clock skew closed windows early, with the row count and amount dropped because of each."""
    return lateness.find_clock_skew_losses(read_table(spark, data_dir, "posted_txns"))


def rollup_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the live view's change feed: every version of each 2-minute rollup, by trigger."""
    return lateness.compute_rollup_versions(read_table(spark, data_dir, "posted_txns"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays and out-of-order events per source system and day."""
    return lateness.profile_delays(read_table(spark, data_dir, "posted_txns"))
