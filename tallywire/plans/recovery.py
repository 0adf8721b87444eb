"""Restart, crash recovery and redeployment scenarios for the revenue job, run on a recorded log."""

import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, when

from tallywire.functions.clock import DAY
from tallywire.operators.controls import (
    compute_account_control_totals,
    validate_published_totals,
    compute_daily_control_totals,
    summarize_record_outcomes,
    compute_table_control_totals,
)
from tallywire.operators.messages import decode
from tallywire.operators.rollups import DEFAULT_ROLLUP_SPEC, RollupSpec
from tallywire.plans.live import ALERT_COLUMNS, read_finalised_rollups
from tallywire.plans.replay import CUTOVER, LogReplay
from tallywire.schemas import LOG_POSITION_COLUMNS
from tallywire.sources.log import ParquetLog
from tallywire.sources.tables import read_table
from tallywire.storage.compaction import compact_rollups
from tallywire.storage.marked_table import read_committed
from tallywire.storage.tables import batch_commit_name
from tallywire.streaming.archive import ArchivedLog
from tallywire.streaming.job import ALERTS, ROLLUPS, RevenueJob
from tallywire.streaming.layout import IncompatibleCheckpointError
from tallywire.streaming.runner import Target, stopping
from tallywire.streaming.sinks import to_commits

log = logging.getLogger(__name__)

_INJECTED_FAILURE_MESSAGE = "crash drill: stopping between write and commit"


def restart_rollups(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Restart the rollup stream at ``cutover``. Open windows resume from the checkpoint; closed ones stay closed."""
    return read_finalised_rollups(
        LogReplay(spark, data_dir, root, cutover).deliver_all([ROLLUPS])
    )


def open_windows_at_stop(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Stop the rollup stream at ``cutover`` and return the unpublished totals that a fresh start would lose."""
    return (
        LogReplay(spark, data_dir, root, cutover).deliver(1, [ROLLUPS]).open_windows()
    )


def restart_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Restart the alert stream at ``cutover``; ``run_no`` identifies the run that wrote each alert."""
    table = (
        LogReplay(spark, data_dir, root, cutover).deliver_all([ALERTS]).table(ALERTS)
    )
    run_no = when(col("commit") == batch_commit_name(0), 1).otherwise(2)
    return table.read(with_commit=True).select(*ALERT_COLUMNS, run_no.alias("run_no"))


def crash_before_commit(job: RevenueJob) -> None:
    """Inject a failure between write and commit in each query's next micro-batch, regardless of its row count.

    Raises ``RuntimeError`` if a query finishes without failing.
    """

    def inject_failure(written_df: DataFrame) -> None:
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with stopping(job.start(before_commit=inject_failure)) as queries:
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as exc:
                if _INJECTED_FAILURE_MESSAGE not in str(exc):
                    raise
                log.info("%s: crashed as planned", query.name)
            else:
                raise RuntimeError(f"{query.name} had no batch in which to crash")


def crash_recovery_exactly_once(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Crash each query between write and commit, restart, and return per-account control totals for both tables."""
    replay = LogReplay(spark, data_dir, root, cutover)
    replay.deliver(1)
    replay.deliveries.release(2)
    crash_before_commit(replay.job())
    job = replay.job()
    job.run()
    return compute_account_control_totals(
        job.rollups(), ROLLUPS, col("txn_count"), "total_amount"
    ).unionByName(
        compute_account_control_totals(job.alerts(), ALERTS, lit(1), "amount")
    )


def fresh_start_from_latest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
    downtime: timedelta = timedelta(days=2),
) -> DataFrame:
    """After ``downtime``, start fresh from the latest offsets at ``cutover`` and return the new alert table."""
    replay = LogReplay(spark, data_dir, root, cutover - downtime, cutover)
    replay.deliver(1)
    replay.deliveries.release(2)
    job = replay.job(fresh_start=True, start="latest")
    replay.deliveries.release(3)
    job.run()
    return job.alerts().select(*ALERT_COLUMNS)


def clear_output_keep_state(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Restart at ``cutover`` with empty output tables and the existing checkpoint, and return the new alert table."""
    replay = LogReplay(spark, data_dir, root, cutover)
    replay.deliver(1)
    return replay.deliver(2, clear_output=True).alerts().select(*ALERT_COLUMNS)


def version_bump_currency_rollups(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """At ``cutover``, deploy a rollup split by currency and rebuild it under a new checkpoint version."""
    currency_spec = RollupSpec(keys=(*DEFAULT_ROLLUP_SPEC.keys, "currency"))
    replay = LogReplay(spark, data_dir, root, cutover)
    replay.deliver(1, [ROLLUPS])
    try:
        job = replay.deliver(2, [ROLLUPS], rollup=currency_spec)
    except IncompatibleCheckpointError as exc:
        log.info("%s", exc)
        job = replay.deliver(
            2, [ROLLUPS], rollup=currency_spec, checkpoint_version="v3"
        )
    return read_finalised_rollups(job).drop("aggregation_id")


def compact_rollup_table(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Compact the output of :func:`restart_rollups` by date and return daily control totals."""
    replay = LogReplay(spark, data_dir, root, cutover)
    rollups = replay.deliver_all([ROLLUPS]).rollups()
    return compute_daily_control_totals(
        compact_rollups(rollups, f"{replay.root}/compacted_rollups")
    )


def log_control_totals(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Summarize record outcomes for :func:`restart_rollups`, and fail if the published totals do not reconcile."""
    job = LogReplay(spark, data_dir, root, cutover).deliver_all([ROLLUPS])
    outcomes = summarize_record_outcomes(
        decode(read_table(spark, data_dir, "txn_log"), keep=["log_time"]), cutover
    )
    validate_published_totals(outcomes, job.rollups())
    return outcomes.drop("magnitude")


def object_store_tables_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Return control totals read from the fixed table paths before a fresh start, during its first batch, and after."""
    replay = LogReplay(spark, data_dir, root, cutover)

    def snapshot_totals(stage: str) -> DataFrame:
        rollups, alerts = (
            read_committed(spark, f"{replay.root}/{table}")
            for table in (ROLLUPS, ALERTS)
        )
        totals = compute_table_control_totals(
            rollups, ROLLUPS, col("txn_count"), "total_amount"
        ).union(compute_table_control_totals(alerts, ALERTS, lit(1), "amount"))
        return totals.select(lit(stage).alias("stage"), "*")

    replay.deliver(1, fixed_paths=True)
    snapshots = [snapshot_totals("first")]
    fresh_job = replay.job(fixed_paths=True, fresh_start=True, start="latest")
    replay.deliveries.release(2)
    crash_before_commit(fresh_job)
    snapshots.append(snapshot_totals("pending"))
    fresh_job.run()
    return reduce(DataFrame.union, [*snapshots, snapshot_totals("second")])


def archive_and_replay_log(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Archive the log up to a day after ``cutover``, expire records before ``cutover``, and replay the full history."""
    replay = LogReplay(spark, data_dir, root, cutover - 2 * DAY, cutover, cutover + DAY)
    deliveries = replay.deliveries
    archived_log = ArchivedLog(ParquetLog(replay.deliveries.inbox), replay.root)
    for delivery_numbers in ([1], [2, 3]):
        for delivery_number in delivery_numbers:
            deliveries.release(delivery_number)
        archived_log.start_archiving(spark).wait()
    deliveries.release(4)
    for delivery_number in (1, 2):
        deliveries.expire(delivery_number)
    sink_target = Target.under(replay.root, "replayed_records")
    digests = [
        F.hex("msg_key").alias("key_hex"),
        sha2("msg_value", 256).alias("value_sha256"),
    ]
    records = archived_log.stream(spark, "earliest", f"{sink_target.checkpoint}_start")
    return to_commits(
        records.select(
            *LOG_POSITION_COLUMNS, "log_time", "topic", *digests, "served_from"
        ),
        sink_target,
    ).result()
