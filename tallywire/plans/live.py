"""Entry points that run the streaming revenue job on the transaction log."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywire.functions.amounts import snap_to_zero
from tallywire.operators.messages import decode
from tallywire.operators.rollups import SESSION_GAP, flatten
from tallywire.plans.replay import (
    CATCH_UP_OPTIONS,
    CUTOVER,
    REPLAY_TRIGGER,
    LogReplay,
    build_backfill_job,
    resolve_workspace,
)
from tallywire.schemas import LOG_POSITION_COLUMNS
from tallywire.sources.csv_exports import unpack_exports
from tallywire.sources.deliveries import Deliveries
from tallywire.sources.log import FileBackedKafkaTopic, ParquetLog, KafkaTopic
from tallywire.sources.tables import read_table, stream_table
from tallywire.storage import folders
from tallywire.storage.tables import AppendTable
from tallywire.streaming.csv_replay import TimedReplay
from tallywire.streaming.detectors import ExpiringMeanDetector, RunningMeanDetector
from tallywire.streaming.job import (
    ALERTS,
    DEAD_LETTERS,
    LIVE_VIEW,
    ROLLUPS,
    JobOptions,
    RevenueJob,
)
from tallywire.streaming.publisher import start_publishing
from tallywire.streaming.runner import await_all, stopping

ALERT_COLUMNS = ("account_id", "transaction_id", "amount", "running_mean_before")

_OUTPUT_COLUMNS = (
    "account_id",
    "window_start",
    "source_system",
    "total_amount",
    "txn_count",
    *ALERT_COLUMNS[1:],
)
_UNBOUNDED_OPTIONS = replace(CATCH_UP_OPTIONS, bounded=False, every=REPLAY_TRIGGER)


def read_finalised_rollups(job: RevenueJob) -> DataFrame:
    """Return the job's rollup table with flattened window columns and without ``batch_timestamp``."""
    return flatten(job.rollups()).drop("batch_timestamp")


def _union_rollups_and_alerts(job: RevenueJob) -> DataFrame:
    rollups_df = read_finalised_rollups(job).select(
        lit(ROLLUPS).alias("output_table"),
        "account_id",
        "window_start",
        "source_system",
        "total_amount",
        "txn_count",
        "aggregation_id",
    )
    alerts_df = job.alerts().select(lit(ALERTS).alias("output_table"), *ALERT_COLUMNS)
    return rollups_df.unionByName(alerts_df, allowMissingColumns=True)


def _remove_float_noise(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: snap_to_zero(name) for name in ("total_amount", "running_mean_before")}
    )


def _create_replay_topic(
    spark: SparkSession, data_dir: str, root: str
) -> FileBackedKafkaTopic:
    """Return a file-backed topic that serves the recorded log in the Kafka source schema."""
    topic = FileBackedKafkaTopic(f"{root}/topics/input")
    topic_table = AppendTable(spark, topic.path, topic.layout)
    if not topic_table.commits():
        topic_table.append(
            topic.to_layout(read_table(spark, data_dir, "txn_log")), "recorded"
        )
    return topic


def rollups_and_alerts_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill rollups and alerts from the log concurrently and return the union of both tables."""
    job = build_backfill_job(spark, data_dir, root)
    job.run()
    return _union_rollups_and_alerts(job)


def publish_then_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: stream the postings to a log, then run the revenue job on that log."""
    root = resolve_workspace(spark, root)
    log = ParquetLog(folders.create(spark, f"{root}/topic"))
    postings_df = stream_table(spark, data_dir, "posted_txns")
    await_all(
        [
            start_publishing(
                postings_df, log, "posted_txns", f"{root}/checkpoints/publisher"
            )
        ]
    )
    job = RevenueJob(spark, log, root, CATCH_UP_OPTIONS)
    job.run()
    return _union_rollups_and_alerts(job)


def stream_windowed_rollups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the log into finalised 2-minute rollups per account and source system."""
    job = build_backfill_job(spark, data_dir, root)
    job.run([ROLLUPS])
    return read_finalised_rollups(job)


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the log into alerts for amounts above four times the account's running mean."""
    job = build_backfill_job(spark, data_dir, root)
    job.run([ALERTS])
    return job.alerts().select(*ALERT_COLUMNS, "is_anomaly")


def stream_baseline_trace(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the log and emit every amount with its anomaly flag and prior baseline, to audit the live alerts."""
    job = build_backfill_job(
        spark, data_dir, root, detector=RunningMeanDetector(trace=True)
    )
    job.run([ALERTS])
    return job.alerts().select(*ALERT_COLUMNS, "prior_count", "is_anomaly")


def stream_live_rollup_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Upsert the latest 2-minute rollups, including open windows, across two deliveries of the log."""
    job = LogReplay(spark, data_dir, root, cutover).deliver_all([LIVE_VIEW])
    return job.live_rollups().drop("batch_timestamp")


def wall_clock_state_expiry(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
    expire_after: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return alerts computed from baselines with a processing-time TTL of ``expire_after`` (30 minutes by default).

    The log is replayed in three deliveries, the second covering the last ``expire_after`` before ``cutover``,
    and the job's clock is set to each delivery's simulated processing time. Accounts in the second delivery keep
    their state; all other baselines are reset after ``cutover``, as ``prior_count`` shows.
    """
    replay = LogReplay(spark, data_dir, root, cutover - expire_after, cutover)
    for delivery_number, now in enumerate(
        [cutover - expire_after, cutover, cutover + expire_after / 2], start=1
    ):
        job = replay.deliver(
            delivery_number,
            [ALERTS],
            detector=ExpiringMeanDetector(expire_after, now=now),
        )
    return job.alerts().select(*ALERT_COLUMNS, "prior_count", "is_anomaly")


def live_broker_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    broker: KafkaTopic | None = None,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Run the rollup and alert queries on a processing-time trigger and return both tables once the job stops.

    With a ``broker``, the job consumes that topic indefinitely using ``options``. Without one, it replays
    the recorded log from a file-backed topic with a short trigger interval and stops once the queries
    are idle.
    """
    root = resolve_workspace(spark, root)
    if not broker:
        options = replace(options, start="earliest", every=REPLAY_TRIGGER)
    job = RevenueJob(
        spark, broker or _create_replay_topic(spark, data_dir, root), root, options
    )
    await_completion = job.wait if broker else job.catch_up
    with stopping(job.start()):
        await_completion()
    return _union_rollups_and_alerts(job)


def topic_to_topic_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    broker: KafkaTopic | None = None,
) -> DataFrame:
    """Consume one topic, publish its rollups and alerts to two output topics, and return the messages in both.

    With a ``broker``, all three topics are on its cluster. Otherwise file-backed topics are used.
    """
    root = resolve_workspace(spark, root)
    output_topics = {
        name: replace(
            broker
            or FileBackedKafkaTopic(folders.create(spark, f"{root}/topics/{name}")),
            topic=name,
        )
        for name in (ROLLUPS, ALERTS)
    }
    job = RevenueJob(
        spark,
        broker or _create_replay_topic(spark, data_dir, root),
        root,
        replace(CATCH_UP_OPTIONS, topics=output_topics),
    )
    job.run()
    messages_df = job.rollups().unionByName(job.alerts(), allowMissingColumns=True)
    return _remove_float_noise(messages_df).select(
        "topic", "msg_key", *_OUTPUT_COLUMNS, *LOG_POSITION_COLUMNS
    )


def timed_replay_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pause: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Replay the CSV exports into the running job in timed batches, and return its rollups, alerts and dead letters."""
    root = resolve_workspace(spark, root)
    unpack_exports(read_table(spark, data_dir, "export_lines"), f"{root}/exports")
    log = ParquetLog(folders.create(spark, f"{root}/topic"))
    job = RevenueJob(spark, log, root, replace(_UNBOUNDED_OPTIONS, dead_letters=True))
    with stopping(job.start()):
        TimedReplay(
            f"{root}/exports", f"{root}/replay", instalments=3, pause=pause
        ).publish(spark, log)
        job.catch_up()
    rejected_df = decode(job.table(DEAD_LETTERS).read(), keep=["reason"]).select(
        lit(DEAD_LETTERS).alias("output_table"),
        "account_id",
        "transaction_id",
        "amount",
        "reason",
    )
    output_df = _remove_float_noise(_union_rollups_and_alerts(job)).unionByName(
        rejected_df, allowMissingColumns=True
    )
    return output_df.select("output_table", *_OUTPUT_COLUMNS, "reason")


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the rollup and alert queries with one micro-batch per day of the log, and return each batch's metrics."""
    root = resolve_workspace(spark, root)
    daily_deliveries = Deliveries.daily(
        read_table(spark, data_dir, "txn_log"), "log_time", f"{root}/replayed_days"
    )
    job = RevenueJob(
        spark,
        ParquetLog(daily_deliveries.inbox),
        root,
        replace(_UNBOUNDED_OPTIONS, idle_batches=False, metrics=True),
    )
    with stopping(job.start()):
        for day in daily_deliveries.pending():
            daily_deliveries.release(day)
            job.catch_up()
    return (
        job.metrics.read().where(col("input_rows") > 0).drop("batch_id", "duration_ms")
    )
