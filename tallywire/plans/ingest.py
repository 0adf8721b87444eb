"""Jobs that publish transactions to the log, ingest them from it, and check the feed's data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallywire.operators import feed_health
from tallywire.operators.messages import decode, profile_payload_fields
from tallywire.operators.rollups import flatten
from tallywire.plans.replay import (
    CUTOVER,
    replay_postings_with_restart,
    resolve_workspace,
)
from tallywire.schemas import LOG_POSITION_COLUMNS
from tallywire.sources.csv_exports import unpack_exports
from tallywire.sources.log import ParquetLog
from tallywire.sources.tables import read_table, stream_table
from tallywire.streaming.csv_replay import replay_exports
from tallywire.streaming.dedup import keep_first_arrivals
from tallywire.streaming.intake import IngestionPipeline
from tallywire.streaming.publisher import publish_messages
from tallywire.streaming.runner import Target


def decode_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every log record into a typed transaction; invalid fields and payloads become nulls."""
    return decode(read_table(spark, data_dir, "txn_log"), keep=LOG_POSITION_COLUMNS)


def publish_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the postings as JSON messages keyed by account, and return the messages with their decoded fields."""
    log = ParquetLog(f"{resolve_workspace(spark, root)}/topic")
    publish_messages(
        read_table(spark, data_dir, "posted_txns"), log, delivery="posted_txns"
    )
    message_columns = ["msg_key", "msg_value"]
    return decode(log.read(spark), keep=message_columns).withColumns(
        {name: col(name).cast("string") for name in message_columns}
    )


def _run_log_ingestion(
    spark: SparkSession, data_dir: str, root: str | None
) -> IngestionPipeline:
    pipeline = IngestionPipeline(spark, resolve_workspace(spark, root))
    pipeline.start_validation(stream_table(spark, data_dir, "txn_log")).wait()
    return pipeline


def dead_letter_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the log as a stream and return the rejected records with the reason for each."""
    rejected_df = _run_log_ingestion(spark, data_dir, root).dead_letters.read()
    payload_bytes = length("msg_value").cast("long").alias("payload_bytes")
    return rejected_df.select(
        *LOG_POSITION_COLUMNS, "log_time", payload_bytes, "reason"
    )


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repair recoverable dead-letter records, merge them into the accepted table and return the repaired records."""
    pipeline = _run_log_ingestion(spark, data_dir, root)
    pipeline.redrive()
    return pipeline.repaired().drop("log_time")


def validated_dedup_rollups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the log into 2-minute rollups, excluding invalid messages and duplicate transactions."""
    pipeline = IngestionPipeline(spark, resolve_workspace(spark, root))
    pipeline.start_deduplication(stream_table(spark, data_dir, "txn_log")).wait()
    return flatten(pipeline.start_rollups().result())


def csv_export_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the archived CSV exports into keyed messages and return the decoded transactions."""
    root = resolve_workspace(spark, root)
    unpack_exports(read_table(spark, data_dir, "export_lines"), f"{root}/exports")
    return decode(replay_exports(spark, f"{root}/exports", root).result())


def stream_dedup_transactions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Deduplicate by transaction id, keeping the first arrival; state persists across a restart at ``cutover``."""
    root = resolve_workspace(spark, root)
    target = Target.under(root, "first_arrivals")
    return replay_postings_with_restart(
        spark,
        data_dir,
        root,
        cutover,
        lambda postings_df: keep_first_arrivals(postings_df, target),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in the payloads, and validate each against the event schema."""
    return profile_payload_fields(read_table(spark, data_dir, "txn_log"))


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transaction ids that were sent with conflicting field values."""
    return feed_health.find_conflicting_ids(read_table(spark, data_dir, "posted_txns"))


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, malformed, future-dated and duplicate postings per source system and day."""
    return feed_health.profile_data_quality(read_table(spark, data_dir, "posted_txns"))


def source_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps of more than 30 minutes with no records from a source system."""
    return feed_health.find_feed_gaps(read_table(spark, data_dir, "posted_txns"))
