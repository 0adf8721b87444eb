"""Health checks for the message log: offset gaps, committed offsets, consumer lag and partition load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    length,
    lit,
    max_by,
    struct,
    when,
)

from tallywire.operators.messages import decode
from tallywire.operators.timeline import Timeline, running_max
from tallywire.storage.folders import materialize

_OFFSETS_PER_BLOCK = 65_536


def find_offset_gaps(
    records: DataFrame, block_size: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find ranges of missing offsets between consecutive records of a log partition.

    Offsets are unique, so ``block_size`` bounds the rows in a block. Each block is reduced to the boundaries
    of its contiguous runs, and only those records are sorted per partition.
    """
    offset = col("log_offset")
    block_window = Window.partitionBy(
        "log_partition", expr(f"log_offset div {block_size:d}")
    ).orderBy(offset)
    run_boundaries = records.select(
        "log_partition",
        "log_offset",
        "log_time",
        (~(offset - lag(offset).over(block_window)).eqNullSafe(1)).alias("opens_run"),
        (~(lead(offset).over(block_window) - offset).eqNullSafe(1)).alias("closes_run"),
    ).where(col("opens_run") | col("closes_run"))
    previous_offset = col("previous.log_offset")
    return (
        Timeline.of(materialize(run_boundaries), ["log_partition"], ["log_offset"])
        .before(previous=running_max(struct("log_offset", "log_time")))
        .rows()
        .where(col("opens_run") & (offset - previous_offset > 1))
        .select(
            "log_partition",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_count"),
            col("previous.log_time").alias("time_before"),
            col("log_time").alias("time_after"),
        )
    )


def get_committed_offsets(saved_offsets: DataFrame) -> DataFrame:
    """Return the last committed batch's ``resume_offset`` per sink and partition, or null if none committed."""
    committed_batch_id = when(col("committed_at").isNotNull(), col("batch_id"))
    return saved_offsets.groupBy("sink_name", "log_partition").agg(
        max_by("next_offset", committed_batch_id).alias("resume_offset")
    )


def get_unconsumed_records(
    records: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Join records to ``committed_offsets`` and keep those from the resume offset on, or all if there is none."""
    resume_offset = col("resume_offset")
    return records.join(committed_offsets, "log_partition", "left").where(
        resume_offset.isNull() | (col("log_offset") >= resume_offset)
    )


def check_committed_offsets(records: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Check whether the committed offset of each sink and partition is still within the log's offset range."""
    sink_names = saved_offsets.agg(collect_set("sink_name")).scalar()
    resume_offset = col("resume_offset")
    status = (
        when(resume_offset.isNull(), "no_position")
        .when(resume_offset < col("first_offset"), "expired")
        .when(resume_offset > col("end_offset"), "beyond_end")
        .otherwise("ok")
    )
    return (
        records.groupBy("log_partition")
        .agg(
            F.min("log_offset").alias("first_offset"),
            (F.max("log_offset") + 1).alias("end_offset"),
        )
        .withColumn("sink_name", sink_names)
        .withColumn("sink_name", explode("sink_name"))
        .join(
            get_committed_offsets(saved_offsets), ["sink_name", "log_partition"], "left"
        )
        .select(
            "sink_name",
            "log_partition",
            resume_offset,
            "first_offset",
            "end_offset",
            status.alias("status"),
        )
    )


def compute_consumer_lag(records: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Extend :func:`check_committed_offsets` with the backlog's record count and oldest log time."""
    keys = ["sink_name", "log_partition"]
    committed_offsets = materialize(check_committed_offsets(records, saved_offsets))
    backlog = (
        get_unconsumed_records(records, committed_offsets)
        .groupBy(*keys)
        .agg(count("*").alias("waiting"), F.min("log_time").alias("oldest_waiting"))
    )
    backlog_records = coalesce("waiting", lit(0)).alias("backlog_records")
    return committed_offsets.join(backlog, keys, "left").select(
        *keys,
        "resume_offset",
        "first_offset",
        "end_offset",
        backlog_records,
        "oldest_waiting",
        "status",
    )


def profile_partition_load(records: DataFrame) -> DataFrame:
    """Report each partition's share of the log, most frequent key and count of key/payload mismatches."""
    key = col("msg_key")
    record_count = col("records")
    with_size = records.withColumn("size", coalesce(length("msg_value"), lit(0)))
    key_stats = (
        decode(with_size, keep=["log_partition", "msg_key", "size"])
        .groupBy("log_partition", key)
        .agg(
            count("*").alias("records"),
            F.sum("size").alias("size"),
            count_if(key != col("account_id").cast("binary")).alias("mismatched"),
        )
    )
    top_key = F.min(
        when(key.isNotNull(), struct((-record_count).alias("rank"), key, record_count))
    )
    return (
        key_stats.groupBy("log_partition")
        .agg(
            F.sum(record_count).alias("record_count"),
            F.sum(record_count).alias("record_share"),
            F.sum("size").alias("payload_bytes"),
            count(key).alias("key_count"),
            F.sum(when(key.isNull(), record_count).otherwise(0)).alias("null_keys"),
            F.hex(top_key["msg_key"]).alias("top_key_hex"),
            coalesce(top_key["records"], lit(0)).alias("top_key_records"),
            F.sum("mismatched").alias("mismatched_keys"),
        )
        .withColumn(
            "record_share", col("record_count") / records.agg(count("*")).scalar()
        )
    )
