"""Jobs that check log health and consumer offsets, and resume from committed offsets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywire.operators import log_health
from tallywire.operators.messages import decode
from tallywire.operators.rollups import flatten, rollup
from tallywire.plans.replay import resolve_workspace
from tallywire.sources.tables import read_table, stream_table
from tallywire.storage.tables import publish
from tallywire.streaming.job import CHECKPOINT_NAMES, ROLLUPS
from tallywire.streaming.runner import Target
from tallywire.streaming.sinks import to_parquet

log = logging.getLogger(__name__)


class DataLoss(RuntimeError):
    """Raised when a committed offset is outside the log's retained offset range."""


def resume_from_saved_offsets(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Resume the rollup from a stopped run's committed offsets, reprocessing its uncommitted batch.

    The offsets and their status are saved as ``resume_positions``. Offsets outside the retained range
    log a warning, or raise :class:`DataLoss` if ``fail_on_data_loss`` is set.
    """
    root = resolve_workspace(spark, root)
    saved_offsets_df = read_table(spark, data_dir, "saved_offsets").where(
        col("sink_name") == CHECKPOINT_NAMES[ROLLUPS]
    )
    report_path = f"{root}/resume_positions"
    resume_offsets_df = publish(
        log_health.check_committed_offsets(
            read_table(spark, data_dir, "txn_log"), saved_offsets_df
        ),
        report_path,
    )
    if out_of_range_count := resume_offsets_df.where(
        col("status").isin("expired", "beyond_end")
    ).count():
        message = f"{out_of_range_count} partitions resume outside the kept records; see {report_path}"
        if fail_on_data_loss:
            raise DataLoss(message)
        log.warning(message)
    unconsumed_df = log_health.get_unconsumed_records(
        stream_table(spark, data_dir, "txn_log"), resume_offsets_df
    )
    rollups_df = to_parquet(
        rollup(decode(unconsumed_df)), Target.under(root, "resumed_rollups")
    ).result()
    return flatten(rollups_df).drop("aggregation_id")


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in the log that a consumer tolerating data loss would silently skip."""
    return log_health.find_offset_gaps(read_table(spark, data_dir, "txn_log"))


def sink_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per sink and partition, and whether the committed offset is within the retained range."""
    return log_health.compute_consumer_lag(
        read_table(spark, data_dir, "txn_log"),
        read_table(spark, data_dir, "saved_offsets"),
    )


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew from keying the log by account, and whether message keys match their payloads."""
    return log_health.profile_partition_load(read_table(spark, data_dir, "txn_log"))
