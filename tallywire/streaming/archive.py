"""Archive raw log records beyond the log's retention period and replay the full history."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tallywire.schemas import LOG_RECORD_SCHEMA, LOG_POSITION_COLUMNS
from tallywire.sources.log import StartingOffsets, Topic
from tallywire.storage import folders
from tallywire.storage.tables import AppendTable
from tallywire.streaming.runner import QueryHandle, Target
from tallywire.streaming.sinks import to_commits


@dataclass(frozen=True)
class ArchivedLog:
    """A source for the revenue job that combines a ``live`` log with its archive under ``root``."""

    live: Topic
    root: str

    def start_archiving(
        self, spark: SparkSession, trigger_interval: timedelta | None = None
    ) -> QueryHandle:
        """Append each live record to the archive exactly once, preserving its log position and raw bytes."""
        target = Target.under(self.root, "archive", trigger_interval)
        return to_commits(
            self.live.stream(spark, "earliest", f"{target.checkpoint}_start"), target
        )

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, offsets_path: str
    ) -> DataFrame:
        """Stream each record once, with its source in ``served_from``. Starting at "latest" skips the archive.

        The archive is read up to its last commit as of the first run, which is persisted next to ``offsets_path``.
        All other positions come from the live log, so the archiver can keep running concurrently.
        """
        live_df = self.live.stream(spark, starting_offsets, offsets_path).withColumn(
            "served_from", lit("log")
        )
        if starting_offsets == "latest":
            return live_df
        archive = AppendTable(
            spark, Target.under(self.root, "archive").output, LOG_RECORD_SCHEMA
        )
        cutoff = folders.read_or_create_text(
            spark, f"{offsets_path}_archived.txt", max(archive.commits(), default="")
        )
        is_within_cutoff = col("commit") <= cutoff
        # Only the most recent archived records can overlap the live log; Parquet statistics prune the rest.
        min_live_micros = (
            self.live.read(spark).agg(unix_micros(F.min("log_time"))).first()[0]
        )
        overlap_df = archive.read(with_commit=True).where(
            is_within_cutoff
            & (col("log_time") >= timestamp_micros(lit(min_live_micros).cast("bigint")))
        )
        archived_df = (
            archive.stream(with_commit=True).where(is_within_cutoff).drop("commit")
        )
        unarchived_df = live_df.join(
            overlap_df.select(*LOG_POSITION_COLUMNS),
            list(LOG_POSITION_COLUMNS),
            "left_anti",
        )
        return archived_df.withColumn("served_from", lit("archive")).unionByName(
            unarchived_df
        )
