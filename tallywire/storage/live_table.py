"""The latest totals for every window, updated incrementally at a cost independent of table size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tallywire.functions.clock import to_micros
from tallywire.functions.joins import null_safe_join
from tallywire.operators.rollups import RollupSpec
from tallywire.session import cached
from tallywire.storage.tables import (
    AppendTable,
    Schema,
    VersionedTable,
    batch_commit_name,
)


class LiveTable:
    """A rollup table that upserts open windows into ``open`` and appends finalized ones to ``closed`` exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, spec: RollupSpec
    ):
        self._spec = spec
        self._open = VersionedTable(spark, f"{path}/open", schema)
        self._closed = AppendTable(spark, f"{path}/closed", schema)

    def append_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge the groups updated by a micro-batch."""
        versions = self._open.versions()
        if not versions:
            self._open.replace(updates_df, batch_id)
            return
        with cached(updates_df):
            if not updates_df.count() or batch_id <= versions[-1]:
                return
            previous_df = self._open.read()
            keys = self._spec.group
            merged_df = null_safe_join(
                previous_df, updates_df.select(*keys), keys, "left_anti"
            ).unionByName(updates_df)
            # From the next batch on, Spark drops late rows using the watermark set by the earlier batches.
            max_start = previous_df.agg(unix_micros(F.max("window_start"))).first()[0]
            if max_start is not None:
                is_final = col("window_end") <= timestamp_micros(
                    lit(max_start - to_micros(self._spec.lateness))
                )
                self._closed.append_batch(merged_df.where(is_final), batch_id)
                merged_df = merged_df.where(~is_final)
            self._open.replace(merged_df, batch_id)

    def read(self) -> DataFrame:
        """Return one row per group, as of the last fully committed batch."""
        last_batch_id = max(self._open.versions(), default=0)
        closed_df = self._closed.read(with_commit=True).where(
            col("commit") <= batch_commit_name(last_batch_id)
        )
        return closed_df.drop("commit").unionByName(
            self._open.read(before=last_batch_id + 1)
        )
