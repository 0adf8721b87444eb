"""Streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywire.session import cached
from tallywire.storage.folders import short_lived_scratch
from tallywire.storage.tables import AppendTable, VersionedTable
from tallywire.streaming.runner import QueryHandle, Target, start

BatchHandler = Callable[[DataFrame, int], None]
CommitCheck = Callable[[DataFrame], None]

COMPACT_EVERY = 20


class Sink(Protocol):
    """A destination for the micro-batches of a stream."""

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a micro-batch. Replaying a batch must not expose duplicates to readers."""

    def read(self) -> DataFrame:
        """Return the rows written so far."""


def to_parquet(stream_df: DataFrame, target: Target) -> QueryHandle:
    """Append with Spark's file sink, whose commit log ties the output directory to a single checkpoint."""
    spark = stream_df.sparkSession
    query = start(
        spark,
        stream_df.writeStream.format("parquet").option("path", target.output),
        target,
    )
    return QueryHandle(
        query, lambda: spark.read.schema(stream_df.schema).parquet(target.output)
    )


def to_commits(
    stream_df: DataFrame, target: Target, mode: str = "append"
) -> QueryHandle:
    """Append one directory per batch. Unlike the file sink, this can resume from a checkpoint into an empty table."""
    table = AppendTable(stream_df.sparkSession, target.output, stream_df.schema)
    return QueryHandle(
        for_each_batch(stream_df, target, table.append_batch, mode), table.read
    )


def to_upserts(
    stream_df: DataFrame, target: Target, keys: Sequence[str]
) -> QueryHandle:
    """Upsert the latest row per key of a streaming aggregation. Each batch writes only the groups it changed."""
    table = VersionedTable(
        stream_df.sparkSession, target.output, stream_df.schema, keys, COMPACT_EVERY
    )
    return QueryHandle(
        for_each_batch(stream_df, target, table.upsert, "update"), table.read
    )


def for_each_batch(
    stream_df: DataFrame, target: Target, handle: BatchHandler, mode: str = "append"
) -> StreamingQuery:
    """Call ``handle`` with each micro-batch and its ID. Batches can be replayed, so it must be idempotent."""

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(stream_df.sparkSession):
            handle(batch_df, batch_id)

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup),
        target,
    )


def computed_once(handle: BatchHandler) -> BatchHandler:
    """Cache the batch for a handler that reads it more than once."""

    def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handle(batch_df, batch_id)

    return handle_cached
