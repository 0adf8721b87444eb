"""Helpers for starting, awaiting and stopping streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywire.functions.clock import to_interval_string
from tallywire.session import SHUFFLE_PARTITIONS_CONF, is_local, overridden

# Applied unless already set on the session.
_DEFAULT_SETTINGS = {
    # Keep state off-heap, use changelog checkpointing, and skip the lookups needed only to count state rows.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge session windows before the shuffle, so that a hot account does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Cached micro-batches are too short-lived to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# In local mode, Spark's default checkpoint file manager spawns several processes for each rename.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_POLL_SECONDS = 0.25
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Target:
    """A query's output, checkpoint and trigger interval. Without ``every``, it processes available data and stops.

    ``idle_batches`` enables no-data micro-batches, which close windows and fire timers.
    ``settings`` apply to this query only.
    """

    output: str
    checkpoint: str
    every: timedelta | None = None
    idle_batches: bool = True
    settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def under(
        cls, root: str, name: str, trigger_interval: timedelta | None = None
    ) -> "Target":
        """Create a target for the table ``root/name``, with its checkpoint in ``root/checkpoints/name``."""
        return cls(f"{root}/{name}", f"{root}/checkpoints/{name}", trigger_interval)


@dataclass(frozen=True)
class QueryHandle:
    """A started query, a reader for its committed output, and any upstream queries that write its input."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    fed_by: Sequence[StreamingQuery] = ()

    def wait(self) -> None:
        """Wait for the query to terminate, and raise its exception if it failed."""
        await_all([*self.fed_by, self.query])

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.wait()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, target: Target
) -> StreamingQuery:
    """Start ``writer`` with the checkpoint and trigger of ``target``, leaving the session config unchanged."""
    settings = dict(_DEFAULT_SETTINGS)
    if is_local(spark):
        settings |= _LOCAL_SETTINGS
        # Each shuffle partition has its own state store, and adaptive query execution cannot coalesce them.
        settings[SHUFFLE_PARTITIONS_CONF] = str(spark.sparkContext.defaultParallelism)
    trigger = (
        {"processingTime": to_interval_string(target.every)}
        if target.every
        else {"availableNow": True}
    )
    writer = (
        writer.queryName(target.checkpoint)
        .option("checkpointLocation", target.checkpoint)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK:
        defaults = {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }
        with overridden(
            spark,
            {
                **defaults,
                **target.settings,
                _NO_DATA_BATCHES_CONF: str(target.idle_batches).lower(),
            },
        ):
            return writer.start()


def await_all(
    queries: Sequence[StreamingQuery], meanwhile: Callable[[], None] = lambda: None
) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its exception."""
    with stopping(queries):
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            meanwhile()


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop ``queries`` when the context exits."""
    try:
        yield queries
    finally:
        stop_all(queries)


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Stop any ``queries`` that are still active. Unfinished batches are reprocessed on restart."""
    for query in queries:
        if query.isActive:
            query.stop()
