"""Publishing rows to a topic as keyed JSON messages, preserving per-key order."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallywire.functions.payloads import event_json
from tallywire.operators.skew import with_row_index
from tallywire.schemas import ARRIVAL_ORDER
from tallywire.session import cached
from tallywire.sources.log import ParquetLog, KafkaTopic, Topic
from tallywire.storage import folders
from tallywire.storage.tables import AppendTable, batch_commit_name
from tallywire.streaming.runner import Target
from tallywire.streaming.sinks import for_each_batch

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class MessageSpec:
    """Maps rows to messages: the ``key`` column, the JSON ``value``, and the sort ``order`` with the log time first."""

    key: str = "account_id"
    value: Callable[[], Column] = event_json
    order: tuple[str, ...] = ARRIVAL_ORDER

    def sealed(self) -> list[Column]:
        """Return the key and value columns serialized as UTF-8 bytes."""
        return [
            col(self.key).cast("binary").alias("msg_key"),
            self.value().cast("binary").alias("msg_value"),
        ]


def publish_messages(
    df: DataFrame, log: Topic, delivery: str, spec: MessageSpec = MessageSpec()
) -> None:
    """Publish ``df``, by default posted transactions, to ``log`` and block until all rows are written.

    Writes to a Parquet log are exactly-once per ``delivery``. Writes to Kafka are at-least-once, because a retried
    task resends its messages.
    """
    if isinstance(log, KafkaTopic):
        to_kafka_messages(df, spec).write.format("kafka").options(
            **log.write_options()
        ).save()
        return
    table = AppendTable(df.sparkSession, log.path, log.layout)
    existing_commits = table.commits()
    if delivery in existing_commits:
        return
    end_offsets = _get_end_offsets(table, log, len(existing_commits))
    if table.append(
        log.to_layout(_to_log_records(df, log, spec, end_offsets)), delivery
    ):
        metadata = json.dumps(
            {"delivery": delivery, "ends_before": list(end_offsets.items())}
        )
        folders.write_text(
            df.sparkSession, _end_offsets_path(log, len(existing_commits) + 1), metadata
        )


def start_publishing(
    transactions_df: DataFrame,
    log: Topic,
    feed: str,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Publish each micro-batch as a delivery named after ``feed``. A new checkpoint requires a new feed name."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_messages(batch_df, log, f"{feed}-{batch_id:012d}")

    return for_each_batch(
        transactions_df, Target(feed, checkpoint, trigger_interval), publish_batch
    )


def to_kafka_messages(df: DataFrame, spec: MessageSpec = MessageSpec()) -> DataFrame:
    """Convert rows to the ``key`` and ``value`` columns that the Kafka connector expects.

    Kafka guarantees order only per producer, so all rows of a key must go through one task. Messages with a null
    key need no ordering and are salted across all tasks.
    """
    salt = when(col(spec.key).isNull(), xxhash64(*spec.order))
    sorted_df = df.repartition(spec.key, salt).sortWithinPartitions(*spec.order)
    return sorted_df.select(*spec.sealed()).toDF("key", "value")


@dataclass(frozen=True)
class TopicSink:
    """Publishes the ``fields`` of each batch of the stream named ``feed``, keyed by the column ``key``.

    The fields in ``identity`` uniquely identify a row, so that consumers can deduplicate resent messages.
    """

    spark: SparkSession
    topic: Topic
    feed: str
    key: str
    fields: str
    identity: tuple[str, ...]

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Publish the rows of a micro-batch."""
        field_names = StructType.fromDDL(self.fields).names
        spec = MessageSpec(
            self.key,
            lambda: to_json(struct(*field_names), _JSON_OPTIONS),
            ("sent_at", *self.identity),
        )
        with cached(df.withColumn("sent_at", lit(datetime.now(UTC)))) as timestamped_df:
            # The count also forces evaluation, so streaming state advances even if this batch was already published.
            if timestamped_df.count():
                publish_messages(
                    timestamped_df,
                    self.topic,
                    f"{self.feed}-{batch_commit_name(batch_id)}",
                    spec,
                )

    def read(self) -> DataFrame:
        """Read the ``topic``, ``msg_key`` and fields of the published rows, deduplicated on ``identity``."""
        message = from_json(
            col("msg_value").cast("string"), self.fields, _JSON_OPTIONS
        ).alias("message")
        messages_df = self.topic.read(self.spark).select(
            "topic", col("msg_key").cast("string"), message
        )
        return messages_df.select("topic", "msg_key", "message.*").dropDuplicates(
            list(self.identity)
        )


def _to_log_records(
    df: DataFrame, log: ParquetLog, spec: MessageSpec, end_offsets: Mapping[int, int]
) -> DataFrame:
    """Convert rows to Parquet log records, with each partition's offsets continuing from ``end_offsets``.

    A key always maps to the same partition. Order is defined by the offsets rather than the file layout, so a hot
    partition can still be written by many tasks.
    """
    partitioned_df = df.withColumn(
        "_partition", pmod(xxhash64(spec.key), lit(log.partitions))
    )
    base_offset = lit(
        [end_offsets.get(partition, 0) for partition in range(log.partitions)]
    )[col("_partition")]
    return with_row_index(
        partitioned_df, ["_partition"], spec.order, "_position"
    ).select(
        (col("_position") + base_offset).alias("log_offset"),
        col("_partition").alias("log_partition"),
        col(spec.order[0]).alias("log_time"),
        lit(log.topic).alias("topic"),
        *spec.sealed(),
    )


def _get_end_offsets(
    table: AppendTable, log: ParquetLog, num_commits: int
) -> dict[int, int]:
    """Return each partition's next offset, from the latest commit and the saved end offsets that precede it.

    Falls back to a full scan of the topic only if a crash prevented the offsets file from being written.
    """
    if not num_commits:
        return {}
    if folders.exists(table.spark, _end_offsets_path(log, num_commits)):
        metadata = json.loads(
            folders.read_text(table.spark, _end_offsets_path(log, num_commits))
        )
        end_offsets = dict(metadata["ends_before"])
        scan_df = table.read_commit(metadata["delivery"])
    else:
        end_offsets, scan_df = {}, table.read()
    return end_offsets | dict(
        log.from_layout(scan_df)
        .groupBy("log_partition")
        .agg(F.max("log_offset") + 1)
        .collect()
    )


def _end_offsets_path(log: ParquetLog, num_commits: int) -> str:
    return f"{log.path}/_ends/{num_commits:012d}.json"
