"""Transaction log sources: a Kafka topic, or a Parquet directory containing the same records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallywire.schemas import LOG_RECORD_SCHEMA, TOPIC
from tallywire.sources.tables import to_exact_glob
from tallywire.storage.tables import VersionedTable

StartingOffsets = Literal["earliest", "latest"]

# The columns returned by Spark's Kafka connector.
KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

_LOG_END_SCHEMA = "log_partition bigint, last_offset bigint, last_time timestamp"


class LogSource(Protocol):
    """A streaming source of log records."""

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, offsets_path: str
    ) -> DataFrame:
        """Stream records from ``starting_offsets``. The ``offsets_path`` directory shares the checkpoint's lifetime."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on Kafka or a Kafka-compatible service.

    ``client_settings`` are passed to the Kafka client, for example ``security.protocol`` and
    ``sasl.jaas.config``. If ``fail_on_data_loss`` is False, records deleted by retention are skipped.
    """

    servers: str
    topic: str = TOPIC
    fail_on_data_loss: bool = True
    max_records_per_batch: int | None = None
    max_records_per_task: int = 1_000_000
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def client_options(self) -> dict[str, str]:
        """Return the connector options for connecting to the brokers."""
        settings = {"bootstrap.servers": self.servers, **self.client_settings}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def read_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        """Return the connector's read options. Large partitions are split across multiple tasks."""
        options = {
            **self.client_options(),
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(self.max_records_per_task),
        }
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        """Return the connector's write options: ``acks=all``, plus idempotence so retries preserve ordering."""
        return {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.client_options(),
            "topic": self.topic,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch."""
        return from_kafka(
            spark.read.format("kafka")
            .options(**self.client_options(), subscribe=self.topic)
            .load()
        )

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, offsets_path: str
    ) -> DataFrame:
        """Stream the topic. ``offsets_path`` is unused because the connector persists its own starting offsets."""
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.read_options(starting_offsets))
            .load()
        )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the log record schema."""
    return kafka_df.select(
        col("offset").alias("log_offset"),
        col("partition").cast("bigint").alias("log_partition"),
        col("timestamp").alias("log_time"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class ParquetLog:
    """A log stored as a Parquet file, or as a directory where records are appended as new files.

    ``partitions`` and ``topic`` are only used when publishing.
    """

    path: str
    partitions: int = 16
    topic: str = TOPIC

    layout = LOG_RECORD_SCHEMA

    def from_layout(self, stored_df: DataFrame) -> DataFrame:
        """Convert rows from the storage schema to log records."""
        return stored_df

    def to_layout(self, records_df: DataFrame) -> DataFrame:
        """Convert log records to the storage schema."""
        return records_df

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the log's current records as a batch."""
        return self._records(spark.read)

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and newly appended records."""
        return self._records(spark.readStream)

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, offsets_path: str
    ) -> DataFrame:
        """Stream records from ``starting_offsets``.

        "latest" resolves to the log's end offsets on the first run, which are persisted at ``offsets_path``.
        """
        records_df = self.follow(spark)
        offsets_table = VersionedTable(spark, offsets_path, _LOG_END_SCHEMA)
        if starting_offsets == "earliest":
            return records_df
        if not offsets_table.versions():
            by_partition = self.read(spark).groupBy("log_partition")
            offsets_table.replace(
                by_partition.agg(
                    F.max("log_offset").alias("last_offset"),
                    F.max("log_time").alias("last_time"),
                )
            )
        is_preexisting = (col("log_offset") <= col("last_offset")) & (
            col("log_time") <= col("last_time")
        )
        return (
            records_df.join(offsets_table.read(), "log_partition", "left")
            .where(col("last_offset").isNull() | ~is_preexisting)
            .select(*records_df.columns)
        )

    def _records(self, reader) -> DataFrame:
        return self.from_layout(
            reader.schema(self.layout).parquet(
                to_exact_glob(self.path), recursiveFileLookup=True
            )
        )


class FileBackedKafkaTopic(ParquetLog):
    """A Parquet directory that emulates a Kafka topic, using the Kafka connector's columns."""

    layout = KAFKA_RECORD_SCHEMA

    def from_layout(self, stored_df: DataFrame) -> DataFrame:
        return from_kafka(stored_df)

    def to_layout(self, records_df: DataFrame) -> DataFrame:
        df = records_df.select(
            "msg_key", "msg_value", "topic", "log_partition", "log_offset", "log_time"
        )
        return df.select(
            struct("*").cast(f"struct<{KAFKA_RECORD_SCHEMA}>").alias("record")
        ).select("record.*")


Topic = KafkaTopic | ParquetLog
