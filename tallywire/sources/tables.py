"""Readers for the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from tallywire.schemas import LOG_RECORD_SCHEMA, POSTED_TRANSACTION_SCHEMA

TABLE_SCHEMAS = {
    "posted_txns": POSTED_TRANSACTION_SCHEMA,
    "txn_log": LOG_RECORD_SCHEMA,
    "export_lines": "file_name string, line_no bigint, line_text string",
    "saved_offsets": (
        "log_partition bigint, sink_name string, batch_id bigint, next_offset bigint, committed_at timestamp"
    ),
    "saved_baselines": "account_id string, checkpoint_version string, saved_at timestamp, state_tuple string",
    "txn_reviews": "review_id bigint, transaction_id string, is_spurious boolean, reviewed_at timestamp",
    # ``ts`` is stored without a time zone; declaring it as a timestamp reads it as UTC.
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table: all existing data in the first micro-batch, then new files as they arrive."""
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
        to_exact_glob(table_path(data_dir, table_name))
    )


def to_exact_glob(path: str) -> str:
    """Return a glob matching only ``path``. Spark can stream a non-glob path only if it is a directory."""
    parent_dir, separator, name = re.sub(
        r"([\\*?\[\]{},])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}"
