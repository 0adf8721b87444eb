"""Adapter from a generic event table to the transaction schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

# Account ids are "ACC-" followed by a number zero-padded to at least four digits.
ACCOUNT_FORMAT = "ACC-%04d"


def as_transactions(events: DataFrame) -> DataFrame:
    """Map users to accounts and values to amounts. ``event_id`` is retained because it sorts numerically."""
    user_id = col("user_id")
    return events.select(
        "event_id",
        col("event_id").cast("string").alias("transaction_id"),
        when(user_id.isNotNull(), format_string(ACCOUNT_FORMAT, user_id)).alias(
            "account_id"
        ),
        col("event_type").alias("source_system"),
        col("value").alias("amount"),
        col("ts").alias("event_time"),
    )
