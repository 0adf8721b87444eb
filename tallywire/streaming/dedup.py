"""Deduplicate a stream by transaction id, keeping the first arrival however late a duplicate arrives.

``dropDuplicates`` keeps an arbitrary row within a batch and shuffles all duplicates of an id to one task. Here
the only state is a running count per id, and an id is new when its count in the batch equals its running count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tallywire.storage.tables import AppendTable
from tallywire.streaming.runner import QueryHandle, Target
from tallywire.streaming.sinks import for_each_batch
from tallywire.streaming.stateful import union_with_state

FIRST_ARRIVAL_ORDER = (
    "arrived_at",
    "event_time",
    "amount",
    "account_id",
    "source_system",
    "currency",
)


def with_occurrence_count(stream_df: DataFrame) -> DataFrame:
    """Union the stream with a running count per transaction id.

    Write the result in update mode and pass each micro-batch to :func:`deduplicate_batch`.
    """
    return union_with_state(
        stream_df,
        lambda df: df.groupBy("transaction_id").agg(count("*").alias("times_sent")),
    )


def deduplicate_batch(batch_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first row for each transaction id in a batch, ordered by ``columns``.

    ``is_first`` flags ids not seen in earlier batches. ``newest_event_time`` is the maximum over all of the
    id's rows in the batch.
    """
    return (
        batch_df.where(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min(when(col("is_new"), struct(*columns))).alias("first"),
            (count_if("is_new") == F.max("times_sent")).alias("is_first"),
            F.max("event_time").alias("newest_event_time"),
        )
        .select("transaction_id", "first.*", "is_first", "newest_event_time")
    )


def keep_first_arrivals(
    stream_df: DataFrame, target: Target, order_by: Sequence[str] = FIRST_ARRIVAL_ORDER
) -> QueryHandle:
    """Append each transaction id's first row, ordered by ``order_by``, to ``target`` exactly once."""
    table = AppendTable(stream_df.sparkSession, target.output, stream_df.schema)
    columns = [
        name
        for name in dict.fromkeys([*order_by, *stream_df.columns])
        if name != "transaction_id"
    ]

    def append_first_arrivals(batch_df: DataFrame, batch_id: int) -> None:
        table.append_batch(
            deduplicate_batch(batch_df, columns).where("is_first"), batch_id
        )

    return QueryHandle(
        for_each_batch(
            with_occurrence_count(stream_df), target, append_first_arrivals, "update"
        ),
        table.read,
    )
