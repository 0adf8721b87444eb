"""Streaming reconciliation of sales against the ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    timestamp_micros,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from tallywire.functions.amounts import amount_to_key
from tallywire.functions.clock import floor_time, to_micros, shift_time
from tallywire.operators.reconciliation import BOOK_KEYS, is_ledger, postings
from tallywire.operators.rollups import ALLOWED_LATENESS
from tallywire.schemas import EVENT_FIELDS
from tallywire.streaming.folds import UnmatchedSalesReducer
from tallywire.streaming.runner import QueryHandle, Target
from tallywire.streaming.sinks import to_commits
from tallywire.streaming.stateful import apply_with_sharded_state, with_expiry_watermark


def report_missing_echoes(
    transactions: DataFrame,
    target: Target,
    within: timedelta = timedelta(minutes=10),
    lateness: timedelta = ALLOWED_LATENESS,
) -> QueryHandle:
    """Start a query that appends sales with no matching ledger posting in the following ``within`` interval.

    Postings stay in the state store until the watermark, which follows the slower side, passes their deadline.
    Postings that arrive after that are dropped and counted as late in the query's progress. A stream-stream outer
    join would give the same result, but would produce every matching sale and ledger pair along the way.

    Postings are also keyed by amount and by time bucket of length ``within``, which spreads a hot account over
    all tasks. Each ledger posting is replicated to the previous bucket. After a restart, Spark advances the
    watermark only once both sides have received new data.
    """
    deadline = shift_time("event_time", within)
    period = floor_time("event_time", within)
    keyed_postings = postings(transactions).withColumns(
        {
            "book": to_json(array(*BOOK_KEYS, amount_to_key())),
            "is_echo": is_ledger(),
            "expires": unix_micros(deadline),
        }
    )
    sales = keyed_postings.where(~is_ledger()).withColumn("period", period)
    ledger_postings = keyed_postings.where(is_ledger()).withColumn(
        "period", explode(array(period, shift_time(period, -within)))
    )
    combined = with_expiry_watermark(sales, within + lateness).union(
        with_expiry_watermark(ledger_postings, within + lateness)
    )
    combined = combined.withColumn("period", unix_micros("period")).drop("event_time")
    reducer = UnmatchedSalesReducer(to_micros(within))
    unmatched_sales = apply_with_sharded_state(
        combined,
        ["book", "period"],
        reducer,
        target.checkpoint,
        GroupStateTimeout.EventTimeTimeout,
    )
    event_time = timestamp_micros(col("expires") - to_micros(within))
    return to_commits(
        unmatched_sales.withColumn("event_time", event_time).select(*EVENT_FIELDS),
        target,
    )
