"""Event-time windowed revenue aggregations for both streaming and batch DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    session_window,
    struct,
)

from tallywire.functions.amounts import finite_or_null
from tallywire.functions.clock import (
    HOUR,
    WATERMARK_OFFSET,
    to_interval_string,
    shift_time,
    format_utc_compact,
)

# Streaming job defaults: window duration, allowed lateness, trigger interval and account session gap.
WINDOW_DURATION = timedelta(minutes=2)
ALLOWED_LATENESS = timedelta(minutes=3)
TRIGGER_INTERVAL = timedelta(seconds=30)
SESSION_GAP = timedelta(minutes=30)


@dataclass(frozen=True)
class RollupSpec:
    """Grouping keys, window duration and allowed lateness for a rollup."""

    keys: tuple[str, ...] = ("account_id", "source_system")
    window: timedelta = WINDOW_DURATION
    lateness: timedelta = ALLOWED_LATENESS

    @property
    def group(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row of the flattened rollup."""
        return ("window_start", "window_end", *self.keys)


DEFAULT_ROLLUP_SPEC = RollupSpec()


def rollup_aggregates() -> list[Column]:
    """Return the sum of finite amounts (null if there are none) and the count of non-null transaction IDs."""
    return [
        F.sum(finite_or_null()).alias("total_amount"),
        count("transaction_id").alias("txn_count"),
    ]


def _with_shifted_watermark(transactions: DataFrame, lateness: timedelta) -> DataFrame:
    """Drop null event times and set a watermark on ``time_ahead``, the event time plus ``WATERMARK_OFFSET``."""
    valid_df = transactions.where(col("event_time").isNotNull())
    shifted_df = valid_df.withColumn(
        "time_ahead", shift_time("event_time", WATERMARK_OFFSET)
    )
    return shifted_df.withWatermark("time_ahead", to_interval_string(lateness))


def _assign_windows(
    transactions: DataFrame, duration: timedelta, slide: timedelta, lateness: timedelta
) -> DataFrame:
    """Add a ``window`` column over ``time_ahead``, with boundaries aligned to the epoch in unshifted event time."""
    window = F.window(
        "time_ahead",
        to_interval_string(duration),
        to_interval_string(slide),
        to_interval_string(WATERMARK_OFFSET % slide),
    )
    return _with_shifted_watermark(transactions, lateness).select(
        *transactions.columns, window
    )


def _unshift_window(window_col: str = "window") -> Column:
    return struct(
        *(
            shift_time(f"{window_col}.{bound}", -WATERMARK_OFFSET).alias(bound)
            for bound in ("start", "end")
        )
    )


def rollup(
    transactions: DataFrame,
    spec: RollupSpec = DEFAULT_ROLLUP_SPEC,
    *extra_aggs: Column,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Compute totals and ``extra_aggs`` per tumbling ``window`` and key, with a readable ``aggregation_id``.

    By default, streaming progress metrics count late partial aggregates. Pass unique key columns as ``row_id``
    to count late rows instead, at the cost of a shuffle and of keeping the IDs of open windows in state.
    """
    windowed_df = _assign_windows(transactions, spec.window, spec.window, spec.lateness)
    id_parts = [part for key in spec.keys for part in (col(key), lit("_"))]
    return (
        (windowed_df.dropDuplicates(["window", *row_id]) if row_id else windowed_df)
        .groupBy("window", *spec.keys)
        .agg(*rollup_aggregates(), *extra_aggs)
        .withColumn("window", _unshift_window())
        .withColumn(
            "aggregation_id", concat(*id_parts, format_utc_compact("window.start"))
        )
    )


def flatten(rollups: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` columns."""
    return rollups.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *(name for name in rollups.columns if name != "window"),
    )


def compute_hourly_rollups(
    transactions: DataFrame, spec: RollupSpec = DEFAULT_ROLLUP_SPEC
) -> DataFrame:
    """Aggregate the finalised rollups of ``transactions`` by hour and source system."""
    return (
        _assign_windows(transactions, spec.window, spec.window, spec.lateness)
        .groupBy("window", *spec.keys)
        .agg(*rollup_aggregates())
        .groupBy(
            F.window("window", to_interval_string(HOUR)).alias("hour_start"),
            "source_system",
        )
        .agg(
            count("*").alias("rollup_count"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_amount").alias("total_amount"),
            F.max("total_amount").alias("peak_rollup_amount"),
        )
        .withColumn("hour_start", shift_time("hour_start.start", -WATERMARK_OFFSET))
    )


def compute_sliding_revenue(
    transactions: DataFrame,
    duration: timedelta = timedelta(minutes=10),
    slide: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute totals per source system and currency over windows of ``duration`` that start every ``slide``."""
    return flatten(
        _assign_windows(transactions, duration, slide, lateness)
        .groupBy("window", "source_system", "currency")
        .agg(*rollup_aggregates(), count_if(finite_or_null() < 0).alias("refund_count"))
        .withColumn("window", _unshift_window())
    )


def compute_account_sessions(
    transactions: DataFrame,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute totals per account and session window. A session ends ``gap`` after its last transaction."""
    return (
        _with_shifted_watermark(transactions, lateness)
        .groupBy("account_id", session_window("time_ahead", to_interval_string(gap)))
        .agg(*rollup_aggregates())
        .withColumn("session_window", _unshift_window("session_window"))
        .select(
            "account_id",
            col("session_window.start").alias("session_start"),
            col("session_window.end").alias("session_end"),
            "total_amount",
            "txn_count",
        )
    )
