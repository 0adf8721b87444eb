"""Simulate streaming watermark behavior from stored arrival times.

A streaming rollup groups arrivals into micro-batches, one per trigger. It drops a row if the row's window
ended at or before the previous batch's watermark, which is itself derived from the batches before that one.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tallywire.functions.amounts import finite_or_null, is_finite, sum_where
from tallywire.functions.clock import (
    MILLISECOND,
    elapsed_micros,
    floor_time,
    to_micros,
    period_end,
    shift_time,
    utc_date,
)
from tallywire.functions.joins import null_safe_join
from tallywire.operators.quantiles import nearest_rank, get_values_at_ranks
from tallywire.operators.rollups import (
    ALLOWED_LATENESS,
    DEFAULT_ROLLUP_SPEC,
    TRIGGER_INTERVAL,
    RollupSpec,
    rollup_aggregates,
)
from tallywire.operators.timeline import Timeline, running_max
from tallywire.storage.folders import materialize


def _assign_micro_batches(
    transactions: DataFrame, trigger_interval: timedelta
) -> DataFrame:
    timestamped = transactions.where(col("event_time").isNotNull())
    return timestamped.withColumn(
        "trigger_time", period_end("arrived_at", trigger_interval)
    )


def _with_prior_batch_max(
    batched: DataFrame, keys: Sequence[str], batches_back: int, **values: Column | str
) -> DataFrame:
    """Add the per-key maximum of each of ``values`` over batches at least ``batches_back`` earlier.

    The running maximum uses one row per trigger, so the window size is bounded by the time range.
    """
    batch_keys = [*keys, "trigger_time"]
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("trigger_time")
        .rowsBetween(Window.unboundedPreceding, -batches_back)
    )
    batch_max = batched.groupBy(*batch_keys).agg(
        *(F.max(value).alias(name) for name, value in values.items())
    )
    prior_max = batch_max.withColumns(
        {name: F.max(name).over(prior_window) for name in values}
    )
    return null_safe_join(batched, materialize(prior_max), batch_keys)


def _compute_watermark(max_event_time_col: str, spec: RollupSpec) -> Column:
    return shift_time(floor_time(max_event_time_col, MILLISECOND), -spec.lateness)


def with_watermark(
    transactions: DataFrame,
    spec: RollupSpec = DEFAULT_ROLLUP_SPEC,
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Add window bounds, ``trigger_time``, ``watermark`` and ``is_late``, dropping rows with no event time."""
    return (
        _with_prior_batch_max(
            _assign_micro_batches(transactions, trigger_interval),
            [],
            batches_back=2,
            newest_seen="event_time",
        )
        .withColumn("window_start", floor_time("event_time", spec.window))
        .withColumn("window_end", shift_time("window_start", spec.window))
        .withColumn("watermark", _compute_watermark("newest_seen", spec))
        .withColumn(
            "is_late", coalesce(col("window_end") <= col("watermark"), lit(False))
        )
    )


def find_clock_skew_losses(
    transactions: DataFrame,
    spec: RollupSpec = DEFAULT_ROLLUP_SPEC,
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Find future-dated transactions that advanced the watermark past other rows, and the loss each caused.

    A row counts as lost if it was dropped, but would have been kept with event times capped at arrival time.
    """
    with_prior_max = _with_prior_batch_max(
        _assign_micro_batches(transactions, trigger_interval),
        keys=[],
        batches_back=2,
        leader=struct("event_time", "arrived_at", "source_system", "transaction_id"),
        credible=least("event_time", "arrived_at"),
    )
    window_end = period_end("event_time", spec.window)
    return (
        with_prior_max.where(
            (window_end > _compute_watermark("credible", spec))
            & (window_end <= _compute_watermark("leader.event_time", spec))
        )
        .groupBy("leader")
        .agg(
            count("*").alias("lost_count"),
            sum_where(is_finite(), F.abs("amount")).alias("lost_magnitude"),
        )
        .select("leader.*", "lost_count", "lost_magnitude")
    )


def compute_watermark_delay_losses(
    transactions: DataFrame, delay_minutes: Sequence[int] = (1, 3, 5, 10, 30, 120)
) -> DataFrame:
    """Compute the row count and absolute amount that each watermark delay would drop, per source system."""

    def aggregate_losses(delay: int) -> Column:
        is_dropped = elapsed_micros("window_end", "newest_seen") >= to_micros(
            timedelta(minutes=delay)
        )
        return struct(
            lit(delay).alias("delay_minutes"),
            count_if(is_dropped).alias("dropped_count"),
            sum_where(is_dropped, F.abs(finite_or_null())).alias("dropped_magnitude"),
        )

    dropped_share = (col("dropped_count") / col("row_count")).alias("dropped_share")
    return (
        with_watermark(transactions)
        .groupBy("source_system")
        .agg(
            count("*").alias("row_count"),
            array(*map(aggregate_losses, delay_minutes)).alias("losses"),
        )
        .select("*", inline("losses"))
        .select(
            "delay_minutes",
            "source_system",
            "row_count",
            "dropped_count",
            dropped_share,
            "dropped_magnitude",
        )
    )


def compute_rollup_versions(
    transactions: DataFrame, spec: RollupSpec = DEFAULT_ROLLUP_SPEC
) -> DataFrame:
    """Return the version history of each rollup total, with one row per trigger that updated it."""
    running_window = Window.partitionBy(*spec.group).orderBy("trigger_time")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_watermark(transactions, spec)
        .where(~col("is_late"))
        .groupBy(*spec.group, "trigger_time")
        .agg(*rollup_aggregates())
        .select(
            *spec.group,
            F.sum("total_amount").over(running_window).alias("total_amount"),
            F.sum("txn_count").over(running_window).alias("txn_count"),
            "trigger_time",
            count("*").over(running_window).alias("version_no"),
        )
    )


def with_event_time_lag(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``behind_us``: how far a row's event time lags the maximum seen so far for its key.

    Rows are sorted only within micro-batches; earlier batches contribute just their maximum.
    Ties in arrival time are ordered by event time, so rows that arrive together never cause each other lag.
    """
    batched = _with_prior_batch_max(
        _assign_micro_batches(transactions, TRIGGER_INTERVAL),
        keys,
        batches_back=1,
        newest_seen="event_time",
    )
    max_event_time = greatest("newest_seen", "newest_in_batch", "event_time")
    return (
        Timeline.of(batched, [*keys, "trigger_time"], ["arrived_at", "event_time"])
        .before(newest_in_batch=running_max("event_time"))
        .rows()
        .select(
            *transactions.columns,
            elapsed_micros("event_time", max_event_time).alias("behind_us"),
        )
    )


def drop_late_rows(
    transactions: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Keep rows whose event time is at most ``allowed_lateness`` behind that of every earlier arrival."""
    return (
        with_event_time_lag(transactions)
        .where(col("behind_us") <= to_micros(allowed_lateness))
        .drop("behind_us")
    )


def profile_delays(
    transactions: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute exact delay percentiles and late and out-of-order counts per source system and arrival date."""
    keys = ["source_system", "arrival_date"]
    timestamped = transactions.where(col("event_time").isNotNull())
    timestamped = timestamped.select("source_system", "event_time", "arrived_at")
    derived_cols = {
        "arrival_date": utc_date("arrived_at"),
        "delay": elapsed_micros("event_time", "arrived_at"),
    }
    ranks = {
        f"p{percentile}_delay_us": nearest_rank(percentile)
        for percentile in percentiles
    }
    delay_percentiles = get_values_at_ranks(
        timestamped.withColumns(derived_cols), keys, "delay", ranks
    )
    counts = (
        with_event_time_lag(timestamped, ["source_system"])
        .withColumns(derived_cols)
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            F.max("delay").alias("max_delay_us"),
            count_if(col("delay") > to_micros(allowed_lateness)).alias("late_count"),
            count_if(col("behind_us") > 0).alias("out_of_order_count"),
        )
    )
    return null_safe_join(counts, delay_percentiles, keys).select(
        *keys, "row_count", *ranks, "max_delay_us", "late_count", "out_of_order_count"
    )
