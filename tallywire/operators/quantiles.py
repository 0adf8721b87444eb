"""Exact order statistics for groups of any size. Spark's built-ins hold a whole group in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    expr,
    log1p,
    rint,
    row_number,
    signum,
    when,
)

from tallywire.functions.joins import null_safe_join
from tallywire.operators.timeline import Timeline, running_sum
from tallywire.storage.folders import materialize

_BINS_PER_LOG_UNIT = 64


def nearest_rank(percentile: int) -> Column:
    """Return the rank of a percentile in a group of ``size`` values: ceil(percentile * size / 100)."""
    return expr(f"({percentile:d} * size + 99) div 100")


def get_values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's ``size`` and its ``value`` at each rank, in columns named by the keys of ``ranks``.

    Ranks are ascending, 1-based expressions of ``size``. A log-scale histogram, partially aggregated before
    the shuffle, locates the bin containing each rank. Only the values in those few bins are sorted.
    """
    bin_id = signum(value) * rint(log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = rows.select(*keys, value, bin_id.alias("bin"))
    row_count = col("count")
    cumulative_count = col("reach")
    rank_conditions = {
        name: rank.between(cumulative_count - row_count + 1, cumulative_count)
        for name, rank in ranks.items()
    }
    group_window = Window.partitionBy(*keys)
    target_bins = materialize(
        binned.groupBy(*keys, "bin")
        .count()
        .withColumns(
            {
                "reach": F.sum(row_count).over(group_window.orderBy("bin")),
                "size": F.sum(row_count).over(group_window),
            }
        )
        .where(array_contains(array(*rank_conditions.values()), True))
        .select(*keys, "bin", "size", (cumulative_count - row_count).alias("below"))
    )
    candidates = materialize(
        null_safe_join(binned, target_bins, [*keys, "bin"])
        .groupBy(*target_bins.columns, value)
        .count()
    )
    return (
        Timeline.of(candidates, [*keys, "bin"], [value])
        .through(reach=running_sum(row_count))
        .rows()
        .withColumn("reach", col("below") + cumulative_count)
        .groupBy(*keys, "size")
        .agg(
            *(
                F.max(when(condition, col(value))).alias(name)
                for name, condition in rank_conditions.items()
            )
        )
    )


def with_sorted_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's ``size`` and median ``value`` by sorting the group in one task. Not for hot keys."""
    sorted_window = Window.partitionBy(*keys).orderBy(value)
    group_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_value = when(F.abs(2 * col(name) - col("size") - 1) <= 1, col(value))
    return (
        rows.withColumns(
            {
                "size": count("*").over(group_window),
                name: row_number().over(sorted_window).cast("long"),
            }
        )
        .withColumn(name, middle_value)
        .withColumn(
            name,
            _midpoint(F.min(name).over(group_window), F.max(name).over(group_window)),
        )
    )


def with_selected_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's ``size`` and median ``value`` without shuffling its rows.

    For hot keys only: their medians are broadcast, which relies on there being fewer hot keys than tasks.
    """
    middle_values = get_values_at_ranks(
        rows, keys, value, {"lower": nearest_rank(50), "upper": expr("size div 2 + 1")}
    )
    medians = middle_values.select(
        *keys, "size", _midpoint(col("lower"), col("upper")).alias(name)
    )
    return null_safe_join(rows.drop("size"), broadcast(materialize(medians)), keys)


def _midpoint(lower: Column, upper: Column) -> Column:
    return lower / 2 + upper / 2
