"""Per-key running aggregates that stay parallel on skewed data.

A SQL window sends all rows of a key to one task. A :class:`Timeline` does that for non-skewed keys only.
Hot keys are range-partitioned into slices. Partial aggregates are computed per slice, accumulated across
slices, and then merged with the window results within each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, greatest, least

from tallywire.functions.joins import null_safe_join
from tallywire.operators.skew import (
    SLICE_COL,
    assign_range_slices,
    estimate_load,
    repartition_by_keys,
)
from tallywire.storage.folders import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A decomposable aggregate: how to aggregate rows, aggregate many partial results, and merge two of them."""

    of_rows: Column
    of_parts: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def count(value: Column | str = "*") -> RunningAggregate:
    """Count rows, or non-null values if a column is given."""
    return RunningAggregate(F.count(value), F.sum, _null_safe_add)


def running_sum(value: Column | str) -> RunningAggregate:
    """Sum the non-null values. The result is null if there are none."""
    return RunningAggregate(F.sum(value), F.sum, _null_safe_add)


def running_max(value: Column | str) -> RunningAggregate:
    """Compute the maximum non-null value."""
    return RunningAggregate(F.max(value), F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Compute the minimum non-null value."""
    return RunningAggregate(F.min(value), F.min, least)


WindowFactory = Callable[[Sequence[str], Sequence[str]], WindowSpec]


def _preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _following_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    # Sort descending, because Spark evaluates an UNBOUNDED FOLLOWING frame in quadratic time.
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(desc, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _unbounded_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``whole`` holds the non-skewed keys. It is shuffled only once, however many operations follow, and its number
    of ``tasks`` scales with the row count. ``sliced`` holds the hot keys split into ``slices`` ranges, or is None
    if there are none. ``placed`` is set once the first aggregation has repartitioned them to one slice per task.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None
    slices: int = 0
    placed: bool = False
    tasks: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
        sized_like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from ``df``, deduplicating rows if ``distinct`` is set.

        ``df`` is read more than once, so materialize it first if it costs more than a scan. Alternatively, pass
        ``sized_like``, a cheaper DataFrame with similar row counts per key, to use for the load estimate.
        """
        load = estimate_load(df if sized_like is None else sized_like, keys)
        hot_keys = load.hot
        unsliced_df = df.where(~hot_keys.condition) if hot_keys else df
        if load.tasks > 1:
            unsliced_df = repartition_by_keys(unsliced_df, keys, load.tasks)
        elif distinct:
            unsliced_df = unsliced_df.repartition(*keys)
        if distinct:
            unsliced_df = unsliced_df.distinct()
        if not hot_keys:
            return cls(tuple(keys), tuple(order), unsliced_df, tasks=load.tasks)
        hot_df = df.where(hot_keys.condition)
        sliced_df = assign_range_slices(
            hot_df.distinct() if distinct else hot_df, [*keys, *order], hot_keys.slices
        )
        return cls(
            tuple(keys),
            tuple(order),
            unsliced_df,
            sliced_df,
            hot_keys.slices,
            tasks=load.tasks,
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE_COL))
        )

    def slice_per_task(self) -> DataFrame:
        """Return the sliced rows with one slice per partition. AQE would otherwise coalesce slices that compress well."""
        return (
            self.sliced
            if self.placed
            else self.sliced.repartitionById(self.slices, SLICE_COL)
        )

    def before(self, **aggregates: RunningAggregate) -> Timeline:
        """Add aggregates over the rows that precede each row."""
        return self._aggregate(aggregates, _preceding_window, [_preceding_window])

    def through(self, **aggregates: RunningAggregate) -> Timeline:
        """Add cumulative aggregates up to and including the current row."""
        return self._aggregate(aggregates, _cumulative_window, [_preceding_window])

    def after(self, **aggregates: RunningAggregate) -> Timeline:
        """Add aggregates over the rows that follow each row."""
        return self._aggregate(aggregates, _following_window, [_following_window])

    def overall(self, **aggregates: RunningAggregate) -> Timeline:
        """Add aggregates over all rows with the same key."""
        return self._aggregate(
            aggregates, _unbounded_window, [_preceding_window, _following_window]
        )

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns computed from row-level expressions."""
        return self._each(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> Timeline:
        """Filter rows by ``condition``. Dropped rows are excluded from subsequent operations."""
        return self._each(lambda df: df.where(condition))

    def split_by(self, column: str) -> Timeline:
        """Add ``column`` to the keys so aggregates reset when it changes. Its values must form contiguous runs."""
        return replace(self, keys=(*self.keys, column))

    def refined_by(self, column: str) -> Timeline:
        """Add ``column``, a running count, as a tiebreaker so subsequent operations order tied rows the same way."""
        return replace(self, order=(*self.order, column))

    def reordered(self, order: Sequence[str]) -> Timeline:
        """Return a timeline with the same keys and a new sort order."""
        if self.sliced is None:
            return replace(self, order=tuple(order))
        sliced_df = assign_range_slices(self.sliced, [*self.keys, *order], self.slices)
        return replace(self, order=tuple(order), sliced=sliced_df, placed=False)

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        sliced_df = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced_df)

    def _aggregate(
        self,
        aggregates: dict[str, RunningAggregate],
        frame: WindowFactory,
        cross_slice_frames: list[WindowFactory],
    ) -> Timeline:
        key_window = frame(self.keys, self.order)
        unsliced_df = self.whole.withColumns(
            {name: agg.of_rows.over(key_window) for name, agg in aggregates.items()}
        )
        if self.sliced is None:
            return replace(self, whole=unsliced_df)
        slice_window = frame([*self.keys, SLICE_COL], self.order)
        merged_columns = {
            name: agg.merge(col(name), col(f"_other_{name}"))
            for name, agg in aggregates.items()
        }
        sliced_df = (
            self._with_other_slices(aggregates, cross_slice_frames)
            .withColumns(
                {
                    name: agg.of_rows.over(slice_window)
                    for name, agg in aggregates.items()
                }
            )
            .withColumns(merged_columns)
            .drop(*(f"_other_{name}" for name in aggregates))
        )
        return replace(self, whole=unsliced_df, sliced=sliced_df, placed=True)

    def _with_other_slices(
        self,
        aggregates: dict[str, RunningAggregate],
        cross_slice_frames: list[WindowFactory],
    ) -> DataFrame:
        """Add ``_other_<name>`` to the sliced rows: each aggregate over the key's slices in ``cross_slice_frames``."""
        slice_keys = [*self.keys, SLICE_COL]
        partials_df = self.sliced.groupBy(*slice_keys).agg(
            *(agg.of_rows.alias(name) for name, agg in aggregates.items())
        )

        def merge_partials(agg: RunningAggregate, name: str) -> Column:
            values = [
                agg.of_parts(name).over(frame(self.keys, [SLICE_COL]))
                for frame in cross_slice_frames
            ]
            return agg.merge(*values) if len(values) > 1 else values[0]

        cross_slice_df = partials_df.select(
            *slice_keys,
            merge_partials(running_max(SLICE_COL), SLICE_COL)
            .isNotNull()
            .alias("_continues"),
            *(
                merge_partials(agg, name).alias(f"_other_{name}")
                for name, agg in aggregates.items()
            ),
        )
        # Only a slice's first and last keys can span other slices, so at most two rows per slice are broadcast.
        cross_slice_df = materialize(
            cross_slice_df.where("_continues").drop("_continues")
        )
        return null_safe_join(
            self.slice_per_task(), broadcast(cross_slice_df), slice_keys, "left"
        )
