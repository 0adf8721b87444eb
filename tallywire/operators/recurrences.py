"""Recurrences over a timeline that SQL window functions cannot express, evaluated on Arrow batches.

Spark partitions and sorts the rows. A task holds one batch at a time, regardless of group size. The
functions that run in tasks are closures that need only NumPy and Arrow, so executors do not need this package.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import StructField, StructType

from tallywire.operators.skew import SLICE_COL
from tallywire.operators.timeline import Timeline

GROUP_START_COL = "_opens"

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
Compose = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]


def map_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Kernel,
    added_fields: Sequence[StructField],
) -> DataFrame:
    """Apply ``kernel``, which appends ``added_fields``, to each key's rows in sorted order.

    A batch can contain many keys; ``GROUP_START_COL`` marks the first row of each.
    """
    is_group_start = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    )
    ordered = df.withColumn(GROUP_START_COL, is_group_start).sortWithinPartitions(
        *keys, *order_by
    )
    return ordered.mapInArrow(
        kernel, StructType([*ordered.schema, *added_fields])
    ).drop(GROUP_START_COL)


def prefix_scan(
    timeline: Timeline, compose: Compose, **state_cols: Column
) -> DataFrame:
    """Compute a per-key prefix scan with the associative operation ``compose``.

    ``state_cols`` are non-null numeric columns of one type that give a single row's state.
    ``compose(left, right)`` takes the states of an earlier and a later range, as arrays with one row per
    state column, and returns their combined state. Each state column is returned as the inclusive scan, and
    ``<name>_before`` as the exclusive scan (null on a key's first row).
    """
    timeline = timeline.with_columns(**state_cols)
    keys = timeline.keys
    order_by = timeline.order
    state_names = list(state_cols)
    added_fields = [
        StructField(f"{name}_before", timeline.whole.schema[name].dataType)
        for name in state_names
    ]
    kernel = _make_prefix_scan_kernel(compose, state_names)
    unsliced = map_in_order(timeline.whole, keys, order_by, kernel, added_fields)
    if timeline.sliced is None:
        return unsliced

    slice_keys = [*keys, SLICE_COL]
    projected = timeline.slice_per_task().select(*slice_keys, *order_by, *state_names)
    # Select the last row after the scan, since a sort that spills may reorder tied rows.
    scanned = map_in_order(
        projected, slice_keys, order_by, kernel, added_fields
    ).withColumn("_turn", monotonically_increasing_id())
    slice_states = scanned.groupBy(*slice_keys).agg(
        *(max_by(name, "_turn").alias(name) for name in state_names)
    )
    slice_states = slice_states.withColumn(
        "_next", lead(SLICE_COL).over(Window.partitionBy(*keys).orderBy(SLICE_COL))
    )
    # Seed each slice with one leading row that holds the combined state of all earlier slices.
    seed_rows = (
        map_in_order(slice_states, keys, [SLICE_COL], kernel, added_fields)
        .where(col("_next").isNotNull())
        .select(*keys, col("_next").alias(SLICE_COL), *state_names)
    )
    seeded = timeline.sliced.withColumn("_own", lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    seeded = seeded.repartitionById(timeline.slices, SLICE_COL)
    sliced = map_in_order(
        seeded, slice_keys, ["_own", *order_by], kernel, added_fields
    ).where("_own")
    return unsliced.unionByName(sliced.drop("_own", SLICE_COL))


def _make_prefix_scan_kernel(compose: Compose, state_names: list[str]) -> Kernel:
    """Build a segmented prefix scan kernel (Hillis and Steele, 1986). Each pass doubles the range a row covers."""

    def kernel(batches):
        carry = None
        for batch in batches:
            state = np.stack([batch[name].to_numpy() for name in state_names])
            is_group_start = batch[GROUP_START_COL].to_numpy(zero_copy_only=False)
            # Index 0 holds the state carried over from the previous batch.
            state = np.hstack([state[:, :1] if carry is None else carry, state])
            indices = np.arange(state.shape[1])
            group_offsets = indices - np.maximum.accumulate(
                indices * np.append(True, is_group_start)
            )
            stride = 1
            while (active_indices := np.flatnonzero(group_offsets >= stride)).size:
                state[:, active_indices] = compose(
                    state[:, active_indices - stride], state[:, active_indices]
                )
                stride *= 2
            carry = state[:, -1:]
            for name, values in zip(state_names, state):
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(values[1:])
                )
                batch = batch.append_column(
                    f"{name}_before", pa.array(values[:-1], mask=is_group_start)
                )
            yield batch

    return kernel
