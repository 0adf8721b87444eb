"""Detect hot keys and mitigate data skew with range partitioning or salting."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallywire.functions.joins import null_safe_join
from tallywire.session import get_shuffle_parallelism
from tallywire.storage.folders import materialize

SLICE_COL = "_slice"

SLICE_ROWS_CONF = "spark.tallywire.sliceRows"
DEFAULT_SLICE_ROWS = 200_000

TASK_ROWS_CONF = "spark.tallywire.taskRows"
DEFAULT_TASK_ROWS = 250_000

_SAMPLES_PER_SLICE = 50
_SLICES_PER_TASK = 2


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching rows with hot keys, and the number of slices to split those rows into."""

    condition: Column
    slices: int


@dataclass(frozen=True)
class LoadEstimate:
    """The estimated task count at ``TASK_ROWS_CONF`` rows per task, and the hot keys, if any."""

    tasks: int
    hot: HotKeys | None


def estimate_load(df: DataFrame, keys: Sequence[str]) -> LoadEstimate:
    """Estimate the number of tasks needed for ``df`` and detect its hot keys.

    A key is hot if its row count exceeds both ``SLICE_ROWS_CONF`` and the average rows per task, which is at
    most ``TASK_ROWS_CONF`` regardless of input size. Per-key counts are only collected for keys above
    ``SLICE_ROWS_CONF``. Counts are estimated from a sample, which affects partitioning but never results.
    """
    spark = df.sparkSession
    slice_rows = int(spark.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))
    task_rows = int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_SLICE / min(slice_rows, task_rows))
    key_hash = xxhash64(*keys)
    sample_df = (
        df.select(*keys).sample(fraction, seed=1).select(key_hash.alias("fingerprint"))
    )
    is_total_or_large = col("fingerprint").isNull() | (
        col("count") > slice_rows * fraction
    )
    counts = dict(
        sample_df.rollup("fingerprint").count().where(is_total_or_large).collect()
    )
    sample_size = counts.pop(None, 0)
    required_tasks = math.ceil(sample_size / fraction / task_rows)
    num_tasks = max(get_shuffle_parallelism(spark), required_tasks)
    hot_counts = {
        key: count for key, count in counts.items() if count > sample_size / num_tasks
    }
    if not hot_counts:
        return LoadEstimate(required_tasks, None)
    hot_tasks = min(
        sum(hot_counts.values()) / fraction / min(slice_rows, task_rows), num_tasks
    )
    return LoadEstimate(
        required_tasks,
        HotKeys(
            key_hash.isin(list(hot_counts)), math.ceil(_SLICES_PER_TASK * hot_tasks)
        ),
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find keys whose estimated row count exceeds both the average rows per task and ``SLICE_ROWS_CONF``."""
    return estimate_load(df, keys).hot


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Hash-partition by ``keys``, rounding ``min_partitions`` up to a multiple of the core count.

    By default, Spark caps the task count at the number of shuffle partitions and coalesces those by compressed
    size, which greatly underestimates what a task needs to sort its rows several times.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores * math.ceil(min_partitions / num_cores), *keys)


def assign_range_slices(
    df: DataFrame, order: Sequence[str], num_slices: int
) -> DataFrame:
    """Range-partition ``df`` by ``order`` into roughly equal slices and record the slice ID in ``SLICE_COL``.

    Ties between duplicate rows are broken by input partition ID, which is stable across retries. Range bounds
    are sampled, so the result is materialized to give every downstream step the same slices.
    """
    partitioned_df = df.withColumn(SLICE_COL, spark_partition_id()).repartitionByRange(
        num_slices, *order, SLICE_COL
    )
    return materialize(partitioned_df.withColumn(SLICE_COL, spark_partition_id()))


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based row index per key. If any key is hot, all keys are indexed with a single range sort."""
    if not find_hot_keys(df, keys):
        return df.withColumn(
            index_col,
            row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
            - 1,
        )
    slice_keys = [*keys, SLICE_COL]
    tagged_df = df.withColumn(SLICE_COL, spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *keys, *order, SLICE_COL
    )
    id_columns = {
        SLICE_COL: spark_partition_id(),
        index_col: monotonically_increasing_id(),
    }
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*keys, *order).withColumns(id_columns)
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(*keys).orderBy(SLICE_COL)
    )
    offsets_df = materialize(
        indexed_df.groupBy(*slice_keys).agg(
            (cumulative_count - 1 - F.max(index_col)).alias("_shift")
        )
    )
    return (
        null_safe_join(indexed_df, offsets_df, slice_keys)
        .withColumn(index_col, col(index_col) + col("_shift"))
        .drop(SLICE_COL, "_shift")
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key), salting ``hot_keys`` and replicating their lookup rows."""
    if not hot_keys:
        return null_safe_join(df, lookup_df, keys, how)
    num_salts = when(hot_keys.condition, hot_keys.slices).otherwise(1)
    salted_df = df.withColumn(SLICE_COL, spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        SLICE_COL, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, SLICE_COL], how).drop(
        SLICE_COL
    )
