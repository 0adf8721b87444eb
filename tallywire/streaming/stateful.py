"""Order-dependent stream processing backed by Spark's state store.

A state function receives all rows of a key in one task, so a single hot account would bottleneck the whole job.
Here the rows bypass the stateful operator. It sees only each task's partial aggregates, and adds the state from
earlier batches for the same keys to the current batch. A batch handler then evaluates the rows with skew-aware
operators that distribute a hot key across many tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    pmod,
    rint,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from tallywire.functions.clock import DAY, to_interval_string, to_micros
from tallywire.session import get_shuffle_parallelism
from tallywire.storage import folders
from tallywire.streaming.folds import StateReducer, make_state_function

STATE_SHARDS_CONF = "spark.tallywire.stateShards"
_SHARDS_PER_CORE = 16
_LARGE_AMOUNT_THRESHOLD = 2.0**40
# Watermarks start in 1970 and pandas timestamps end in 2262. A 100-year offset maps 1870 to 2160 into that range.
_LEAD, _EARLIEST, _LATEST = (to_micros(days * DAY) for days in (36_524, 1, 106_000))


def union_with_state(
    df: DataFrame, stateful_transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union the stream ``df``, flagged ``is_new``, with the result of applying ``stateful_transform`` to it.

    Both branches reuse one evenly distributed shuffle, so the source is read and parsed once. Rows are shuffled as
    a single struct, which prevents the optimizer from specializing the exchange for either branch.
    """
    shuffled_df = df.select(struct("*").alias("row")).repartition("row").select("row.*")
    state_df = stateful_transform(shuffled_df).withColumn("is_new", lit(False))
    return shuffled_df.withColumn("is_new", lit(True)).unionByName(
        state_df, allowMissingColumns=True
    )


def amount_count() -> Column:
    """Return the number of amounts that a row represents: ``running_count`` for a baseline, otherwise 1."""
    return coalesce("running_count", lit(1))


def amount_sum(amount_col: str = "amount") -> Column:
    """Return the sum of the amounts that a row represents: count times mean for a baseline, otherwise its amount."""
    return coalesce(col("running_count") * col("running_mean"), amount_col)


@dataclass(frozen=True)
class RunningTotals:
    """The running count and sum of ``amount`` per key, as a streaming aggregation in update mode.

    The totals include the current batch, whose contribution is subtracted to get the prior totals. Integer parts,
    fractional parts and very large amounts are summed separately, so that an outlier does not cause floating-point
    precision loss in the prior totals.
    """

    keys: tuple[str, ...]
    amount: str = "amount"

    def track(self, df: DataFrame, baselines_df: DataFrame | None = None) -> DataFrame:
        """Build the input stream for :meth:`resolve`. The optional ``baselines_df`` stream adds external history."""
        null_columns = {
            "running_count": lit(None).cast("bigint"),
            "running_mean": lit(None).cast("double"),
        }
        df = (
            df.withColumns(null_columns)
            if baselines_df is None
            else df.unionByName(baselines_df, allowMissingColumns=True)
        )
        totals = struct(
            *(F.sum(part).alias(name) for name, part in self._parts().items())
        ).alias("through")
        return union_with_state(
            df, lambda shuffled_df: shuffled_df.groupBy(*self.keys).agg(totals)
        )

    def resolve(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's new rows, plus a row of prior ``running_count`` and ``running_mean`` per key with history."""
        is_new_record = col("is_new") & col("running_count").isNull()
        prior_sums = (
            (F.max(col("through")[name]) - F.sum(when(is_new_record, part))).alias(name)
            for name, part in self._parts().items()
        )
        prior_df = self._as_baselines(
            batch_df.groupBy(*self.keys)
            .agg(*prior_sums)
            .where(col("running_count") > 0)
        )
        new_df = batch_df.where(is_new_record).drop("through")
        return new_df.unionByName(
            prior_df.withColumn("is_new", lit(False)), allowMissingColumns=True
        )

    def stored(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Read each key's count and mean from the state store, as of the last completed batch."""
        totals = col("value").cast(
            "struct<running_count: bigint, whole: double, fraction: double, huge: double>"
        )
        state_df = (
            spark.read.format("statestore")
            .load(checkpoint)
            .select("key.*", totals.alias("totals"))
        )
        return self._as_baselines(state_df.select(*self.keys, "totals.*"))

    def _parts(self) -> dict[str, Column]:
        value = amount_sum(self.amount)
        regular = when(F.abs(value) < _LARGE_AMOUNT_THRESHOLD, value).otherwise(0.0)
        whole = rint(regular)
        return {
            "running_count": amount_count(),
            "whole": whole,
            "fraction": regular - whole,
            "huge": value - regular,
        }

    def _as_baselines(self, totals_df: DataFrame) -> DataFrame:
        mean = (col("fraction") + col("whole") + col("huge")) / col("running_count")
        return totals_df.select(*self.keys, "running_count", mean.alias("running_mean"))


def with_expiry_watermark(df: DataFrame, delay: timedelta) -> DataFrame:
    """Add a watermark for :func:`apply_with_sharded_state` that lags the maximum ``expires`` seen by ``delay``."""
    shifted_micros = least(
        greatest(col("expires") + _LEAD, lit(_EARLIEST)), lit(_LATEST)
    )
    return df.withColumn("clock", timestamp_micros(shifted_micros)).withWatermark(
        "clock", to_interval_string(delay)
    )


def apply_with_sharded_state(
    df: DataFrame,
    keys: Sequence[str],
    reducer: StateReducer,
    checkpoint: str,
    timeout_conf: str = GroupStateTimeout.NoTimeout,
) -> DataFrame:
    """Apply ``reducer`` to a stream, processing many keys per call.

    Keys are hashed into shards, each stored as one state store entry, and a batch loads only the shards that it
    touches. The shard count comes from ``STATE_SHARDS_CONF`` or the cluster size, and is fixed on the first run.
    """
    spark = df.sparkSession
    requested_shards = spark.conf.get(STATE_SHARDS_CONF, None) or max(
        get_shuffle_parallelism(spark),
        _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    num_shards = int(
        folders.read_or_create_text(
            spark, f"{checkpoint}/shards.txt", str(requested_shards)
        )
    )
    state_schema = StructType.fromDDL(reducer.state_schema)
    shard_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in state_schema]
    )
    update_state = make_state_function(reducer, state_schema, timeout_conf, _LEAD)
    by_shard = df.withColumn("shard", pmod(xxhash64(*keys), lit(num_shards))).groupBy(
        "shard"
    )
    return by_shard.applyInPandasWithState(
        update_state, reducer.output_schema, shard_schema, "append", timeout_conf
    )


def read_sharded_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the state rows of an :func:`apply_with_sharded_state` query, as of its last completed batch."""
    shards_df = (
        spark.read.format("statestore").load(checkpoint).select("value.groupState.*")
    )
    return shards_df.select(inline(arrays_zip(*shards_df.columns)))
