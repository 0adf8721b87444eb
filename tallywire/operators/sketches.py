"""Approximate aggregations using mergeable sketches, which each task builds before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    window,
    xxhash64,
)

from tallywire.functions.amounts import is_finite
from tallywire.functions.clock import (
    DAY,
    HOUR,
    WATERMARK_OFFSET,
    floor_time,
    to_interval_string,
    shift_time,
    utc_date,
)

# 2**14 HyperLogLog registers: 8 KiB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def build_hourly_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of account and transaction IDs per source system and hour."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), _REGISTER_BITS
        )

    return (
        transactions.where(col("event_time").isNotNull())
        .groupBy("source_system", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            build_sketch("account_id").alias("accounts"),
            build_sketch("transaction_id").alias("transactions"),
        )
    )


def estimate_distinct_counts(hourly_sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_hourly_sketches` into distinct counts at "hour", "day" and "all" grains."""
    period_starts = {
        "hour": col("hour_start"),
        "day": floor_time("hour_start", DAY),
        "all": lit(None).cast("timestamp"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        hourly_sketches.select("*", inline(array(*periods)))
        .groupBy("source_system", "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("approx_accounts"),
            hll_sketch_estimate(hll_union_agg("transactions")).alias(
                "approx_transactions"
            ),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, per_mille: Sequence[int] = (10, 250, 500, 750, 950, 990)
) -> DataFrame:
    """Compute approximate quantiles and the exact min and max amount per source system and currency."""
    keys = ["source_system", "currency"]
    estimates = percentile_approx(
        "amount", [quantile / 1000 for quantile in per_mille], _QUANTILE_ACCURACY
    )
    return (
        transactions.where(is_finite())
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            map_from_arrays(lit(list(per_mille)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("per_mille", "approx_amount"))
        .select(
            *keys, "per_mille", "row_count", "approx_amount", "min_amount", "max_amount"
        )
    )


def daily_heavy_hitters(
    transactions: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Return ``day_rows`` and ``heavy`` per arrival date: accounts with at least 1 / ``inverse_support`` of the rows.

    A frequent-items sketch with 30 * ``inverse_support`` counters overestimates a count by less than 1/8 of the
    support threshold. Filtering at 3/4 of the threshold therefore includes every heavy hitter and no account
    below half of it. In streaming mode, each day's result is emitted one day after that day ends.
    """
    num_counters = 30 * inverse_support
    top_accounts = expr(
        f"approx_top_k(account_id, {2 * inverse_support:d}, {num_counters:d})"
    )
    return (
        transactions.where(col("account_id").isNotNull())
        .withColumn("time_ahead", shift_time("arrived_at", WATERMARK_OFFSET))
        .withWatermark("time_ahead", to_interval_string(DAY))
        .groupBy(
            window(
                "time_ahead",
                to_interval_string(DAY),
                to_interval_string(DAY),
                to_interval_string(WATERMARK_OFFSET % DAY),
            )
        )
        .agg(count("*").alias("day_rows"), top_accounts.alias("leaders"))
        .select(
            utc_date(shift_time("window.start", -WATERMARK_OFFSET)).alias(
                "arrival_date"
            ),
            "day_rows",
            F.filter(
                "leaders",
                lambda entry: entry["count"]
                >= 0.75 * col("day_rows") / inverse_support,
            )
            .cast("array<struct<account_id: string, approx_rows: bigint>>")
            .alias("heavy"),
        )
    )
