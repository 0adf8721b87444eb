"""Alternatives to the running-mean baseline: trailing mean, median and trimmed mean."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallywire.functions.amounts import is_finite, snap_to_zero
from tallywire.functions.clock import DAY, floor_time, shift_time
from tallywire.functions.joins import null_safe_join
from tallywire.operators.anomalies import (
    ACCOUNT_KEYS,
    DEFAULT_ANOMALY_RULE,
    AnomalyRule,
    filter_valid_transactions,
)
from tallywire.operators.quantiles import with_selected_median, with_sorted_median
from tallywire.operators.skew import find_hot_keys
from tallywire.operators.timeline import Timeline, count, running_max, running_sum
from tallywire.storage.folders import materialize

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MODIFIED_Z_SCALE = 0.6745
MODIFIED_Z_THRESHOLD = 3.5

_LEVELS_PER_BLOCK = 4096


def find_trailing_anomalies(
    transactions: DataFrame,
    lookback: timedelta = DAY,
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE,
) -> DataFrame:
    """Return transactions flagged by ``rule`` against the account's trailing mean over ``lookback``.

    Spark recomputes a sliding window frame for every row. To avoid that, time is bucketed into periods of
    ``lookback``, and a row's history is the head of its own period plus the tail of the previous one, shifted
    forward. This takes two running sums and no subtraction, so a very large amount causes no floating-point
    error after it leaves the window.
    """
    event_time = col("event_time")

    def build_entry(role: int, timestamp: Column, transaction_id: Column) -> Column:
        return struct(
            lit(role).alias("role"),
            timestamp.alias("at"),
            transaction_id.alias("transaction_id"),
        )

    # The target row sorts first on timestamp ties, so its window is [event_time - lookback, event_time).
    target_role, current_period_role, previous_period_role = range(3)
    null_id = lit(None).cast("string")
    entries = array(
        build_entry(target_role, event_time, col("transaction_id")),
        build_entry(current_period_role, event_time, null_id),
        build_entry(previous_period_role, shift_time(event_time, lookback), null_id),
    )
    exploded_df = filter_valid_transactions(transactions).select(
        "account_id", "amount", inline(entries)
    )
    head_amount = when(col("role") == current_period_role, col("amount"))
    tail_amount = when(col("role") == previous_period_role, col("amount"))
    history_total = coalesce("head_total", lit(0.0)) + coalesce("tail_total", lit(0.0))
    return (
        Timeline.of(
            exploded_df.withColumn("period", floor_time("at", lookback)),
            [*ACCOUNT_KEYS, "period"],
            ["at", "role"],
        )
        .before(head_count=count(head_amount), head_total=running_sum(head_amount))
        .where(col("role") != current_period_role)
        .after(tail_count=count(tail_amount), tail_total=running_sum(tail_amount))
        .rows()
        .where(col("role") == target_role)
        .withColumn("prior_count", col("head_count") + col("tail_count"))
        .withColumn(
            "trailing_mean", snap_to_zero(try_divide(history_total, "prior_count"))
        )
        .where(rule.flags("trailing_mean"))
        .withColumnRenamed("at", "event_time")
        .select(
            "account_id",
            "transaction_id",
            "event_time",
            "amount",
            "prior_count",
            "trailing_mean",
        )
    )


def find_median_outliers(
    transactions: DataFrame, min_rows: int = 6, threshold: float = MODIFIED_Z_THRESHOLD
) -> DataFrame:
    """Find outliers by modified z-score, using the exact median and MAD per account and currency."""
    keys = ["account_id", "currency"]
    valid_df = transactions.where(is_finite()).select(*keys, "transaction_id", "amount")
    deviation = col("amount") - col("median_amount")

    def find_outliers(
        df: DataFrame, with_median: Callable[..., DataFrame]
    ) -> DataFrame:
        median_df = with_median(df, keys, "amount", "median_amount").where(
            col("size") >= min_rows
        )
        return (
            with_median(
                median_df.withColumn("deviation", F.abs(deviation)),
                keys,
                "deviation",
                "median_deviation",
            )
            .withColumn(
                "robust_score",
                try_divide(MODIFIED_Z_SCALE * deviation, "median_deviation"),
            )
            .where(F.abs("robust_score") > threshold)
            .select(
                *valid_df.columns, "median_amount", "median_deviation", "robust_score"
            )
        )

    if not (hot_keys := find_hot_keys(valid_df, keys)):
        return find_outliers(valid_df, with_sorted_median)
    unskewed_outliers_df = find_outliers(
        valid_df.where(~hot_keys.condition), with_sorted_median
    )
    return unskewed_outliers_df.unionByName(
        find_outliers(valid_df.where(hot_keys.condition), with_selected_median)
    )


def compute_trimmed_baselines(
    transactions: DataFrame,
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE,
    block_size: int = _LEVELS_PER_BLOCK,
) -> DataFrame:
    """Compute each account's mean absolute amount, iteratively trimming values that ``rule`` flags against it.

    The retained values are always a prefix of the sorted distinct absolute amounts (levels), so one sort gives
    every candidate mean. Trimming converges at the largest level not flagged against its own cumulative mean.
    Only the iteration count requires replaying the cutoffs, and only over the removed levels.
    """
    magnitudes_df = transactions.where(is_finite()).select(
        *ACCOUNT_KEYS, F.abs("amount").alias("level")
    )
    levels_df = materialize(
        magnitudes_df.groupBy(*ACCOUNT_KEYS, "level").agg(F.count("*").alias("copies"))
    )
    level = col("level")
    cumulative_count = col("size")
    cumulative_mean = col("mean")
    is_stable = (cumulative_count < rule.min_history) | (
        level <= rule.multiplier * cumulative_mean
    )
    blocks_df = (
        Timeline.of(levels_df, ACCOUNT_KEYS, ["level"])
        .through(
            rank=count(),
            size=running_sum("copies"),
            mass=running_sum(level * col("copies")),
        )
        .with_columns(mean=col("mass") / cumulative_count)
        .overall(
            end=running_max(when(is_stable, struct("rank", "level", "size", "mean"))),
            everything=running_max(cumulative_count),
        )
        .rows()
        .where(col("rank") >= col("end.rank"))
        .groupBy(
            *ACCOUNT_KEYS,
            col("end.size").alias("kept_count"),
            (col("everything") - col("end.size")).alias("removed_count"),
            col("end.mean").alias("clean_mean"),
            col("end.level").alias("largest_kept"),
            floor((col("rank") - col("end.rank")) / block_size).alias("block"),
        )
        .agg(
            F.min(level).alias("bottom"),
            sort_array(
                collect_list(
                    when(
                        ~is_stable,
                        struct(level, (rule.multiplier * cumulative_mean).alias("cut")),
                    )
                ),
                asc=False,
            ).alias("removed"),
        )
    )
    return _count_trim_iterations(materialize(blocks_df)).select(
        "account_id",
        "kept_count",
        "removed_count",
        "clean_mean",
        "largest_kept",
        "walk.rounds",
    )


def _count_trim_iterations(blocks_df: DataFrame) -> DataFrame:
    """Count each account's trim iterations by scanning its removed levels in descending order, one block per pass.

    The highest level at or below a cutoff determines the next cutoff. Most accounts fit in one block, and
    larger accounts skip blocks that lie entirely above the cutoff.
    """

    def advance_cutoff(acc: Column, entry: Column) -> Column:
        next_state = struct(
            entry["cut"].alias("cut"), (acc["rounds"] + 1).alias("rounds")
        )
        return when(entry["level"] <= acc["cut"], next_state).otherwise(acc)

    initial_state = struct(lit(float("inf")).alias("cut"), lit(0).alias("rounds"))
    remaining_df = blocks_df.withColumn("walk", initial_state)
    finished_dfs = []
    while True:
        top_blocks_df = (
            remaining_df.groupBy(*ACCOUNT_KEYS)
            .agg(max_by(struct("*"), "block").alias("top"))
            .select("top.*")
        )
        processed_df = materialize(
            top_blocks_df.withColumn(
                "walk", aggregate("removed", "walk", advance_cutoff)
            ).drop("removed")
        )
        finished_dfs.append(processed_df.where(col("block") == 0))
        pending_df = processed_df.where(col("block") > 0).select(*ACCOUNT_KEYS, "walk")
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs)
        remaining_df = null_safe_join(blocks_df, pending_df, ACCOUNT_KEYS).where(
            (col("bottom") <= col("walk.cut")) | (col("block") == 0)
        )
