"""Anomaly detection against a baseline that excludes flagged amounts, so one spike cannot mask the next.

Each flag depends on all earlier flags, so there is no closed form. Non-skewed accounts are evaluated in one
ordered pass. The slices of a hot account are evaluated in parallel from an estimated initial state, and
re-evaluated whenever the preceding slices change that state. Each iteration finalises at least one more slice.
The mean of a long history barely moves, so this converges to the sequential result in a few iterations.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit
from pyspark.sql.types import DoubleType, LongType, StructField

from tallywire.functions.amounts import sum_where
from tallywire.functions.joins import null_safe_join
from tallywire.operators.anomalies import (
    ACCOUNT_KEYS,
    DEFAULT_ANOMALY_RULE,
    AnomalyRule,
    filter_valid_transactions,
)
from tallywire.operators.recurrences import GROUP_START_COL, Kernel, map_in_order
from tallywire.operators.skew import SLICE_COL
from tallywire.operators.timeline import Timeline
from tallywire.schemas import EVENT_ORDER
from tallywire.storage.folders import materialize

_SLICE_KEYS = (*ACCOUNT_KEYS, SLICE_COL)
_HISTORY_FIELDS = [
    StructField("prior_count", LongType()),
    StructField("running_mean_before", DoubleType()),
]


def detect_anomalies_excluding_flagged(
    transactions: DataFrame, rule: AnomalyRule = DEFAULT_ANOMALY_RULE
) -> DataFrame:
    """Return the transactions that ``rule`` flags against the account's earlier unflagged amounts."""
    timeline = Timeline.of(
        filter_valid_transactions(transactions).select(*ACCOUNT_KEYS, *EVENT_ORDER),
        ACCOUNT_KEYS,
        EVENT_ORDER,
    )
    columns = [
        "account_id",
        "transaction_id",
        "amount",
        "running_mean_before",
        "event_time",
        "prior_count",
    ]
    empty_state = {"entry_count": lit(0).cast("long"), "entry_total": lit(0.0)}
    evaluated_df = _judge(
        timeline.whole.withColumns(empty_state), ACCOUNT_KEYS, rule
    ).select(*columns)
    if timeline.sliced is not None:
        sliced_df = _join_initial_states(
            timeline, _compute_initial_states(timeline, rule)
        )
        evaluated_df = evaluated_df.unionByName(
            _judge(sliced_df, _SLICE_KEYS, rule).select(*columns)
        )
    return evaluated_df.where(rule.flags())


def _join_initial_states(timeline: Timeline, states_df: DataFrame) -> DataFrame:
    # There is one row per slice of a hot account, so the task count bounds the broadcast size.
    states_df = broadcast(states_df.select(*_SLICE_KEYS, "entry_count", "entry_total"))
    return null_safe_join(timeline.sliced, states_df, _SLICE_KEYS).repartitionById(
        timeline.slices, SLICE_COL
    )


def _compute_initial_states(timeline: Timeline, rule: AnomalyRule) -> DataFrame:
    """Compute the count and sum of the unflagged amounts preceding each slice, iterating until convergence."""
    preceding_slices = (
        Window.partitionBy(*ACCOUNT_KEYS)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_state = {
        "entry_count": coalesce(F.sum("kept_count").over(preceding_slices), lit(0)),
        "entry_total": coalesce(F.sum("kept_total").over(preceding_slices), lit(0.0)),
    }
    has_converged = col("used_count").eqNullSafe(col("entry_count")) & col(
        "used_total"
    ).eqNullSafe(col("entry_total"))
    # Evaluate the first slice on its own so the others start from a realistic estimate.
    is_ready = (col("entry_count") > 0) | (count("*").over(preceding_slices) == 0)
    state_types = {
        "used_count": "long",
        "used_total": "double",
        "kept_count": "long",
        "kept_total": "double",
    }
    states_df = timeline.sliced.select(*_SLICE_KEYS).distinct()
    states_df = states_df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in state_types.items()}
    )
    while True:
        states_df = materialize(
            states_df.withColumns(initial_state).withColumn(
                "due", is_ready & ~has_converged
            )
        )
        pending_df = states_df.where("due")
        if pending_df.isEmpty():
            return states_df
        updated_df = (
            _judge(_join_initial_states(timeline, pending_df), _SLICE_KEYS, rule)
            .groupBy(*_SLICE_KEYS)
            .agg(
                F.max("entry_count").alias("used_count"),
                F.max("entry_total").alias("used_total"),
                count_if(~rule.flags()).alias("kept_count"),
                sum_where(~rule.flags()).alias("kept_total"),
            )
        )
        states_df = (
            states_df.where(~col("due"))
            .select(*updated_df.columns)
            .unionByName(updated_df)
        )


def _judge(df: DataFrame, keys: tuple[str, ...], rule: AnomalyRule) -> DataFrame:
    return map_in_order(
        df,
        keys,
        EVENT_ORDER,
        _build_history_kernel(rule.min_history, rule.threshold),
        _HISTORY_FIELDS,
    )


def _build_history_kernel(min_history: int, threshold: float) -> Kernel:
    """Build a kernel that adds the count and mean of prior unflagged amounts by fixed-point iteration per batch.

    A flag depends only on earlier flags, so each iteration finalises at least one more and the result is exact.
    """
    input_cols = ("amount", GROUP_START_COL, "entry_count", "entry_total")

    def kernel(batches):
        carried_state = (0.0, 0.0)
        for batch in batches:
            amounts, is_group_start, *state_arrays = (
                batch[name].to_numpy(zero_copy_only=False) for name in input_cols
            )
            group_ids = np.cumsum(is_group_start)
            initial_state = np.vstack(
                [carried_state, np.column_stack(state_arrays)[is_group_start]]
            )[group_ids]
            unflagged = np.ones(len(amounts), bool)
            prev_unflagged = None
            while not np.array_equal(unflagged, prev_unflagged):
                increments = np.column_stack([unflagged, amounts * unflagged])
                lagged_increments = np.where(
                    is_group_start[:, None],
                    0.0,
                    np.vstack([(0.0, 0.0), increments[:-1]]),
                )
                history = (
                    initial_state
                    + pd.DataFrame(lagged_increments)
                    .groupby(group_ids)
                    .cumsum()
                    .to_numpy()
                )
                counts = history[:, 0].astype(np.int64)
                means = np.where(counts > 0, history[:, 1] / counts.clip(1), amounts)
                unflagged, prev_unflagged = (counts < min_history) | (
                    np.abs(amounts) <= threshold * np.abs(means)
                ), unflagged
            carried_state = history[-1] + increments[-1]
            batch = batch.append_column("prior_count", pa.array(counts))
            yield batch.append_column("running_mean_before", pa.array(means))

    return kernel
