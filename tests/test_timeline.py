"""Tests that hot keys are split across partitions without changing the results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, median, spark_partition_id, when

from tallywire.functions.joins import null_safe_join
from tallywire.operators.quantiles import (
    nearest_rank,
    get_values_at_ranks,
    with_selected_median,
    with_sorted_median,
)
from tallywire.operators.recurrences import prefix_scan
from tallywire.operators.skew import SLICE_COL, find_hot_keys, join_salted
from tallywire.operators.timeline import (
    Timeline,
    count,
    running_max,
    running_min,
    running_sum,
)
from tallywire.session import overridden
from tests.support import (
    assert_same_rows,
    group_rows,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark, small_slices) -> DataFrame:
    """Return a DataFrame with a third of its rows on one key, a third on null, and the rest in small groups."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "busy").when(
        row_id % 3 == 1, (row_id % 100).cast("string")
    )
    value = when(row_id % 11 > 0, row_id * 37 % 101 - 50)
    return spark.range(1_800).select(
        key.alias("key"), (row_id * 7 % 1_801).alias("time"), value.alias("value")
    )


def test_only_keys_exceeding_per_task_row_threshold_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_sorted_tuples(
        skewed.where(hot_keys.condition).select("key").distinct(), "key"
    ) == [(None,), ("busy",)]
    assert find_hot_keys(skewed, ["time"]) is None


@pytest.mark.parametrize(
    ("size", "distinct"), [(500, False), (3_000, False), (3_000, True)]
)
def test_partition_size_stays_bounded_as_row_count_grows(
    spark, small_tasks, size, distinct
):
    df = spark.range(size).select(
        floor(col("id") / 2).alias("key"), (col("id") % 2).alias("time")
    )
    numbered_df = (
        Timeline.of(df, ["key"], ["time"], distinct).before(position=count()).rows()
    )
    result = collect_dicts(numbered_df.withColumn("task", spark_partition_id()))
    assert len(result) == size
    assert all(row["position"] == row["time"] for row in result)
    assert max(map(len, group_rows(result, ["task"]).values())) <= 200


def test_key_exceeding_task_size_is_sliced_regardless_of_row_fraction(
    spark, small_slices, small_tasks
):
    key = when(col("id") >= 250, col("id"))
    df = spark.range(5_000).select(key.alias("key"), col("id").alias("time"))
    numbered_df = Timeline.of(df, ["key"], ["time"]).before(position=count()).rows()
    hot_key_rows = group_rows(
        collect_dicts(numbered_df.withColumn("task", spark_partition_id())),
        ["key"],
        ["time"],
    )[
        None,
    ]
    assert [row["position"] for row in hot_key_rows] == list(range(250))
    assert max(map(len, group_rows(hot_key_rows, ["task"]).values())) <= 100


def test_slices_are_contiguous_and_bounded_in_size(skewed):
    sliced_rows = collect_dicts(Timeline.of(skewed, ["key"], ["time"]).sliced)
    assert (
        max(map(len, group_rows(sliced_rows, [SLICE_COL]).values()))
        < len(sliced_rows) / 8
    )
    for rows in group_rows(sliced_rows, ["key"], ["time"]).values():
        assert [row[SLICE_COL] for row in rows] == sorted(
            row[SLICE_COL] for row in rows
        )


def test_duplicate_rows_are_distributed_across_partitions(spark, small_slices):
    duplicates_df = spark.range(800, numPartitions=8).select(
        lit("busy").alias("key"), lit(0).alias("time")
    )
    timeline = Timeline.of(duplicates_df, ["key"], ["time"])
    assert (
        max(map(len, group_rows(collect_dicts(timeline.sliced), [SLICE_COL]).values()))
        <= 100
    )
    numbered_df = (
        timeline.before(position=count())
        .rows()
        .withColumn("task", spark_partition_id())
    )
    assert collect_sorted_tuples(numbered_df, "position") == [(n,) for n in range(800)]
    assert (
        max(map(len, group_rows(collect_dicts(numbered_df), ["task"]).values())) <= 100
    )


@pytest.mark.parametrize(
    "frame", [Timeline.before, Timeline.through, Timeline.after, Timeline.overall]
)
def test_sliced_aggregates_match_unsliced_window_aggregates(skewed, frame):
    aggregates = {
        "n": count("value"),
        "sum": running_sum("value"),
        "top": running_max("value"),
        "bottom": running_min("value"),
    }
    unsliced = frame(Timeline(("key",), ("time",), skewed), **aggregates)
    sliced = frame(Timeline.of(skewed, ["key"], ["time"]), **aggregates)
    assert_same_rows(sliced.rows(), collect_dicts(unsliced.rows()))


def test_salted_join_distributes_hot_keys_and_preserves_all_rows(spark, skewed):
    lookup_df = spark.createDataFrame(
        [("busy", 1), (None, 2), ("1", 3), ("absent", 4)], "key string, found int"
    )
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = join_salted(
            skewed.repartition(8),
            lookup_df,
            ["key"],
            "left",
            find_hot_keys(skewed, ["key"]),
        )
        assert_same_rows(
            joined_df, collect_dicts(null_safe_join(skewed, lookup_df, ["key"], "left"))
        )
        partition_ids = {
            partition_id
            for key, partition_id in collect_sorted_tuples(
                joined_df, "key", spark_partition_id()
            )
            if key == "busy"
        }
    assert len(partition_ids) > 2


def test_prefix_scan_propagates_state_across_slices_and_arrow_batches(spark, skewed):
    def compose(left, right):
        return left[0] * right[0] % 1_009, (left[1] * right[0] + right[1]) % 1_009

    timeline = Timeline.of(skewed.fillna(0), ["key"], ["time"])
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = collect_dicts(
            prefix_scan(
                timeline, compose, scale=lit(3).cast("long"), digest=F.abs("value")
            )
        )
    assert len(result) == 1_800
    for rows in group_rows(result, ["key"], ["time"]).values():
        digest = None
        for row in rows:
            assert row["digest_before"] == digest
            digest = (3 * (digest or 0) + abs(row["value"])) % 1_009
            assert row["digest"] == digest


@pytest.mark.parametrize("with_median", [with_sorted_median, with_selected_median])
def test_medians_are_exact(skewed, with_median):
    df = skewed.dropna(subset="value")
    actual_df = (
        with_median(df, ["key"], "value", "median")
        .select("key", "size", "median")
        .distinct()
    )
    expected_df = df.groupBy("key").agg(
        F.count("*").alias("size"), median("value").alias("median")
    )
    assert_same_rows(actual_df, collect_dicts(expected_df))


def test_percentiles_are_exact_when_all_values_share_one_bin(spark, small_slices):
    df = spark.range(1_000).select(
        lit("a").alias("key"), (col("id") + 10**15).alias("value")
    )
    actual_df = get_values_at_ranks(
        df, ["key"], "value", {"p1": nearest_rank(1), "p99": nearest_rank(99)}
    )
    assert collect_sorted_tuples(actual_df, "size", "p1", "p99") == [
        (1_000, 10**15 + 9, 10**15 + 989)
    ]
