"""Tests that requests and responses are matched in FIFO order, however many rows share a key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tallywire.operators.matching import match_fifo
from tallywire.operators.reconciliation import match_postings

MATCH_TOLERANCE = 3


def reference_fifo_matches(rows: list[tuple]) -> set[frozenset]:
    """Return the transaction IDs of each matched pair and each unmatched row."""
    groups, unmatched_responses = set(), sorted({row for row in rows if row[3]})
    for key, second, txn_id, _ in sorted({row for row in rows if not row[3]}):
        matched = [
            row
            for row in unmatched_responses
            if row[0] == key and 0 <= row[1] - second <= MATCH_TOLERANCE
        ][:1]
        unmatched_responses = [row for row in unmatched_responses if row not in matched]
        groups.add(frozenset([txn_id, *(row[2] for row in matched)]))
    return groups | {frozenset([row[2]]) for row in unmatched_responses}


@pytest.mark.parametrize("sliced", [False, True])
def test_single_pairs_and_long_queues_match_reference_implementation(
    spark, request, sliced
):
    if sliced:
        request.getfixturevalue("small_slices")
    rng = random.Random(0)
    events = [("request alone", 0, False), ("answer alone", 0, True)]
    for delay in range(-1, MATCH_TOLERANCE + 2):
        events += [(f"delay {delay}", 0, False), (f"delay {delay}", delay, True)]
    events += [
        (f"few {rng.randrange(40)}", rng.randrange(8), rng.random() < 0.5)
        for _ in range(120)
    ]
    events += [("many", rng.randrange(150), rng.random() < 0.5) for _ in range(200)]
    rows = [
        (key, second, f"t{index}", is_response)
        for index, (key, second, is_response) in enumerate(events)
    ]
    rows += rows[::3]
    input_df = spark.createDataFrame(
        rows, "key string, second int, transaction_id string, is_answer boolean"
    )
    events_df = input_df.withColumn("event_time", timestamp_seconds("second"))

    result = match_fifo(
        events_df, ["key"], timedelta(seconds=MATCH_TOLERANCE)
    ).collect()
    groups = defaultdict(set)
    for row in result:
        groups[row.key, row.pair].add(row.transaction_id)
    assert len(result) == len(events)
    assert set(map(frozenset, groups.values())) == reference_fifo_matches(rows)


def test_match_fifo_limits_rows_per_task(spark, small_tasks):
    row_id = col("id")
    events_df = spark.range(1_600).select(
        floor(row_id / 2).alias("key"),
        timestamp_seconds(row_id).alias("event_time"),
        row_id.cast("string").alias("transaction_id"),
        (row_id % 2 == 1).alias("is_answer"),
    )
    matched_df = match_fifo(events_df, ["key"], timedelta(seconds=MATCH_TOLERANCE))
    rows_with_task = matched_df.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.key, row.pair) for row in rows_with_task) == {
        (key, 1): 2 for key in range(800)
    }
    assert max(Counter(row.task for row in rows_with_task).values()) <= 150


@pytest.mark.parametrize("accounts", [800, 1])
def test_match_postings_limits_postings_per_task(
    spark, small_slices, small_tasks, accounts
):
    row_id = col("id")
    postings_df = spark.range(1_600).select(
        row_id.cast("string").alias("transaction_id"),
        (floor(row_id / 2) % accounts).cast("string").alias("account_id"),
        when(row_id % 2 == 1, "gl_sys").otherwise("pos_sys").alias("source_system"),
        lit(9.5).alias("amount"),
        lit("USD").alias("currency"),
        timestamp_seconds(row_id).alias("event_time"),
    )
    rows_with_task = (
        match_postings(postings_df).withColumn("task", spark_partition_id()).collect()
    )
    pair_counts = Counter(
        (row.source_transaction_id, row.ledger_transaction_id) for row in rows_with_task
    )
    assert pair_counts == {
        (str(source_id), str(source_id + 1)): 1 for source_id in range(0, 1_600, 2)
    }
    assert 2 * max(Counter(row.task for row in rows_with_task).values()) <= 150
