"""Tests that stateful operators produce the same results regardless of micro-batch boundaries."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tallywire.plans import baselines_sql, reconciliation_sql
from tallywire.plans.live import wall_clock_state_expiry
from tallywire.schemas import ARRIVAL_ORDER
from tallywire.storage.folders import CHECKPOINT_DIR_CONF
from tallywire.streaming.dedup import keep_first_arrivals
from tallywire.streaming.detectors import (
    BASELINE_SCHEMA,
    ExpiringMeanDetector,
    RunningMeanDetector,
    SessionMeanDetector,
    EwmaDetector,
    WindowSpikeDetector,
)
from tallywire.streaming.folds import EwmaReducer, reduce_frames
from tallywire.streaming.layout import Layout
from tallywire.streaming.ledger import report_missing_echoes
from tallywire.streaming.progress import late_rows
from tallywire.streaming.runner import Target, stopping
from tallywire.streaming.stateful import read_sharded_state
from tests.loops import running_alerts, weighted_alerts
from tests.support import (
    FileStreamFeed,
    InputTables,
    assert_same_rows,
    time_at,
    group_rows,
    make_posting,
    collect_sorted_tuples,
)

BATCH_BOUNDARIES = [time_at(-86_000), time_at(60), time_at(1_900)]


def split_into_batches(tables: InputTables, time_col: str) -> Iterable[list[dict]]:
    rows = tables.sql(f"SELECT * FROM posted_txns WHERE {time_col} IS NOT NULL")
    rows_with_batch = (
        row | {"batch": sum(row[time_col] >= boundary for boundary in BATCH_BOUNDARIES)}
        for row in rows
    )
    return group_rows(rows_with_batch, ["batch"], ["batch"]).values()


def deliver(feed: FileStreamFeed, tables: InputTables, time_col: str) -> None:
    for batch in split_into_batches(tables, time_col):
        feed.add(*batch)


@pytest.fixture
def target(root) -> Target:
    return Target.under(root, "output")


@pytest.mark.parametrize(
    "detector",
    [RunningMeanDetector(ARRIVAL_ORDER), ExpiringMeanDetector(order=ARRIVAL_ORDER)],
    ids=["lasting", "expiring"],
)
def test_running_means_match_reference_implementation_across_batches(
    spark, awkward, small_slices, feed, target, detector
):
    deliver(feed, awkward, "arrived_at")
    initial_scratch_dirs = set(os.listdir(spark.conf.get(CHECKPOINT_DIR_CONF)))
    sink = detector.start(feed.stream(spark), target)
    assert_same_rows(
        sink.result().drop("is_anomaly", "detected_at"), running_alerts(awkward)
    )
    assert sum(progress.numInputRows for progress in sink.query.recentProgress) == len(
        feed.rows
    )
    assert set(os.listdir(spark.conf.get(CHECKPOINT_DIR_CONF))) == initial_scratch_dirs


@pytest.mark.parametrize(
    ("start", "time", "expected"),
    [
        (EwmaDetector().start, "arrived_at", weighted_alerts),
        (
            SessionMeanDetector().start,
            "arrived_at",
            lambda tables: tables.sql(baselines_sql.SESSION_ALERTS),
        ),
        (
            WindowSpikeDetector().start,
            "event_time",
            lambda tables: tables.sql(baselines_sql.WINDOW_SPIKES),
        ),
        (
            report_missing_echoes,
            "event_time",
            lambda tables: tables.sql(reconciliation_sql.MISSING_LEDGER_POSTINGS),
        ),
    ],
    ids=["weighted", "spells", "windows", "echoes"],
)
def test_stateful_results_are_independent_of_batch_boundaries(
    spark, awkward, small_slices, feed, target, start, time, expected
):
    for batch in split_into_batches(awkward, time):
        feed.add(*batch)
        output_df = start(feed.stream(spark), target).result()
    assert_same_rows(output_df.drop("detected_at"), expected(awkward))


@pytest.fixture
def spilling(spark) -> Iterator[None]:
    """Force every sort to spill to disk after seven rows."""
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_conf = spark._jsc.sc().env().conf()
    spark_conf.set(key, "7")
    yield
    spark_conf.remove(key)


@pytest.mark.parametrize("sliced", [False, True], ids=["whole", "sliced"])
@pytest.mark.parametrize(
    ("detector", "mean"),
    [(SessionMeanDetector(), 32.5), (EwmaDetector(), 100 - 90 * 0.9**20)],
    ids=["spells", "weighted"],
)
def test_counts_all_duplicates_at_end_of_batch_when_sort_spills(
    spark, request, spilling, feed, target, sliced, detector, mean
):
    if sliced:
        request.getfixturevalue("small_slices")
    feed.add(
        *(make_posting("usual", 10.0, n // 20) for n in range(60)),
        *[make_posting("copy", 100.0, 60)] * 20,
    )
    feed.add(make_posting("spike", 1000.0, 61))
    alerts_df = (
        detector.start(feed.stream(spark), target)
        .result()
        .where("transaction_id = 'spike'")
    )
    assert collect_sorted_tuples(alerts_df, alerts_df.columns[3]) == [
        (pytest.approx(mean),)
    ]
    (state_row,) = (
        read_sharded_state(spark, target.checkpoint)
        .withColumnRenamed("amounts", "running_count")
        .collect()
    )
    assert state_row.running_count == 81


def test_extreme_amount_does_not_reduce_precision_of_prior_baseline(
    spark, feed, target
):
    feed.add(*(make_posting(f"usual{n}", 0.1, n) for n in range(5)))
    feed.add(make_posting("spike", 0.5, 10), make_posting("absurd", 1e300, 11))
    alerts_df = (
        RunningMeanDetector(ARRIVAL_ORDER).start(feed.stream(spark), target).result()
    )
    assert collect_sorted_tuples(alerts_df, "running_mean_before") == [
        (pytest.approx(0.1, rel=1e-12),),
        (pytest.approx(1 / 6),),
    ]


def test_hot_key_is_reduced_to_bounded_summary_before_ewma_state_update():
    reducer = EwmaReducer(0.5, ("time",))
    amounts = np.random.default_rng(0).exponential(size=9000)
    input_pdf = pd.DataFrame(
        {"account_id": None, "time": range(9000), "amount": amounts, "amounts": 1}
    ).sample(frac=1)
    summaries = [
        next(reduce_frames(reducer, [input_pdf[partition_id::3]]))
        for partition_id in range(3)
    ]
    empty_state = pd.DataFrame(
        {"account_id": np.empty(0, object), "running_count": [], "running_mean": []}
    )
    _, updated_state = reducer.advance(
        empty_state, next(reduce_frames(reducer, summaries)), 0
    )
    assert max(map(len, summaries)) < 1100
    assert updated_state.values.tolist() == [
        [
            None,
            9000,
            pytest.approx(pd.Series(amounts).ewm(1, adjust=False).mean()[8999]),
        ]
    ]


def test_idle_sessions_are_evicted_from_state(spark, feed, target):
    feed.add(
        make_posting("a", 1.0, 0, account_id="idle"),
        make_posting("b", 1.0, 1, account_id="on the limit"),
    )
    feed.add(make_posting("c", 1.0, 1_801, account_id="active"))
    feed.add(make_posting("no amount", None, 9_000))
    SessionMeanDetector().start(feed.stream(spark), target).wait()
    assert collect_sorted_tuples(
        read_sharded_state(spark, target.checkpoint), "account_id"
    ) == [("active",), ("on the limit",)]


def test_replay_evicts_expired_baselines_using_simulated_clock(spark, recorded, root):
    wall_clock_state_expiry(spark, recorded.path, root)
    state_df = read_sharded_state(
        spark, f"{Layout.open(spark, root, 'v2').checkpoints}/anomalies"
    )
    assert set(
        collect_sorted_tuples(state_df.selectExpr("timestamp_micros(expires)"), "*")
    ) == {(time_at(1_800),), (time_at(2_700),)}


def test_saved_baselines_are_loaded_only_on_first_start(spark, feed, target):
    for transaction_id, amount, saved_mean in [
        ("first", 70.0, 10.0),
        ("second", 81.0, 1e6),
    ]:
        feed.add(make_posting(transaction_id, amount, len(feed.rows)))
        baselines_df = spark.createDataFrame(
            [("ACC-0001", 5, saved_mean)], BASELINE_SCHEMA
        )
        alerts_df = (
            RunningMeanDetector(ARRIVAL_ORDER)
            .start(feed.stream(spark), target, saved=baselines_df)
            .result()
        )
    assert collect_sorted_tuples(alerts_df, "prior_count", "running_mean_before") == [
        (5, 10.0),
        (6, 20.0),
    ]


def test_unmatched_postings_stay_in_state_until_slower_source_watermark_advances(
    spark, feed, target
):
    def make_ledger_posting(amount: float, seconds: float) -> dict:
        return make_posting(f"booked {amount}", amount, seconds, source_system="gl_sys")

    def process_and_get_unmatched_and_late_count() -> tuple[list[tuple], int]:
        sink.query.processAllAvailable()
        return collect_sorted_tuples(sink.read(), "transaction_id"), sum(
            map(late_rows, sink.query.recentProgress)
        )

    feed.add(
        make_posting("echoed", 1.0, 0),
        make_posting("too", 1.0, 0),
        make_posting("slow", 2.0, 0),
        make_posting("recent", 3.0, 5_000),
    )
    feed.add(make_ledger_posting(1.0, 600), make_ledger_posting(2.0, 601))
    sink = report_missing_echoes(
        feed.stream(spark), replace(target, every=timedelta(milliseconds=100))
    )
    with stopping([sink.query]):
        assert process_and_get_unmatched_and_late_count() == ([], 0)
        feed.add(make_ledger_posting(4.0, 2_000), make_posting("too late", 5.0, -9_000))
        assert process_and_get_unmatched_and_late_count() == ([("slow",)], 1)
    assert set(
        collect_sorted_tuples(
            read_sharded_state(spark, target.checkpoint), "transaction_id"
        )
    ) == {("booked 4.0",), ("recent",)}


def test_drops_duplicate_transaction_ids_regardless_of_delay_or_payload(
    spark, feed, target
):
    feed.add(
        make_posting("t", 2.0, 1),
        make_posting("t", 1.0, 0),
        make_posting("T", 3.0, 0),
        make_posting(None, 4.0, 0),
    )
    feed.add(
        make_posting("t", 5.0, 30 * 86_400),
        make_posting("t", 1.0, 0),
        make_posting("", 6.0, 0),
    )
    deduplicated_df = keep_first_arrivals(feed.stream(spark), target).result()
    assert collect_sorted_tuples(deduplicated_df, "transaction_id", "amount") == [
        ("", 6.0),
        ("T", 3.0),
        ("t", 1.0),
    ]
    assert collect_sorted_tuples(
        spark.read.format("statestore").load(target.checkpoint), "value.*"
    ) == [(1,), (1,), (1,), (4,)]
