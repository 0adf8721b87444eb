"""Tests for when windows are emitted and which late rows are dropped in each micro-batch."""

from tallywire.operators.lateness import compute_rollup_versions, with_watermark
from tallywire.operators.rollups import compute_account_sessions, flatten, rollup
from tallywire.storage.tables import AppendTable
from tallywire.streaming.runner import Target
from tallywire.streaming.sinks import to_commits, to_parquet
from tests.support import time_at, make_dataframe, make_posting, collect_sorted_tuples


def collect_rollups_by_batch(spark, feed, root, output_mode) -> list[tuple]:
    """Run the rollup stream and return the batch ID, window start, total and count of each emitted row."""
    rollups_df = flatten(rollup(feed.stream(spark)))
    target = Target.under(root, output_mode)
    to_commits(rollups_df, target, output_mode).wait()
    output_df = AppendTable(spark, target.output, rollups_df.schema).read(
        with_commit=True
    )
    rows = collect_sorted_tuples(
        output_df, "commit", "window_start", "total_amount", "txn_count"
    )
    return [(int(commit.removeprefix("batch-")), *rest) for commit, *rest in rows]


def test_row_is_counted_in_batch_that_closes_its_window(spark, feed, root):
    feed.add(
        make_posting("a", 10.0, 30),
        make_posting("b", 20.0, 119.999),
        make_posting("edge", 1.0, 120),
    )
    feed.add(make_posting("c", 5.0, 300))
    feed.add(
        make_posting("just in time", 100.0, 60),
        make_posting("d", 7.0, 130),
        make_posting("e", 3.0, 0, event_time=None),
    )
    feed.add(make_posting("f", 1000.0, 420.0005), make_posting("g", None, 421))
    assert collect_rollups_by_batch(spark, feed, root, "append") == [
        (2, time_at(0), 130.0, 3),
        (4, time_at(120), 8.0, 2),
    ]


def test_batch_lateness_analysis_matches_streaming_output(spark, feed, root):
    batches = [
        [make_posting("a", 10.0, 30)],
        [make_posting("b", 5.0, 300.0009)],
        [make_posting("c", 6.0, 301), make_posting("just in time", 1.0, 119)],
        [make_posting("late", 100.0, 60), make_posting("d", 7.0, 130)],
    ]
    for batch_id, rows in enumerate(batches):
        feed.add(*(row | {"arrived_at": time_at(30 * batch_id)} for row in rows))
    postings_df = make_dataframe(spark, "posted_txns", feed.rows)
    assert collect_sorted_tuples(
        with_watermark(postings_df).where("is_late"), "transaction_id", "watermark"
    ) == [("late", time_at(120))]
    emitted_rows = [
        (time_at(30 * batch_id + 30), *rest)
        for batch_id, *rest in collect_rollups_by_batch(spark, feed, root, "update")
    ]
    assert emitted_rows == collect_sorted_tuples(
        compute_rollup_versions(postings_df),
        "trigger_time",
        "window_start",
        "total_amount",
        "txn_count",
    )


def test_session_spans_batches_and_gap_equal_to_idle_timeout(spark, feed, root):
    feed.add(make_posting("a", 1.0, 0))
    feed.add(
        make_posting("b", 2.0, 1_800),
        make_posting("c", 4.0, 3_600.000001),
        make_posting("d", 8.0, 9_000),
    )
    sessions_df = to_parquet(
        compute_account_sessions(feed.stream(spark)), Target.under(root, "sessions")
    ).result()
    assert collect_sorted_tuples(
        sessions_df, "session_start", "session_end", "total_amount"
    ) == [
        (time_at(0), time_at(3_600), 3.0),
        (time_at(3_600.000001), time_at(5_400.000001), 4.0),
    ]
