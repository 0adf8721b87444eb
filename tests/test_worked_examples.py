"""Small test cases with manually calculated expected results."""

from datetime import date, datetime

import pytest

from tallywire.plans import (
    ingest,
    live,
    models,
    reconciliation,
    recovery,
    reports,
    rollups,
)
from tests.support import (
    time_at,
    make_payload,
    make_posting,
    record,
    collect_sorted_tuples,
    write_tables,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on the given postings and returns its output DataFrame."""
    return lambda job, *postings: job(
        spark, write_tables(tmp_path, posted_txns=postings).path
    )


def test_posting_is_assigned_to_five_sliding_windows(result):
    postings = (
        make_posting("a", 5.0, 0),
        make_posting("b", -2.0, 120),
        make_posting("open", 1.0, 900),
    )
    windows_df = result(rollups.stream_sliding_revenue, *postings)
    assert collect_sorted_tuples(
        windows_df, "window_start", "total_amount", "txn_count", "refund_count"
    ) == [
        (time_at(-480), 5.0, 1, 0),
        *((time_at(start), 3.0, 2, 1) for start in (-360, -240, -120, 0)),
        (time_at(120), -2.0, 1, 1),
    ]


def test_hourly_aggregate_reports_sum_and_max_of_rollups(result):
    same_window_postings = [make_posting("a", 5.0, 0), make_posting(None, 4.0, 119)]
    other_postings = [
        make_posting("c", 7.0, 119, account_id="other"),
        make_posting("d", None, 3_599),
        make_posting("open", 1.0, 3_780),
    ]
    hourly_df = result(
        rollups.stream_hourly_from_rollups, *same_window_postings, *other_postings
    )
    assert collect_sorted_tuples(hourly_df, "*") == [
        (time_at(0), "pos_sys", 3, 3, 16.0, 9.0)
    ]


def test_top_accounts_include_previous_rank_outside_top_ten(result):
    first_hour = [
        make_posting("a", 1.0, 0, account_id=f"A{n:02d}") for n in range(1, 13)
    ]
    second_hour = [
        *[make_posting("b", 3.0, 3_600, account_id="A12")] * 2,
        make_posting("c", -1.0, 3_601, account_id="new"),
    ]
    ranked_rows = collect_sorted_tuples(
        result(reports.top_accounts_hourly, *first_hour, *second_hour), "*"
    )
    assert [row[3] for row in ranked_rows[:10]] == [f"A{n:02d}" for n in range(1, 11)]
    assert ranked_rows[10:] == [
        (time_at(3_600), "USD", 1, "A12", 3.0, 1, 12),
        (time_at(3_600), "USD", 2, "new", -1.0, 1, None),
    ]


def test_ledger_break_is_aged_from_first_day_of_current_imbalance(result):
    settled = [
        make_posting("a", 5.0, 0),
        make_posting("echo", 5.0, SECONDS_PER_DAY, source_system="gl_sys"),
    ]
    unsettled = [
        make_posting("b", 2.0, 3 * SECONDS_PER_DAY),
        make_posting(
            "c", 0.5, 4 * SECONDS_PER_DAY, arrived_at=time_at(9 * SECONDS_PER_DAY)
        ),
    ]
    breaks_df = result(reconciliation.ledger_break_aging, *settled, *unsettled)
    assert collect_sorted_tuples(breaks_df, "*") == [
        ("ACC-0001", "USD", 2.5, date(2024, 4, 4), 6)
    ]


def test_source_gaps_include_backlog_counts_and_ongoing_gaps(result):
    pos_postings = [
        make_posting("a", 1.0, 0),
        make_posting("b", 1.0, 1_800),
        make_posting("c", 1.0, 4_000),
    ]
    backlog_posting = make_posting("d", 1.0, 2_000, arrived_at=time_at(4_001))
    ledger_posting = make_posting("e", 1.0, 0, source_system="gl_sys")
    gaps_df = result(
        ingest.source_silence_gaps, *pos_postings, backlog_posting, ledger_posting
    )
    assert collect_sorted_tuples(gaps_df, "*") == [
        ("gl_sys", time_at(0), None, 0),
        ("pos_sys", time_at(1_800), time_at(4_000), 1),
    ]


def test_future_dated_losses_count_only_otherwise_on_time_rows(result):
    future_dated = make_posting("fast", 1.0, 1_200, arrived_at=time_at(0))
    retained = make_posting("spared", 2.0, 30)
    dropped = [make_posting("a", -4.0, 60), make_posting("b", 8.0, 61)]
    already_late = make_posting("c", 16.0, -900, arrived_at=time_at(62))
    losses_df = result(
        rollups.future_dated_losses, future_dated, retained, *dropped, already_late
    )
    assert collect_sorted_tuples(
        losses_df, "transaction_id", "lost_count", "lost_magnitude"
    ) == [("fast", 2, 12.0)]


def test_more_extreme_amount_has_higher_outlier_score(result):
    baseline_postings = [make_posting(f"t{n}", 10.0, n) for n in range(20)]
    scored_df = result(
        models.unsupervised_outlier_scores,
        *baseline_postings,
        make_posting("large", 1e9, 20),
        make_posting("larger", 1e12, 21),
    )
    scores = dict(collect_sorted_tuples(scored_df, "transaction_id", "outlier_score"))
    assert scores["larger"] > scores["large"] > scores["t10"]


def test_transaction_before_unix_epoch_is_published(spark, tmp_path):
    postings = [
        make_posting("old", 2.0, 0, event_time=datetime(1969, 12, 31, 12, 1)),
        make_posting("new", 1.0, 0),
    ]
    records = [
        record(offset, make_payload(row), log_time=time_at(-60))
        for offset, row in enumerate(postings)
    ]
    path = write_tables(tmp_path, txn_log=records).path
    assert collect_sorted_tuples(
        live.stream_windowed_rollups(spark, path), "window_start", "aggregation_id"
    ) == [(datetime(1969, 12, 31, 12), "ACC-0001_pos_sys_19691231120000")]
    outcomes_df = recovery.log_control_totals(spark, path)
    assert collect_sorted_tuples(outcomes_df, "fate", "total_amount") == [
        ("open", 1.0),
        ("published", 2.0),
    ]
