"""Tests that jobs with sinks are idempotent when rerun in the same directory and fail on data loss."""

import pytest
from pyspark.sql.functions import col

from tallywire.operators.controls import (
    ControlMismatch,
    validate_published_totals,
    summarize_record_outcomes,
)
from tallywire.operators.restatements import merge_late_rows, publish_rollups
from tallywire.operators.rollups import rollup
from tallywire.plans import (
    anomalies,
    baselines,
    ingest,
    live,
    offsets,
    recovery,
    reports,
    rollups,
)
from tallywire.plans.replay import CUTOVER
from tallywire.storage.tables import read_published
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_posting,
    collect_dicts,
    collect_sorted_tuples,
)

JOBS_WITH_SINKS = [
    live.rollups_and_alerts_job,
    live.topic_to_topic_job,
    recovery.restart_anomaly_alerts,
    recovery.archive_and_replay_log,
    rollups.rollup_backfill,
    rollups.late_correction_merge,
    anomalies.anomaly_backfill,
    baselines.stream_account_baselines,
    ingest.csv_export_replay,
    offsets.resume_from_saved_offsets,
    reports.approx_active_accounts,
]


@pytest.mark.parametrize("job", JOBS_WITH_SINKS, ids=lambda job: job.__name__)
def test_rerun_is_idempotent(spark, awkward, root, job):
    first_run_rows = collect_dicts(job(spark, awkward.path, root))
    assert first_run_rows
    assert_same_rows(job(spark, awkward.path, root), first_run_rows)


def test_merging_late_rows_is_idempotent(spark, root):
    table = publish_rollups(
        make_dataframe(
            spark, "posted_txns", [make_posting("a", 1.0, 0, account_id=None)]
        ),
        root,
    )
    late_df = make_dataframe(
        spark,
        "posted_txns",
        [make_posting("b", 2.0, 1, account_id=None), make_posting("c", None, 1)],
    )
    for _ in range(2):
        merge_late_rows(table, late_df)
        assert collect_sorted_tuples(
            table.read(),
            "account_id",
            "total_amount",
            "txn_count",
            "total_before",
            "change_kind",
        ) == [
            (None, 3.0, 2, 1.0, "updated"),
            ("ACC-0001", None, 1, None, "inserted"),
        ]
    merge_late_rows(
        table,
        make_dataframe(
            spark, "posted_txns", [make_posting("d", 4.0, 2, account_id=None)]
        ),
    )
    merge_late_rows(table, late_df.repartition(2))
    assert collect_sorted_tuples(table.read(), "total_amount") == [(None,), (7.0,)]


def test_out_of_range_offsets_are_reported_and_raise_with_fail_on_data_loss(
    spark, awkward, root
):
    with pytest.raises(offsets.DataLoss, match="1 partitions"):
        offsets.resume_from_saved_offsets(
            spark, awkward.path, root, fail_on_data_loss=True
        )
    report_df = read_published(spark, f"{root}/resume_positions")
    assert collect_sorted_tuples(report_df, "log_partition", "status") == [
        (0, "ok"),
        (1, "expired"),
        (2, "no_position"),
    ]


def test_invalid_saved_state_is_quarantined(spark, awkward, root):
    baselines.migrate_saved_baselines(spark, awkward.path, root)
    reasons = dict(
        collect_sorted_tuples(
            read_published(spark, f"{root}/quarantined_baselines"),
            "state_tuple",
            "reason",
        )
    )
    assert reasons.items() >= {
        ("[9.0]", "bad_layout"),
        ("[2.5, 1.0]", "bad_count"),
        ("[9.0, NaN]", "bad_mean"),
    }
    assert "[9.0, 20.5]" not in reasons


def test_validation_rejects_rollups_that_do_not_match_control_totals(spark):
    closed_window_rows = [
        make_posting("a", 1.0, 0),
        make_posting("b", 2.0, 0, source_system=None),
    ]
    postings_df = make_dataframe(
        spark, "posted_txns", [*closed_window_rows, make_posting("open", 4.0, 300)]
    )
    outcomes_df = summarize_record_outcomes(
        postings_df.withColumn("log_time", col("arrived_at")), CUTOVER
    )
    rollups_df = rollup(make_dataframe(spark, "posted_txns", closed_window_rows))
    validate_published_totals(outcomes_df, rollups_df)
    wrong_amount_df = rollups_df.withColumn("total_amount", col("total_amount") + 0.01)
    for invalid_df in (
        rollups_df.dropna(subset="source_system"),
        rollups_df.union(rollups_df),
        wrong_amount_df,
    ):
        with pytest.raises(ControlMismatch):
            validate_published_totals(outcomes_df, invalid_df)
