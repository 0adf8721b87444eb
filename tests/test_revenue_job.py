"""Tests for starting, stopping, resetting and redeploying the revenue job."""

import logging
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallywire.operators.rollups import RollupSpec
from tallywire.plans.recovery import crash_before_commit
from tallywire.sources.log import FileBackedKafkaTopic, ParquetLog
from tallywire.storage.compaction import compact_rollups
from tallywire.storage.marked_table import read_committed
from tallywire.streaming.archive import ArchivedLog
from tallywire.streaming.detectors import ExpiringMeanDetector
from tallywire.streaming.job import ALERTS, LIVE_VIEW, ROLLUPS, JobOptions, RevenueJob
from tallywire.streaming.layout import IncompatibleCheckpointError
from tallywire.streaming.runner import stopping
from tests.support import time_at, make_posting, snapshot_files, collect_sorted_tuples

BASELINE_POSTINGS = [make_posting(f"usual{n}", 10.0, n) for n in range(5)]


@pytest.fixture
def job(spark, log, root):
    """Return a factory that creates a new job on the same paths, simulating a process restart."""
    default_options = JobOptions(start="earliest", bounded=True)
    return lambda **overrides: RevenueJob(
        spark, ParquetLog(log.path), root, replace(default_options, **overrides)
    )


def run_to_completion(job: RevenueJob, *tables: str) -> RevenueJob:
    job.run(tables)
    return job


def delete_last_checkpoint_commits(job: RevenueJob) -> None:
    for commits_dir in Path(job.layout.checkpoints).glob("*/commits"):
        max(commits_dir.glob("[0-9]")).unlink()


def get_window_totals(job: RevenueJob) -> list[tuple]:
    return collect_sorted_tuples(job.rollups(), "window.start", "total_amount")


def alerts(job: RevenueJob) -> list[tuple]:
    return collect_sorted_tuples(job.alerts(), "transaction_id", "running_mean_before")


def test_writes_rollups_and_alerts_as_plain_parquet_with_utc_timestamps(
    spark, job, log
):
    log.send(
        *BASELINE_POSTINGS,
        make_posting("no amount", None, 5),
        make_posting("refund", -41.0, 300),
    )
    started_at = datetime.now(UTC).replace(tzinfo=None)
    completed_job = run_to_completion(job(live_view=True))
    rollups_df, alerts_df = (
        spark.read.parquet(f"{completed_job.layout.output}/{table}")
        for table in (ROLLUPS, ALERTS)
    )
    assert collect_sorted_tuples(
        rollups_df,
        "window.start",
        "window.end",
        "total_amount",
        "txn_count",
        "aggregation_id",
    ) == [(time_at(0), time_at(120), 50.0, 6, "ACC-0001_pos_sys_20240401000000")]
    assert collect_sorted_tuples(
        alerts_df, "transaction_id", "running_mean_before", "is_anomaly"
    ) == [("refund", 10.0, "true")]
    for (timestamp,) in collect_sorted_tuples(
        rollups_df, "batch_timestamp"
    ) + collect_sorted_tuples(alerts_df, "detected_at"):
        assert started_at <= timestamp <= datetime.now(UTC).replace(tzinfo=None)
    assert collect_sorted_tuples(
        completed_job.live_rollups(), "window_start", "total_amount"
    ) == [(time_at(0), 50.0), (time_at(240), -41.0)]
    assert collect_sorted_tuples(
        completed_job.open_windows(), "window_start", "total_amount"
    ) == [(time_at(240), -41.0)]
    assert collect_sorted_tuples(completed_job.baselines(), "*") == [
        ("ACC-0001", 6, 1.5)
    ]


def test_restart_resumes_without_rereading_input_or_duplicating_output(job, log):
    log.send(*BASELINE_POSTINGS, make_posting("open", 10.0, 300))
    output_path = run_to_completion(job()).layout.output
    output_snapshot = snapshot_files(output_path)
    Path(log.path, "1.parquet").unlink()
    run_to_completion(job())
    assert snapshot_files(output_path) == output_snapshot
    log.send(
        make_posting("late", 10.0, 60),
        make_posting("spike", 90.0, 301),
        make_posting("next", 10.0, 540),
    )
    restarted_job = run_to_completion(job())
    assert get_window_totals(restarted_job) == [
        (time_at(0), 50.0),
        (time_at(240), 100.0),
    ]
    assert collect_sorted_tuples(
        restarted_job.alerts(), "transaction_id", "prior_count"
    ) == [("spike", 7)]


def test_query_failure_stops_all_queries_and_restart_recovers(spark, job, log):
    def fail_alert_commit(batch_df):
        if "is_anomaly" in batch_df.columns:
            raise OSError("no room for alerts")

    log.send(*BASELINE_POSTINGS, make_posting("spike", 90.0, 300))
    unbounded_job = job(bounded=False, every=timedelta(seconds=1))
    with pytest.raises(StreamingQueryException, match="no room for alerts"):
        unbounded_job.run(before_commit=fail_alert_commit)
    assert not spark.streams.active and not alerts(unbounded_job)
    recovered_job = run_to_completion(job())
    assert (get_window_totals(recovered_job), alerts(recovered_job)) == (
        [(time_at(0), 50.0)],
        [("spike", 10.0)],
    )


def test_batch_written_without_checkpoint_commit_is_counted_once(job, log):
    log.send(*BASELINE_POSTINGS, make_posting("spike", 70.0, 300))
    delete_last_checkpoint_commits(run_to_completion(job()))
    run_to_completion(job())
    log.send(make_posting("second spike", 81.0, 301))
    replayed_job = run_to_completion(job())
    assert get_window_totals(replayed_job) == [(time_at(0), 50.0)]
    assert alerts(replayed_job) == [("second spike", 20.0), ("spike", 10.0)]


def test_fresh_start_from_latest_skips_backlog_only_once(job, log):
    log.send(*BASELINE_POSTINGS, make_posting("old spike", 90.0, 300))
    old_output_path = run_to_completion(job()).layout.output
    output_snapshot = snapshot_files(old_output_path)
    log.send(make_posting("backlog", 5_000.0, 400))
    job(fresh_start=True, start="latest")
    log.send(
        *(make_posting(f"new{n}", 1.0, 600) for n in range(5)),
        make_posting("new spike", 5.0, 900),
    )
    restarted_job = run_to_completion(job(start="latest"))
    assert (get_window_totals(restarted_job), alerts(restarted_job)) == (
        [(time_at(600), 5.0)],
        [("new spike", 1.0)],
    )
    assert snapshot_files(old_output_path) == output_snapshot


def test_clear_output_preserves_baselines_and_open_windows(job, log):
    log.send(*BASELINE_POSTINGS, make_posting("old spike", 70.0, 300))
    run_to_completion(job())
    cleared_job = job(clear_output=True)
    assert not get_window_totals(cleared_job) and not alerts(cleared_job)
    log.send(make_posting("new spike", 81.0, 540))
    run_to_completion(cleared_job)
    assert (get_window_totals(cleared_job), alerts(cleared_job)) == (
        [(time_at(240), 70.0)],
        [("new spike", 20.0)],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"rollup": RollupSpec(keys=("account_id", "currency"))},
        {"rollup": RollupSpec(window=timedelta(minutes=5))},
        {"detector": ExpiringMeanDetector()},
    ],
)
def test_incompatible_state_change_requires_new_checkpoint(job, change):
    job()
    with pytest.raises(IncompatibleCheckpointError, match="new checkpoint version"):
        job(**change)
    job(**change, checkpoint_version="v3")
    job(**change, fresh_start=True)


def test_old_checkpoint_version_resumes_after_compaction_and_upgrade(job, log, root):
    log.send(
        make_posting("dollars", 1.0, 0),
        make_posting("euros", 2.0, 1, currency="EUR"),
        make_posting("open", 4.0, 300),
    )
    original_job = run_to_completion(job(), ROLLUPS)
    for _ in range(2):
        assert compact_rollups(original_job.rollups(), f"{root}/compacted").count() == 1
    currency_job = job(checkpoint_version="v3", rollup=RollupSpec(keys=("currency",)))
    assert get_window_totals(run_to_completion(currency_job, ROLLUPS)) == [
        (time_at(0), 1.0),
        (time_at(0), 2.0),
    ]
    log.send(make_posting("next", 8.0, 540))
    assert get_window_totals(run_to_completion(job(), ROLLUPS)) == [
        (time_at(0), 3.0),
        (time_at(240), 4.0),
    ]


def test_logs_checkpoint_version_and_reset_options(job, caplog):
    with caplog.at_level(logging.INFO, "tallywire"):
        job(clear_output=True)
    assert "checkpoint version v2, fresh start False, clear output True" in caplog.text


def test_idle_baseline_expires_without_new_input(job, log):
    log.send(*BASELINE_POSTINGS)
    unbounded_job = job(
        bounded=False,
        every=timedelta(milliseconds=200),
        detector=ExpiringMeanDetector(timedelta(seconds=1)),
    )
    with stopping(unbounded_job.start([ALERTS])) as (query,):
        deadline = time.monotonic() + 120
        while not any(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        ):
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline
    assert unbounded_job.baselines().isEmpty()
    log.send(make_posting("would be a spike", 90.0, 6))
    restarted_job = run_to_completion(job(detector=ExpiringMeanDetector()), ALERTS)
    assert not alerts(restarted_job)
    assert collect_sorted_tuples(restarted_job.baselines(), "*") == [
        ("ACC-0001", 1, 90.0)
    ]


def test_fault_injection_crashes_each_query_once_even_without_alerts(job, log, caplog):
    log.send(*BASELINE_POSTINGS)
    with caplog.at_level(logging.INFO, "tallywire"):
        crash_before_commit(job())
    assert caplog.text.count("crashed as planned") == 2
    assert collect_sorted_tuples(
        run_to_completion(job()).baselines(), "running_count"
    ) == [(5,)]
    with pytest.raises(RuntimeError, match="no batch in which to crash"):
        crash_before_commit(job())


def test_long_running_job_does_not_rewrite_closed_windows_or_leave_empty_directories(
    job, log
):
    unbounded_job = job(
        bounded=False, every=timedelta(milliseconds=100), idle_batches=False
    )
    closed_files = {}
    with stopping(unbounded_job.start([LIVE_VIEW, ALERTS])):
        for batch_index in range(8):
            log.send(
                make_posting("on time", 1.0, 240 * batch_index),
                make_posting("straggler", 2.0, 240 * batch_index - 600),
            )
            unbounded_job.catch_up()
            closed_files, previous_files = (
                snapshot_files(f"{unbounded_job.layout.output}/{LIVE_VIEW}/closed"),
                closed_files,
            )
            assert previous_files.items() <= closed_files.items()
    assert (
        closed_files
        and len(list(Path(unbounded_job.layout.output, LIVE_VIEW, "open").iterdir()))
        == 2
    )
    assert not any(Path(unbounded_job.layout.output, ALERTS).iterdir())
    assert (
        collect_sorted_tuples(unbounded_job.live_rollups(), "total_amount")
        == [(1.0,)] * 8 + [(2.0,)] * 8
    )


def test_replayed_batch_does_not_duplicate_output_or_metrics(spark, job, log, root):
    options = {
        "metrics": True,
        "fixed_paths": True,
        "topics": {ALERTS: FileBackedKafkaTopic(f"{root}/out", topic="alerts")},
    }
    log.send(*BASELINE_POSTINGS, make_posting("spike", 70.0, 300))
    delete_last_checkpoint_commits(run_to_completion(job(**options)))
    replayed_job = run_to_completion(job(**options))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{root}/out"), "topic", "key", "offset"
    ) == [("alerts", b"ACC-0001", 0)]
    assert collect_sorted_tuples(
        replayed_job.metrics.read(),
        "sink_name",
        "batch_id",
        "input_rows",
        "watermark",
        "output_rows",
    ) == [
        ("anomalies", 0, 6, None, None),
        ("windowed_agg_file", 0, 6, None, 0),
        ("windowed_agg_file", 1, 0, time_at(120), 1),
    ]
    assert collect_sorted_tuples(
        read_committed(spark, f"{root}/{ROLLUPS}"), "total_amount"
    ) == [(50.0,)]
    job(**options, clear_output=True)
    assert get_window_totals(replayed_job) == [(time_at(0), 50.0)]
    assert read_committed(spark, f"{root}/{ROLLUPS}").isEmpty()


def test_reads_each_record_once_across_archive_and_log(spark, log, root):
    archived_log = ArchivedLog(ParquetLog(log.path), root)

    def run_and_get_baseline_counts() -> list[tuple]:
        completed_job = run_to_completion(
            RevenueJob(
                spark, archived_log, root, JobOptions(start="earliest", bounded=True)
            ),
            ALERTS,
        )
        return collect_sorted_tuples(completed_job.baselines(), "running_count")

    log.send(*BASELINE_POSTINGS)
    log.send(make_posting("in both", 10.0, 5))
    archived_log.start_archiving(spark).wait()
    Path(log.path, "1.parquet").unlink()
    assert run_and_get_baseline_counts() == [(6,)]
    log.send(make_posting("archived during the replay", 10.0, 6))
    archived_log.start_archiving(spark).wait()
    assert run_and_get_baseline_counts() == [(7,)]
