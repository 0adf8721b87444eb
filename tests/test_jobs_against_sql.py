"""Compare each job expressible in SQL against a DuckDB reference query over the same tables."""

import pytest

from tallywire.plans import (
    anomalies,
    anomalies_sql,
    baselines,
    baselines_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    offsets,
    offsets_sql,
    reconciliation,
    reconciliation_sql,
    recovery,
    recovery_sql,
    reports,
    reports_sql,
    rollups,
    rollups_sql,
)
from tests.support import assert_same_rows

REFERENCE_QUERIES = {
    live.rollups_and_alerts_job: live_sql.ROLLUPS_AND_ALERTS,
    live.publish_then_stream: live_sql.PUBLISHED_ROLLUPS_AND_ALERTS,
    live.stream_windowed_rollups: live_sql.FINALISED_LOG_ROLLUPS,
    live.stream_anomaly_alerts: live_sql.LOG_ALERTS,
    live.stream_baseline_trace: live_sql.LOG_VERDICTS,
    live.stream_live_rollup_upsert: live_sql.LIVE_ROLLUPS,
    live.wall_clock_state_expiry: live_sql.ALERTS_WITH_EXPIRY,
    live.live_broker_run: live_sql.ROLLUPS_AND_ALERTS,
    live.topic_to_topic_job: live_sql.PUBLISHED_MESSAGES,
    live.timed_replay_job: live_sql.REPLAYED_EXPORT_TABLES,
    live.stream_progress_metrics: live_sql.DAILY_BATCH_METRICS,
    recovery.object_store_tables_job: recovery_sql.STATS_AROUND_FRESH_START,
    recovery.archive_and_replay_log: recovery_sql.REPLAYED_RECORDS,
    recovery.restart_rollups: recovery_sql.ROLLUPS_ACROSS_RESTART,
    recovery.open_windows_at_stop: recovery_sql.OPEN_WINDOWS,
    recovery.restart_anomaly_alerts: recovery_sql.ALERTS_BY_RUN,
    recovery.crash_recovery_exactly_once: recovery_sql.ACCOUNT_CONTROL_TOTALS,
    recovery.fresh_start_from_latest: recovery_sql.ALERTS_AFTER_FRESH_START,
    recovery.clear_output_keep_state: recovery_sql.ALERTS_AFTER_CLEARING,
    recovery.version_bump_currency_rollups: recovery_sql.CURRENCY_ROLLUPS,
    recovery.compact_rollup_table: recovery_sql.DAILY_CONTROL_TOTALS,
    recovery.log_control_totals: recovery_sql.RECORD_OUTCOMES,
    ingest.decode_log_records: ingest_sql.DECODED_RECORDS,
    ingest.dead_letter_stream: ingest_sql.DEAD_LETTERS,
    ingest.dead_letter_redrive: ingest_sql.REPAIRED_RECORDS,
    ingest.validated_dedup_rollups: ingest_sql.VALIDATED_ROLLUPS,
    ingest.csv_export_replay: ingest_sql.ACCEPTED_EXPORT_LINES,
    ingest.stream_dedup_transactions: ingest_sql.FIRST_ARRIVALS,
    ingest.payload_schema_drift: ingest_sql.FIELD_PROFILE,
    ingest.conflicting_transaction_ids: ingest_sql.CONFLICTING_IDS,
    ingest.feed_quality_profile: ingest_sql.QUALITY_PROFILE,
    ingest.source_silence_gaps: ingest_sql.ARRIVAL_GAPS,
    offsets.resume_from_saved_offsets: offsets_sql.RESUMED_ROLLUPS,
    offsets.lost_offset_ranges: offsets_sql.OFFSET_GAPS,
    offsets.sink_backlog: offsets_sql.BACKLOG,
    offsets.partition_key_skew: offsets_sql.PARTITION_LOAD,
    rollups.rollup_backfill: rollups_sql.ALL_ROLLUPS,
    rollups.daily_rollup_backfill: rollups_sql.DAILY_ROLLUPS,
    rollups.stream_rollups_late_drop: rollups_sql.ROLLUPS_IN_DAILY_BATCHES,
    rollups.stream_hourly_from_rollups: rollups_sql.HOURLY_SUMMARY,
    rollups.stream_sliding_revenue: rollups_sql.SLIDING_REVENUE,
    rollups.stream_account_sessions: rollups_sql.ACCOUNT_SESSIONS,
    rollups.late_dropped_transactions: rollups_sql.LATE_ROWS,
    rollups.late_correction_merge: rollups_sql.RESTATED_ROLLUPS,
    rollups.watermark_delay_sweep: rollups_sql.LATE_DROPS_BY_WATERMARK_DELAY,
    rollups.future_dated_losses: rollups_sql.CLOCK_SKEW_DROPS,
    rollups.rollup_change_feed: rollups_sql.ROLLUP_VERSIONS,
    rollups.arrival_delay_profile: rollups_sql.DELAY_PROFILE,
    anomalies.anomaly_backfill: anomalies_sql.EVENT_ORDER_ALERTS,
    anomalies.baseline_trace: anomalies_sql.BASELINE_TRACE,
    anomalies.events_dataset_anomalies: anomalies_sql.EVENT_TABLE_ALERTS,
    anomalies.anomalies_without_late_rows: anomalies_sql.ALERTS_WITHOUT_STALE_ROWS,
    anomalies.anomaly_order_drift: anomalies_sql.ORDER_DISAGREEMENTS,
    anomalies.anomaly_rule_sweep: anomalies_sql.RULE_BACKTEST,
    anomalies.alert_incidents: anomalies_sql.INCIDENTS,
    anomalies.rollups_net_of_anomalies: anomalies_sql.SPLIT_TOTALS,
    anomalies.anomalies_trailing_day: anomalies_sql.TRAILING_DAY_ALERTS,
    anomalies.anomalies_median_deviation: anomalies_sql.MEDIAN_OUTLIERS,
    baselines.stream_account_baselines: baselines_sql.ACCOUNT_BASELINES,
    baselines.migrate_saved_baselines: baselines_sql.MIGRATED_BASELINES,
    baselines.warm_start_anomaly_alerts: baselines_sql.WARM_START_ALERTS,
    baselines.stream_anomalies_idle_reset: baselines_sql.SESSION_ALERTS,
    baselines.stream_rollup_spike_alerts: baselines_sql.WINDOW_SPIKES,
    reconciliation.reconcile_ledger_totals: reconciliation_sql.DAILY_BALANCES,
    reconciliation.ledger_break_aging: reconciliation_sql.OPEN_BREAKS,
    reconciliation.stream_missing_ledger_postings: reconciliation_sql.MISSING_LEDGER_POSTINGS,
    reconciliation.duplicate_charge_groups: reconciliation_sql.DUPLICATE_CHARGES,
    reports.daily_revenue_report: reports_sql.DAILY_REVENUE,
    reports.top_accounts_hourly: reports_sql.HOURLY_TOP_ACCOUNTS,
    reports.month_to_date_revenue: reports_sql.MONTH_TO_DATE,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(spark, tables, job):
    assert_same_rows(job(spark, tables.path), tables.sql(REFERENCE_QUERIES[job]))
