"""DuckDB SQL equivalents of the :mod:`tallywire.plans.live` jobs."""

from tallywire.plans.common_sql import (
    ALERT_COLUMNS_SQL,
    BY_ARRIVAL,
    BY_EVENT,
    BY_LOG,
    CUTOVER,
    DECODED_CTES,
    PRECEDING_ROWS_FRAME,
    ANOMALY_CONDITION,
    ON_TIME_ROWS_ACROSS_RESTART,
    LOG_HISTORY,
    POSTED_CTES,
    WINDOW_END,
    running_stats_sql,
    rollups,
    watermark_sql,
)
from tallywire.plans.ingest_sql import ACCEPTED_EXPORT_LINES

FINALISED_LOG_ROLLUPS = f"""
WITH {DECODED_CTES}
SELECT * FROM {rollups("decoded")} WHERE window_end <= {watermark_sql("decoded")}
"""

LOG_ALERTS = f"""
WITH {DECODED_CTES}
SELECT {ALERT_COLUMNS_SQL}, 'true' AS is_anomaly FROM {LOG_HISTORY} WHERE {ANOMALY_CONDITION}
"""

LOG_VERDICTS = f"""
WITH {DECODED_CTES}
SELECT {ALERT_COLUMNS_SQL}, prior_count, ({ANOMALY_CONDITION})::VARCHAR AS is_anomaly FROM {LOG_HISTORY}
"""

_ROLLUP_SELECT_LIST = """'windowed_aggregates' AS output_table, account_id, window_start, source_system, total_amount,
       txn_count, aggregation_id"""

ROLLUPS_AND_ALERTS = f"""
SELECT {_ROLLUP_SELECT_LIST} FROM ({FINALISED_LOG_ROLLUPS})
UNION ALL BY NAME
SELECT 'anomalies' AS output_table, {ALERT_COLUMNS_SQL} FROM ({LOG_ALERTS})
"""

PUBLISHED_ROLLUPS_AND_ALERTS = f"""
WITH {POSTED_CTES}
SELECT {_ROLLUP_SELECT_LIST} FROM {rollups("posted")} WHERE window_end <= {watermark_sql("posted")}
UNION ALL BY NAME
SELECT 'anomalies' AS output_table, {ALERT_COLUMNS_SQL} FROM {running_stats_sql("amounts", BY_ARRIVAL)} WHERE {ANOMALY_CONDITION}
"""

LIVE_ROLLUPS = f"""
WITH {DECODED_CTES}
SELECT * FROM {rollups(ON_TIME_ROWS_ACROSS_RESTART)}
"""

ALERTS_WITH_EXPIRY = f"""
WITH {DECODED_CTES},
lives AS (
    SELECT *, log_time >= {CUTOVER} AND NOT bool_or(
        log_time >= {CUTOVER} - INTERVAL 30 MINUTE AND log_time < {CUTOVER}
    ) OVER (PARTITION BY account_id) AS after_expiry
    FROM decoded WHERE amount IS NOT NULL
)
SELECT {ALERT_COLUMNS_SQL}, prior_count, 'true' AS is_anomaly
FROM {running_stats_sql("lives", BY_LOG, "account_id, after_expiry")} WHERE {ANOMALY_CONDITION}
"""

_TOTALS_COLUMNS = "account_id, window_start, source_system, total_amount, txn_count"

PUBLISHED_MESSAGES = f"""
WITH {DECODED_CTES}
SELECT 'windowed_aggregates' AS topic, aggregation_id AS msg_key, {_TOTALS_COLUMNS}
FROM {rollups("decoded")} WHERE window_end <= {watermark_sql("decoded")}
UNION ALL BY NAME
SELECT 'anomalies' AS topic, account_id AS msg_key, {ALERT_COLUMNS_SQL}, log_partition, log_offset
FROM {LOG_HISTORY} WHERE {ANOMALY_CONDITION}
"""

REPLAYED_EXPORT_TABLES = f"""
WITH sent AS MATERIALIZED ({ACCEPTED_EXPORT_LINES}),
usable AS (SELECT * FROM sent WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL)
SELECT 'windowed_aggregates' AS output_table, {_TOTALS_COLUMNS}
FROM {rollups("usable")} WHERE window_end <= {watermark_sql("usable")}
UNION ALL BY NAME
SELECT 'anomalies' AS output_table, {ALERT_COLUMNS_SQL}
FROM {running_stats_sql("(SELECT * FROM usable WHERE amount IS NOT NULL)", BY_EVENT)} WHERE {ANOMALY_CONDITION}
UNION ALL BY NAME
SELECT 'dead_letters' AS output_table, account_id, transaction_id, amount,
       CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' ELSE 'missing_account_id' END AS reason
FROM sent WHERE transaction_id IS NULL OR account_id IS NULL
"""

DAILY_BATCH_METRICS = f"""
WITH {DECODED_CTES},
dated AS (SELECT *, log_time::DATE AS batch_date, {WINDOW_END} AS window_end FROM decoded),
days AS (
    SELECT batch_date, count(*) AS input_rows,
           date_trunc('millisecond', max(max(event_time)) OVER (ORDER BY batch_date {PRECEDING_ROWS_FRAME}))
               - INTERVAL 3 MINUTE AS watermark
    FROM dated GROUP BY batch_date
),
batches AS (SELECT *, lag(watermark) OVER (ORDER BY batch_date) AS late_until FROM days),
judged AS (SELECT *, coalesce(window_end <= late_until, false) AS is_late FROM dated JOIN batches USING (batch_date)),
lives AS (
    SELECT opened,
           (SELECT min(batch_date) FROM batches WHERE batch_date >= opened AND watermark >= window_end) AS written
    FROM (
        SELECT window_end, min(batch_date) AS opened FROM judged WHERE NOT is_late AND window_end IS NOT NULL
        GROUP BY window_end, account_id, source_system
    )
),
accounts AS (SELECT min(batch_date) AS opened FROM dated WHERE amount IS NOT NULL GROUP BY account_id),
alerts AS (SELECT log_time::DATE AS written FROM {LOG_HISTORY} WHERE {ANOMALY_CONDITION})
SELECT 'windowed_agg_file' AS sink_name, batch_date, input_rows, watermark,
       (SELECT count(*) FROM judged WHERE is_late AND judged.batch_date = days.batch_date) AS late_rows,
       (SELECT count(*) FROM lives WHERE written = batch_date) AS output_rows,
       (SELECT count(*) FROM lives WHERE opened <= batch_date AND coalesce(written > batch_date, true)) AS state_rows
FROM days
UNION ALL
SELECT 'anomalies', batch_date, input_rows, NULL, 0, (SELECT count(*) FROM alerts WHERE written = batch_date),
       (SELECT count(*) FROM accounts WHERE opened <= batch_date)
FROM days
"""
