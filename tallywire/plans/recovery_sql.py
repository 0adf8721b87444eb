"""DuckDB SQL reference queries for :mod:`tallywire.plans.recovery`."""

from tallywire.plans.common_sql import (
    ALERT_COLUMNS_SQL,
    BY_LOG,
    CUTOVER,
    DECODED_CTES,
    ANOMALY_CONDITION,
    ON_TIME_ROWS_ACROSS_RESTART,
    LOG_HISTORY,
    WINDOW_END,
    running_stats_sql,
    rollups,
    watermark_sql,
)
from tallywire.plans.live_sql import LOG_ALERTS

ROLLUPS_ACROSS_RESTART = f"""
WITH {DECODED_CTES}
SELECT * FROM {rollups(ON_TIME_ROWS_ACROSS_RESTART)} WHERE window_end <= {watermark_sql("decoded")}
"""

OPEN_WINDOWS = f"""
WITH {DECODED_CTES},
seen AS (SELECT * FROM decoded WHERE log_time < {CUTOVER})
SELECT * EXCLUDE (aggregation_id) FROM {rollups("seen")} WHERE window_end > {watermark_sql("seen")}
"""

ALERTS_BY_RUN = f"""
WITH {DECODED_CTES}
SELECT {ALERT_COLUMNS_SQL}, CASE WHEN log_time < {CUTOVER} THEN 1 ELSE 2 END AS run_no FROM {LOG_HISTORY} WHERE {ANOMALY_CONDITION}
"""

ACCOUNT_CONTROL_TOTALS = f"""
SELECT 'windowed_aggregates' AS output_table, account_id, count(*) AS row_count,
       sum(txn_count)::BIGINT AS txn_count, sum(total_amount) AS amount_total
FROM ({ROLLUPS_ACROSS_RESTART}) GROUP BY account_id
UNION ALL
SELECT 'anomalies', account_id, count(*), count(*), sum(amount) FROM ({LOG_ALERTS}) GROUP BY account_id
"""

ALERTS_AFTER_FRESH_START = f"""
WITH {DECODED_CTES},
fresh AS (SELECT * FROM decoded WHERE amount IS NOT NULL AND log_time >= {CUTOVER})
SELECT {ALERT_COLUMNS_SQL} FROM {running_stats_sql("fresh", BY_LOG)} WHERE {ANOMALY_CONDITION}
"""

ALERTS_AFTER_CLEARING = (
    f"SELECT {ALERT_COLUMNS_SQL} FROM ({ALERTS_BY_RUN}) WHERE run_no = 2"
)

CURRENCY_ROLLUPS = f"""
WITH {DECODED_CTES}
SELECT * EXCLUDE (aggregation_id) FROM {rollups("decoded", "account_id, source_system, currency")}
WHERE window_end <= {watermark_sql("decoded")}
"""

DAILY_CONTROL_TOTALS = f"""
SELECT window_start::DATE AS window_date, count(*) AS rollup_count, count(DISTINCT account_id) AS account_count,
       sum(txn_count)::BIGINT AS txn_count, sum(total_amount) AS total_amount,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM ({ROLLUPS_ACROSS_RESTART}) GROUP BY 1
"""

RECORD_OUTCOMES = f"""
WITH {DECODED_CTES},
fates AS (
    SELECT *, CASE
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN log_time >= {CUTOVER} AND {WINDOW_END} <= {watermark_sql(f"decoded WHERE log_time < {CUTOVER}")}
            THEN 'dropped_late'
        WHEN {WINDOW_END} <= {watermark_sql("decoded")} THEN 'published'
        ELSE 'open' END AS fate
    FROM decoded
)
SELECT source_system, fate, count(*) AS record_count, sum(amount) AS total_amount,
       count(transaction_id) AS txn_count
FROM fates GROUP BY ALL
"""


def _table_stats_sql(stage: str, condition: str) -> str:
    """Build SQL for the control totals of both output tables, using only input records that match ``condition``."""
    records = f"(SELECT * FROM decoded WHERE {condition})"
    return f"""
SELECT '{stage}' AS stage, 'windowed_aggregates' AS output_table, count(*) AS row_count,
       count(DISTINCT account_id) AS account_count, coalesce(sum(txn_count), 0)::BIGINT AS txn_count,
       coalesce(sum(abs(total_amount)), 0) AS total_magnitude
FROM {rollups(records)} WHERE window_end <= {watermark_sql(records)}
UNION ALL
SELECT '{stage}', 'anomalies', count(*), count(DISTINCT account_id), count(*), coalesce(sum(abs(amount)), 0)
FROM {running_stats_sql(f"(SELECT * FROM {records} WHERE amount IS NOT NULL)", BY_LOG)} WHERE {ANOMALY_CONDITION}"""


STATS_AROUND_FRESH_START = f"""
WITH {DECODED_CTES}
{_table_stats_sql("first", f"log_time < {CUTOVER}")}
UNION ALL {_table_stats_sql("pending", "false")}
UNION ALL {_table_stats_sql("second", f"log_time >= {CUTOVER}")}
"""

REPLAYED_RECORDS = f"""
SELECT log_partition, log_offset, make_timestamp(epoch_us(log_time)) AS log_time, topic, hex(msg_key) AS key_hex,
       sha256(msg_value) AS value_sha256,
       CASE WHEN epoch_us(log_time) < epoch_us({CUTOVER} + INTERVAL 1 DAY) THEN 'archive' ELSE 'log' END AS served_from
FROM txn_log
"""
