"""DuckDB SQL equivalents of the :mod:`tallywire.plans.offsets` jobs."""

from tallywire.plans.common_sql import DECODED_CTES, rollups, watermark_sql

_RESUME_OFFSETS_CTE = """
positions AS (
    SELECT sink_name, log_partition, arg_max(next_offset, batch_id) AS resume_offset
    FROM saved_offsets WHERE committed_at IS NOT NULL GROUP BY ALL
)"""

RESUMED_ROLLUPS = f"""
WITH {DECODED_CTES}, {_RESUME_OFFSETS_CTE},
unread AS (
    SELECT * FROM decoded
    WHERE NOT EXISTS (
        SELECT 1 FROM positions
        WHERE sink_name = 'windowed_agg_file' AND log_partition = decoded.log_partition
          AND decoded.log_offset < resume_offset
    )
)
SELECT * EXCLUDE (aggregation_id) FROM {rollups("unread")} WHERE window_end <= {watermark_sql("unread")}
"""

OFFSET_GAPS = """
SELECT log_partition, lag(log_offset) OVER by_offset + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - lag(log_offset) OVER by_offset - 1 AS missing_count,
       make_timestamp(epoch_us(lag(log_time) OVER by_offset)) AS time_before,
       make_timestamp(epoch_us(log_time)) AS time_after
FROM txn_log
WINDOW by_offset AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY missing_count > 0
"""

BACKLOG = f"""
WITH {_RESUME_OFFSETS_CTE},
pairs AS (
    SELECT log_partition, log_offset, log_time,
           unnest((SELECT list(DISTINCT sink_name) FROM saved_offsets)) AS sink_name
    FROM txn_log
),
figures AS (
    SELECT sink_name, log_partition, resume_offset, min(log_offset) AS first_offset,
           max(log_offset) + 1 AS end_offset,
           count(*) FILTER (coalesce(log_offset >= resume_offset, true)) AS backlog_records,
           make_timestamp(epoch_us(min(log_time) FILTER (coalesce(log_offset >= resume_offset, true))))
               AS oldest_waiting
    FROM pairs LEFT JOIN positions USING (sink_name, log_partition) GROUP BY ALL
)
SELECT *, CASE WHEN resume_offset IS NULL THEN 'no_position' WHEN resume_offset < first_offset THEN 'expired'
               WHEN resume_offset > end_offset THEN 'beyond_end' ELSE 'ok' END AS status
FROM figures
"""

PARTITION_LOAD = f"""
WITH {DECODED_CTES},
tops AS (
    SELECT log_partition, hex(msg_key) AS top_key_hex, count(*) AS top_key_records
    FROM txn_log WHERE msg_key IS NOT NULL GROUP BY log_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY log_partition ORDER BY top_key_records DESC, top_key_hex) = 1
)
SELECT log_partition, count(*) AS record_count, count(*) / (SELECT count(*) FROM txn_log) AS record_share,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes, count(DISTINCT msg_key) AS key_count,
       count(*) - count(msg_key) AS null_keys, max(top_key_hex) AS top_key_hex,
       coalesce(max(top_key_records), 0) AS top_key_records,
       count(*) FILTER (msg_key <> encode(account_id)) AS mismatched_keys
FROM decoded LEFT JOIN tops USING (log_partition) GROUP BY log_partition
"""
