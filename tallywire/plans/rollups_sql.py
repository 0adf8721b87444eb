"""DuckDB SQL reference queries for :mod:`tallywire.plans.rollups`."""

from tallywire.plans.common_sql import (
    POSTED_CTES,
    WINDOW_END,
    WINDOW_START,
    sessionize_sql,
    rollups,
    watermark_sql,
)


def _micro_batch_ctes(trigger_interval: str) -> str:
    return f"""{POSTED_CTES},
sliced AS (
    SELECT *, time_bucket(INTERVAL {trigger_interval}, arrived_at) + INTERVAL {trigger_interval} AS trigger_time FROM timed
),
frontiers AS (
    SELECT trigger_time, max(max(event_time)) OVER earlier AS newest,
           max(max([epoch_us(event_time), epoch_us(arrived_at)])) OVER earlier AS leader,
           max(max(least(event_time, arrived_at))) OVER earlier AS credible
    FROM sliced GROUP BY trigger_time
    WINDOW earlier AS (ORDER BY trigger_time ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
),
seen AS (SELECT * FROM sliced JOIN frontiers USING (trigger_time)),
batched AS (
    SELECT *, date_trunc('millisecond', newest) - INTERVAL 3 MINUTE AS watermark,
           coalesce({WINDOW_END} <= watermark, false) AS is_late
    FROM seen
),
kept AS (SELECT * FROM batched WHERE NOT is_late)"""


ALL_ROLLUPS = f"WITH {POSTED_CTES} SELECT * FROM {rollups('timed')}"

ROLLUPS_IN_DAILY_BATCHES = f"""
WITH {_micro_batch_ctes("1 DAY")}
SELECT * FROM {rollups("kept")} WHERE window_end <= {watermark_sql("timed")}
"""

HOURLY_SUMMARY = f"""
WITH {POSTED_CTES}
SELECT date_trunc('hour', window_start) AS hour_start, source_system, count(*) AS rollup_count,
       sum(txn_count)::BIGINT AS txn_count, sum(total_amount) AS total_amount,
       max(total_amount) AS peak_rollup_amount
FROM {rollups("timed")} WHERE hour_start + INTERVAL 1 HOUR <= {watermark_sql("timed")} GROUP BY ALL
"""

SLIDING_REVENUE = f"""
WITH {POSTED_CTES},
spread AS (SELECT *, {WINDOW_START} - to_minutes(unnest([0, 2, 4, 6, 8])) AS window_start FROM timed)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, source_system, currency,
       sum(amount) AS total_amount, count(transaction_id) AS txn_count,
       count(*) FILTER (amount < 0) AS refund_count
FROM spread WHERE window_end <= {watermark_sql("timed")} GROUP BY ALL
"""

ACCOUNT_SESSIONS = f"""
WITH {POSTED_CTES}
SELECT account_id, burst_start AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       sum(amount) AS total_amount, count(transaction_id) AS txn_count
FROM {sessionize_sql("timed", "account_id", "event_time", "30 MINUTE")}
GROUP BY ALL HAVING session_end <= {watermark_sql("timed")}
"""

LATE_ROWS = f"""
WITH {_micro_batch_ctes("30 SECOND")}
SELECT transaction_id, account_id, source_system, amount, event_time, arrived_at, {WINDOW_END} AS window_end,
       watermark
FROM batched WHERE is_late
"""

RESTATED_ROLLUPS = f"""
WITH {_micro_batch_ctes("30 SECOND")}
SELECT {WINDOW_START} AS window_start, {WINDOW_END} AS window_end, account_id, source_system,
       sum(amount) AS total_amount, count(transaction_id) AS txn_count,
       sum(amount) FILTER (NOT is_late) AS total_before,
       CASE WHEN NOT bool_and(is_late) THEN count(transaction_id) FILTER (NOT is_late) END AS count_before,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated' ELSE 'unchanged' END
           AS change_kind
FROM batched GROUP BY ALL
"""

LATE_DROPS_BY_WATERMARK_DELAY = f"""
WITH {_micro_batch_ctes("30 SECOND")},
delays AS (SELECT *, unnest([1, 3, 5, 10, 30, 120]) AS delay_minutes FROM batched),
trials AS (SELECT *, {WINDOW_END} <= newest - to_minutes(delay_minutes) AS dropped FROM delays)
SELECT delay_minutes, source_system, count(*) AS row_count, count(*) FILTER (dropped) AS dropped_count,
       dropped_count / row_count AS dropped_share,
       coalesce(sum(abs(amount)) FILTER (dropped), 0) AS dropped_magnitude
FROM trials GROUP BY delay_minutes, source_system
"""

ROLLUP_VERSIONS = f"""
WITH {_micro_batch_ctes("30 SECOND")}
SELECT DISTINCT {WINDOW_START} AS window_start, {WINDOW_END} AS window_end, account_id, source_system,
       sum(amount) OVER so_far AS total_amount, count(transaction_id) OVER so_far AS txn_count, trigger_time,
       dense_rank() OVER so_far AS version_no
FROM kept
WINDOW so_far AS (PARTITION BY {WINDOW_START}, account_id, source_system ORDER BY trigger_time)
"""

DELAY_PROFILE = f"""
WITH {POSTED_CTES},
delays AS (
    SELECT source_system, arrived_at::DATE AS arrival_date, epoch_us(arrived_at) - epoch_us(event_time) AS delay,
           event_time < max(event_time) OVER (
               PARTITION BY source_system ORDER BY epoch_us(arrived_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS overtaken
    FROM timed
)
SELECT source_system, arrival_date, count(*) AS row_count,
       list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50_delay_us,
       list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_delay_us,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay_us,
       max(delay) AS max_delay_us, count(*) FILTER (delay > 180000000) AS late_count,
       count(*) FILTER (overtaken) AS out_of_order_count
FROM delays GROUP BY source_system, arrival_date
"""

DAILY_ROLLUPS = f"""
WITH {POSTED_CTES},
days AS (
    SELECT event_time::DATE::TIMESTAMP AS window_start, (event_time::DATE + 1)::TIMESTAMP AS window_end,
           account_id, source_system, sum(amount) AS total_amount, count(transaction_id) AS txn_count
    FROM timed GROUP BY ALL
)
SELECT *, account_id || '_' || source_system || strftime(window_start, '_%Y%m%d000000') AS aggregation_id FROM days
"""

CLOCK_SKEW_DROPS = f"""
WITH {_micro_batch_ctes("30 SECOND")},
losses AS (
    SELECT make_timestamp(leader[1]) AS event_time, make_timestamp(leader[2]) AS arrived_at,
           count(*) AS lost_count, coalesce(sum(abs(amount)), 0) AS lost_magnitude
    FROM batched WHERE is_late AND {WINDOW_END} > credible - INTERVAL 3 MINUTE GROUP BY leader
)
SELECT event_time, arrived_at, source_system, transaction_id, lost_count, lost_magnitude
FROM losses JOIN timed USING (event_time, arrived_at)
QUALIFY row_number() OVER (
    PARTITION BY event_time, arrived_at ORDER BY source_system DESC NULLS LAST, transaction_id DESC NULLS LAST
) = 1
"""
