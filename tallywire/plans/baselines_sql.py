"""DuckDB SQL equivalents of the :mod:`tallywire.plans.baselines` jobs that can be expressed in SQL."""

from tallywire.plans.common_sql import (
    ALERT_COLUMNS_SQL,
    BY_ARRIVAL,
    PRECEDING_ROWS_FRAME,
    ANOMALY_CONDITION,
    POSTED_CTES,
    WINDOW_START,
    sessionize_sql,
    running_stats_sql,
    watermark_sql,
)

ACCOUNT_BASELINES = f"""
WITH {POSTED_CTES}
SELECT account_id, count(*) AS running_count, avg(amount) AS running_mean, max(arrived_at) AS last_arrived_at
FROM amounts GROUP BY account_id
"""

MIGRATED_BASELINES = """
WITH arrays AS MATERIALIZED (
    SELECT account_id, saved_at, CASE WHEN json_valid(state_tuple) THEN state_tuple END AS items
    FROM saved_baselines
),
states AS MATERIALIZED (
    SELECT account_id, saved_at, TRY_CAST(items ->> '$[#-2]' AS DOUBLE) AS size,
           TRY_CAST(items ->> '$[#-1]' AS DOUBLE) AS mean
    FROM arrays
    WHERE json_array_length(items) IN (2, 3)
      AND json_type(items, '$[#-2]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(items, '$[#-1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT account_id, size::BIGINT AS running_count, mean AS running_mean,
       make_timestamp(epoch_us(saved_at)) AS saved_at
FROM states WHERE size BETWEEN 1 AND 1e15 AND size = floor(size) AND isfinite(mean)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY saved_at DESC, size DESC, mean DESC) = 1
"""

WARM_START_ALERTS = f"""
WITH {POSTED_CTES},
saved AS ({MIGRATED_BASELINES}),
judged AS (
    SELECT amounts.account_id, transaction_id, amount,
           coalesce(running_count, 0) + count(*) OVER earlier AS prior_count,
           (coalesce(running_count * running_mean, 0) + coalesce(sum(amount) OVER earlier, 0)) / prior_count
               AS running_mean_before
    FROM amounts LEFT JOIN saved ON amounts.account_id IS NOT DISTINCT FROM saved.account_id
    WINDOW earlier AS (PARTITION BY amounts.account_id ORDER BY {BY_ARRIVAL} {PRECEDING_ROWS_FRAME})
)
SELECT {ALERT_COLUMNS_SQL}, prior_count FROM judged WHERE {ANOMALY_CONDITION}
"""

SESSION_ALERTS = f"""
WITH {POSTED_CTES},
spells AS {sessionize_sql("amounts", "account_id", "arrived_at", "30 MINUTE")}
SELECT {ALERT_COLUMNS_SQL}, burst_start AS spell_start
FROM {running_stats_sql("spells", BY_ARRIVAL, "account_id, burst_start")} WHERE {ANOMALY_CONDITION}
"""

WINDOW_SPIKES = f"""
WITH {POSTED_CTES},
windows AS (
    SELECT {WINDOW_START} AS window_start, account_id, source_system, sum(amount) AS amount, count(*) AS row_count
    FROM taken WHERE window_start + INTERVAL 2 MINUTE <= {watermark_sql("taken")} GROUP BY ALL
)
SELECT window_start, account_id, source_system, amount AS total_amount, row_count, prior_count AS prior_windows,
       running_mean_before AS mean_before
FROM {running_stats_sql("windows", "window_start", "account_id, source_system")} WHERE {ANOMALY_CONDITION}
"""
