"""DuckDB reference queries for the jobs in :mod:`tallywire.plans.anomalies` that can be expressed in SQL."""

from tallywire.plans.common_sql import (
    ALERT_COLUMNS_SQL,
    ROUNDING_TOLERANCE_FACTOR,
    BY_ARRIVAL,
    BY_EVENT,
    ANOMALY_CONDITION,
    POSTED_CTES,
    WINDOW_START,
    sessionize_sql,
    running_stats_sql,
)

_EVENT_ORDER_HISTORY = running_stats_sql("taken", BY_EVENT)

EVENT_ORDER_ALERTS = f"""
WITH {POSTED_CTES}
SELECT {ALERT_COLUMNS_SQL}, event_time, 'true' AS is_anomaly FROM {_EVENT_ORDER_HISTORY} WHERE {ANOMALY_CONDITION}
"""

BASELINE_TRACE = f"""
WITH {POSTED_CTES}
SELECT {ALERT_COLUMNS_SQL}, event_time, prior_count, CASE WHEN {ANOMALY_CONDITION} THEN 'true' ELSE 'false' END AS is_anomaly
FROM {running_stats_sql("timed", BY_EVENT)}
"""

EVENT_TABLE_ALERTS = f"""
WITH mapped AS (
    SELECT event_id, event_id::VARCHAR AS transaction_id, printf('ACC-%04d', user_id) AS account_id,
           event_type AS source_system, value AS amount, ts::TIMESTAMP AS event_time
    FROM events WHERE ts IS NOT NULL AND isfinite(value)
)
SELECT {ALERT_COLUMNS_SQL}, source_system, event_time
FROM {running_stats_sql("mapped", "event_time, event_id, amount, source_system NULLS FIRST")} WHERE {ANOMALY_CONDITION}
"""

ALERTS_WITHOUT_STALE_ROWS = f"""
WITH {POSTED_CTES},
on_time AS (
    SELECT * FROM taken
    QUALIFY coalesce(event_time + INTERVAL 3 MINUTE >= max(event_time) OVER (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT {ALERT_COLUMNS_SQL}, event_time FROM {running_stats_sql("on_time", BY_ARRIVAL)} WHERE {ANOMALY_CONDITION}
"""

ORDER_DISAGREEMENTS = f"""
WITH {POSTED_CTES},
live AS MATERIALIZED (
    SELECT account_id, transaction_id, event_time, arrived_at, amount, prior_count AS live_position,
           running_mean_before AS live_mean, {ANOMALY_CONDITION} AS live_flag
    FROM {running_stats_sql("taken", BY_ARRIVAL)}
)
SELECT account_id, transaction_id, event_time, arrived_at, amount,
       CASE WHEN live_flag THEN 'live' ELSE 'backfill' END AS flagged_by, live_mean,
       running_mean_before AS backfill_mean
FROM {running_stats_sql("live", f"{BY_EVENT}, arrived_at, live_position")} WHERE live_flag <> ({ANOMALY_CONDITION})
"""

RULE_BACKTEST = f"""
WITH {POSTED_CTES},
labels AS (
    SELECT transaction_id, arg_max(is_spurious, (reviewed_at, review_id)) AS spurious
    FROM txn_reviews WHERE is_spurious IS NOT NULL GROUP BY 1
),
settings AS (SELECT min_history, unnest([2, 3, 4, 6, 8]) AS multiplier FROM unnest([3, 5, 10]) t(min_history)),
trials AS (
    SELECT min_history, multiplier, spurious,
           prior_count >= min_history
               AND abs(amount) > multiplier * {ROUNDING_TOLERANCE_FACTOR} * abs(running_mean_before) AS flagged
    FROM settings LEFT JOIN (SELECT * FROM {_EVENT_ORDER_HISTORY} LEFT JOIN labels USING (transaction_id)) ON true
)
SELECT min_history, multiplier, count(*) FILTER (flagged) AS flagged_count,
       count(*) FILTER (flagged AND spurious) AS true_alerts,
       count(*) FILTER (flagged AND NOT spurious) AS false_alerts,
       count(*) FILTER (NOT flagged AND spurious) AS missed,
       true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
       true_alerts / nullif(true_alerts + missed, 0) AS alert_recall
FROM trials GROUP BY min_history, multiplier
"""

INCIDENTS = f"""
WITH {POSTED_CTES},
alerts AS (SELECT * FROM {_EVENT_ORDER_HISTORY} WHERE {ANOMALY_CONDITION})
SELECT account_id, burst_start AS incident_start, max(event_time) AS incident_end, count(*) AS alert_count,
       sum(abs(amount)) AS total_magnitude, first(amount ORDER BY abs(amount) DESC, prior_count) AS peak_amount,
       first(transaction_id ORDER BY abs(amount) DESC, prior_count) AS peak_transaction_id
FROM {sessionize_sql("alerts", "account_id", "event_time", "30 MINUTE")} GROUP BY ALL
"""

SPLIT_TOTALS = f"""
WITH {POSTED_CTES}
SELECT {WINDOW_START} AS window_start, account_id, source_system, count(*) AS row_count,
       count(*) FILTER ({ANOMALY_CONDITION}) AS flagged_count,
       coalesce(sum(amount) FILTER ({ANOMALY_CONDITION}), 0) AS flagged_amount,
       coalesce(sum(amount) FILTER (NOT ({ANOMALY_CONDITION})), 0) AS ordinary_amount
FROM {running_stats_sql("taken", f"{BY_EVENT}, source_system NULLS FIRST")} GROUP BY ALL
"""

TRAILING_DAY_ALERTS = f"""
WITH {POSTED_CTES}
SELECT account_id, transaction_id, event_time, amount, count(*) OVER last_day AS prior_count,
       avg(amount) OVER last_day AS trailing_mean
FROM taken
WINDOW last_day AS (
    PARTITION BY account_id ORDER BY epoch_us(event_time) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
)
QUALIFY prior_count >= 5 AND abs(amount) > 4 * {ROUNDING_TOLERANCE_FACTOR} * abs(trailing_mean)
"""

MEDIAN_OUTLIERS = f"""
WITH {POSTED_CTES},
centred AS (SELECT *, median(amount) OVER (PARTITION BY account_id, currency) AS median_amount FROM amounts),
spread AS (
    SELECT *, median(abs(amount - median_amount)) OVER book AS median_deviation, count(*) OVER book AS size
    FROM centred WINDOW book AS (PARTITION BY account_id, currency)
)
SELECT account_id, currency, transaction_id, amount, median_amount, median_deviation,
       0.6745 * (amount - median_amount) / median_deviation AS robust_score
FROM spread WHERE size >= 6 AND median_deviation > 0 AND abs(robust_score) > 3.5
"""
