"""DuckDB SQL reference queries for the exact (non-approximate) reports in :mod:`tallywire.plans.reports`."""

from tallywire.plans.common_sql import POSTED_CTES, SELLING_SYSTEMS_SQL

_SALES_CTES = f"""{POSTED_CTES},
sales AS (SELECT *, event_time::DATE AS event_date FROM once WHERE source_system IN {SELLING_SYSTEMS_SQL})"""

DAILY_REVENUE = f"""
WITH {_SALES_CTES}
SELECT CASE grouping(event_date, source_system) WHEN 0 THEN 'system_day' WHEN 1 THEN 'day' ELSE 'total' END
           AS grain,
       currency, event_date, source_system, count(*) AS row_count, count(DISTINCT account_id) AS account_count,
       round(sum(greatest(amount, 0)), 4) AS gross_amount, round(sum(greatest(-amount, 0)), 4) AS refund_amount,
       round(sum(amount), 4) AS net_amount
FROM sales GROUP BY currency, ROLLUP (event_date, source_system)
"""

HOURLY_TOP_ACCOUNTS = f"""
WITH {_SALES_CTES},
nets AS (
    SELECT date_trunc('hour', event_time) AS hour_start, currency, account_id,
           round(sum(amount), 4) AS net_amount, count(*) AS row_count
    FROM sales WHERE account_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hour_start, currency ORDER BY net_amount DESC, account_id) AS rank_no
    FROM nets
)
SELECT now.hour_start, now.currency, now.rank_no, now.account_id, now.net_amount, now.row_count,
       earlier.rank_no AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS earlier
  ON earlier.hour_start + INTERVAL 1 HOUR = now.hour_start AND earlier.account_id = now.account_id
 AND earlier.currency IS NOT DISTINCT FROM now.currency
WHERE now.rank_no <= 10
"""

MONTH_TO_DATE = f"""
WITH {_SALES_CTES},
calendar AS (
    SELECT account_id, currency,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM sales GROUP BY account_id, currency, date_trunc('month', sales.event_date)
),
days AS (
    SELECT account_id, currency, event_date, count(amount) AS row_count, coalesce(sum(amount), 0) AS net
    FROM (SELECT * FROM calendar UNION ALL BY NAME SELECT * FROM sales) GROUP BY ALL
)
SELECT account_id, currency, event_date, row_count, round(net, 4) AS day_amount,
       round(sum(net) OVER (
           PARTITION BY account_id, currency, date_trunc('month', event_date) ORDER BY event_date
       ), 4) AS month_to_date
FROM days
"""
