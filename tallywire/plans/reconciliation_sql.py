"""DuckDB SQL equivalents of the :mod:`tallywire.plans.reconciliation` jobs that can be expressed in SQL."""

from tallywire.plans.common_sql import POSTED_CTES, SELLING_SYSTEMS_SQL, sessionize_sql

_RECONCILIATION_FILTER = f"account_id IS NOT NULL AND (source_system IN {SELLING_SYSTEMS_SQL} OR source_system = 'gl_sys')"

_DAILY_TOTALS_CTES = f"""{POSTED_CTES},
days AS (
    SELECT account_id, currency, event_time::DATE AS event_date,
           count(*) FILTER (source_system <> 'gl_sys') AS source_count,
           count(*) FILTER (source_system = 'gl_sys') AS ledger_count,
           coalesce(sum(amount) FILTER (source_system <> 'gl_sys'), 0) AS sold,
           coalesce(sum(amount) FILTER (source_system = 'gl_sys'), 0) AS booked
    FROM once WHERE {_RECONCILIATION_FILTER} GROUP BY ALL
)"""

DAILY_BALANCES = f"""
WITH {_DAILY_TOTALS_CTES}
SELECT * EXCLUDE (sold, booked), round(sold, 4) AS source_total, round(booked, 4) AS ledger_total,
       round(sold - booked, 4) AS difference,
       CASE WHEN ledger_count = 0 THEN 'missing_in_ledger' WHEN source_count = 0 THEN 'missing_in_source'
            WHEN abs(difference) < 0.005 THEN 'balanced' ELSE 'amount_differs' END AS status
FROM days
"""

OPEN_BREAKS = f"""
WITH {_DAILY_TOTALS_CTES},
gaps AS (
    SELECT *, round(sum(sold - booked) OVER (PARTITION BY account_id, currency ORDER BY event_date), 4) AS gap
    FROM days
),
unbalanced_since AS (
    SELECT * FROM gaps
    QUALIFY bool_and(abs(gap) >= 0.005) OVER (PARTITION BY account_id, currency ORDER BY event_date DESC)
)
SELECT account_id, currency, arg_max(gap, event_date) AS open_difference, min(event_date) AS open_since,
       ((SELECT max(arrived_at)::DATE FROM posted) - min(event_date))::INTEGER AS age_days
FROM unbalanced_since GROUP BY account_id, currency
"""

MISSING_LEDGER_POSTINGS = f"""
WITH {POSTED_CTES},
sold AS (SELECT * EXCLUDE (arrived_at) FROM taken WHERE {_RECONCILIATION_FILTER} AND source_system <> 'gl_sys'),
booked AS (SELECT * FROM taken WHERE {_RECONCILIATION_FILTER} AND source_system = 'gl_sys')
SELECT * FROM sold
WHERE event_time + INTERVAL 13 MINUTE < (SELECT max(event_time) FROM sold)
  AND event_time + INTERVAL 13 MINUTE < (SELECT max(event_time) FROM booked)
  AND NOT EXISTS (
      SELECT 1 FROM booked
      WHERE account_id = sold.account_id AND currency IS NOT DISTINCT FROM sold.currency AND amount = sold.amount
        AND event_time BETWEEN sold.event_time AND sold.event_time + INTERVAL 10 MINUTE
  )
"""

DUPLICATE_CHARGES = f"""
WITH {POSTED_CTES},
charges AS (SELECT * FROM taken WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0)
SELECT account_id, source_system, currency, amount, burst_start AS first_time, max(event_time) AS last_time,
       count(DISTINCT transaction_id) AS charge_count,
       first(transaction_id ORDER BY event_time, transaction_id) AS first_transaction_id,
       amount * (count(DISTINCT transaction_id) - 1) AS excess_amount
FROM {sessionize_sql("charges", "account_id, source_system, currency, amount", "event_time", "60 SECOND")}
GROUP BY account_id, source_system, currency, amount, burst_start HAVING charge_count > 1
"""
