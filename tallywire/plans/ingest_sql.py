"""DuckDB SQL equivalents of the :mod:`tallywire.plans.ingest` jobs."""

from tallywire.plans.common_sql import (
    BY_LOG,
    DECODED_CTES,
    POSTED_CTES,
    parse_timestamp_sql,
    rollups,
    watermark_sql,
)

_NUMERIC_JSON_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"

_VALIDATED_CTES = f"""{DECODED_CTES},
judged AS (
    SELECT *, CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty_payload'
        WHEN body IS NULL THEN 'malformed_json'
        WHEN nullif(json_type(body, '$.amount'), 'NULL') NOT IN {_NUMERIC_JSON_TYPES} THEN 'bad_amount'
        WHEN transaction_id IS NULL THEN 'missing_transaction_id'
        WHEN account_id IS NULL THEN 'missing_account_id'
        WHEN event_time IS NULL THEN 'bad_event_time' END AS reason
    FROM decoded
)"""

DECODED_RECORDS = f"""
WITH {DECODED_CTES}
SELECT log_partition, log_offset, transaction_id, account_id, source_system, amount, currency, event_time
FROM decoded
"""

DEAD_LETTERS = f"""
WITH {_VALIDATED_CTES}
SELECT log_partition, log_offset, log_time, octet_length(msg_value) AS payload_bytes, reason
FROM judged WHERE reason IS NOT NULL
"""

REPAIRED_RECORDS = rf"""
WITH {_VALIDATED_CTES},
fixes AS (
    SELECT *,
        CASE WHEN json_type(body, '$.amount') = 'VARCHAR' AND regexp_full_match(body ->> 'amount', '-?\d+(\.\d+)?')
             THEN TRY_CAST(body ->> 'amount' AS DOUBLE) END AS new_amount,
        CASE WHEN account_id IS NULL THEN try(decode(msg_key)) END AS new_account,
        CASE WHEN json_type(body, '$.event_time') IN ('BIGINT', 'UBIGINT')
              AND regexp_full_match(body ->> 'event_time', '\d{{13}}')
             THEN epoch_ms(TRY_CAST(body ->> 'event_time' AS BIGINT)) END AS new_time
    FROM judged WHERE reason IS NOT NULL AND body IS NOT NULL
)
SELECT log_partition, log_offset, transaction_id, coalesce(new_account, account_id) AS account_id, source_system,
       coalesce(new_amount, amount) AS amount, currency, coalesce(new_time, event_time) AS event_time,
       concat_ws(',', CASE WHEN new_amount IS NOT NULL THEN 'amount' END,
                 CASE WHEN new_account IS NOT NULL THEN 'account' END,
                 CASE WHEN new_time IS NOT NULL THEN 'time' END) AS repairs
FROM fixes
WHERE (reason <> 'bad_amount' OR new_amount IS NOT NULL) AND transaction_id IS NOT NULL
  AND coalesce(new_account, fixes.account_id) IS NOT NULL AND coalesce(new_time, fixes.event_time) IS NOT NULL
"""

VALIDATED_ROLLUPS = f"""
WITH {_VALIDATED_CTES},
accepted AS (SELECT * FROM judged WHERE reason IS NULL),
firsts AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {BY_LOG}) = 1)
SELECT * FROM {rollups("firsts")} WHERE window_end <= {watermark_sql("accepted")}
"""

ACCEPTED_EXPORT_LINES = rf"""
WITH cells AS (
    SELECT list_transform(
        regexp_extract_all(regexp_replace(line_text, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ) AS cell
    FROM export_lines
)
SELECT cell[1] AS transaction_id, cell[2] AS account_id, cell[3] AS source_system,
       TRY_CAST(cell[4] AS DOUBLE) AS amount, cell[5] AS currency, {parse_timestamp_sql("cell[6]")} AS event_time
FROM cells
WHERE len(cell) = 6 AND cell[1] IS DISTINCT FROM 'transaction_id' AND event_time IS NOT NULL
  AND (cell[4] IS NULL OR (regexp_full_match(cell[4], '[-+.0-9eE]+') AND isfinite(amount)))
"""

FIRST_ARRIVALS = """
SELECT transaction_id, account_id, source_system, amount, currency,
       make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM posted_txns WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY arrived_at, event_time NULLS FIRST, amount NULLS FIRST, account_id NULLS FIRST,
             source_system NULLS FIRST, currency NULLS FIRST
) = 1
"""

FIELD_PROFILE = f"""
WITH {DECODED_CTES},
names AS (SELECT log_time, body, unnest(json_keys(body)) AS field_name FROM payloads),
kinds AS (SELECT *, json_type(body, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind FROM names),
census AS (
    SELECT field_name,
           CASE WHEN kind IN {_NUMERIC_JSON_TYPES} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END
               AS json_type,
           count(*) AS record_count, min(log_time) AS first_seen, max(log_time) AS last_seen
    FROM kinds GROUP BY ALL
)
SELECT *, CASE
    WHEN field_name NOT IN ('transaction_id', 'account_id', 'source_system', 'amount', 'currency', 'event_time')
        THEN 'unknown_field'
    WHEN json_type IN ('null', CASE WHEN field_name = 'amount' THEN 'number' ELSE 'string' END) THEN 'expected'
    ELSE 'wrong_type' END AS verdict
FROM census
"""

CONFLICTING_IDS = f"""
WITH {POSTED_CTES}
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (account_id, source_system, amount, currency, event_time)) AS version_count,
       concat_ws(',', CASE WHEN count(DISTINCT [account_id]) > 1 THEN 'account_id' END,
                 CASE WHEN count(DISTINCT [source_system]) > 1 THEN 'source_system' END,
                 CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
                 CASE WHEN count(DISTINCT [currency]) > 1 THEN 'currency' END,
                 CASE WHEN count(DISTINCT [event_time]) > 1 THEN 'event_time' END) AS differing_fields,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM posted WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING version_count > 1
"""

QUALITY_PROFILE = f"""
WITH {POSTED_CTES}
SELECT source_system, arrived_at::DATE AS arrival_date, count(*) AS row_count,
       count(*) - count(transaction_id) AS no_id,
       count(*) - count(*) FILTER (regexp_full_match(account_id, 'ACC-[0-9]{{4,}}')) AS bad_account,
       count(*) - count(amount) AS bad_amount,
       count(*) - count(*) FILTER (regexp_full_match(currency, '[A-Z]{{3}}')) AS bad_currency,
       count(*) - count(event_time) AS no_time, count(*) FILTER (event_time > arrived_at) AS future_time,
       count(transaction_id) - count(DISTINCT transaction_id) AS repeated_ids
FROM posted GROUP BY ALL
"""

ARRIVAL_GAPS = f"""
WITH {POSTED_CTES},
neighbours AS (
    SELECT source_system, arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY source_system ORDER BY arrived_at) AS resumed_at
    FROM posted WHERE source_system IN ('billing_sys', 'gl_sys', 'pos_sys', 'subscriptions_sys')
),
gaps AS MATERIALIZED (
    SELECT * FROM neighbours
    WHERE coalesce(resumed_at, (SELECT max(arrived_at) FROM posted)) > silent_from + INTERVAL 30 MINUTE
)
SELECT *, (
    SELECT count(*) FROM posted
    WHERE source_system = gaps.source_system AND event_time > silent_from AND event_time < resumed_at
      AND arrived_at >= resumed_at
) AS backlog_count
FROM gaps
"""
