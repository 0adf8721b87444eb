"""Shared fragments for the jobs' DuckDB SQL equivalents. Timestamps are returned as timezone-naive UTC."""

POSTED_CTES = """
posted AS (
    SELECT transaction_id, account_id, source_system, CASE WHEN isfinite(amount) THEN amount END AS amount,
           currency, make_timestamp(epoch_us(event_time)) AS event_time,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM posted_txns
),
timed AS (SELECT * FROM posted WHERE event_time IS NOT NULL),
taken AS (SELECT * FROM timed WHERE amount IS NOT NULL),
amounts AS (SELECT * FROM posted WHERE amount IS NOT NULL),
once AS (SELECT DISTINCT * EXCLUDE (arrived_at) FROM taken)"""

CUTOVER = "TIMESTAMP '2024-04-01'"
SELLING_SYSTEMS_SQL = "('billing_sys', 'pos_sys', 'subscriptions_sys')"
BY_LOG = "log_time, log_partition, log_offset"
BY_EVENT = "event_time NULLS FIRST, transaction_id NULLS FIRST, amount NULLS FIRST"
BY_ARRIVAL = f"arrived_at, {BY_EVENT}"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ROUNDING_TOLERANCE_FACTOR = "(1 + 1e-11)"
ANOMALY_CONDITION = f"prior_count >= 5 AND abs(amount) > 4 * {ROUNDING_TOLERANCE_FACTOR} * abs(running_mean_before)"
ALERT_COLUMNS_SQL = "account_id, transaction_id, amount, running_mean_before"
WINDOW_START = "time_bucket(INTERVAL 2 MINUTE, event_time)"
WINDOW_END = f"{WINDOW_START} + INTERVAL 2 MINUTE"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses the ISO-8601 string expression ``expr`` into a UTC timestamp."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""make_timestamp(epoch_us(TRY_CAST(CASE
        WHEN regexp_full_match({expr}, '{pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN {expr}
    END AS TIMESTAMPTZ)))"""


DECODED_CTES = f"""
texts AS MATERIALIZED (SELECT *, try(decode(msg_value)) AS text FROM txn_log),
payloads AS MATERIALIZED (
    SELECT log_partition, log_offset, make_timestamp(epoch_us(log_time)) AS log_time, msg_key, msg_value,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body
    FROM texts
),
decoded AS MATERIALIZED (
    SELECT *, body ->> 'transaction_id' AS transaction_id, body ->> 'account_id' AS account_id,
           body ->> 'source_system' AS source_system,
           CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND isfinite(TRY_CAST(body ->> 'amount' AS DOUBLE))
                THEN TRY_CAST(body ->> 'amount' AS DOUBLE) END AS amount,
           body ->> 'currency' AS currency, {parse_timestamp_sql("(body ->> 'event_time')")} AS event_time
    FROM payloads
)"""


def running_stats_sql(
    relation: str, order_by: str, partition_by: str = "account_id"
) -> str:
    """Return a subquery that adds the count and mean of the preceding amounts in each partition of ``relation``."""
    return f"""(
    SELECT *, count(amount) OVER earlier AS prior_count,
           coalesce(avg(amount) OVER earlier, amount) AS running_mean_before
    FROM {relation}
    WINDOW earlier AS (PARTITION BY {partition_by} ORDER BY {order_by} {PRECEDING_ROWS_FRAME})
)"""


def rollups(relation: str, group_by: str = "account_id, source_system") -> str:
    """Return a subquery that aggregates ``relation`` into 2-minute tumbling windows."""
    return f"""(
    SELECT *, account_id || '_' || source_system || '_' || strftime(window_start, '%Y%m%d%H%M%S')
              AS aggregation_id
    FROM (
        SELECT {WINDOW_START} AS window_start, {WINDOW_END} AS window_end, {group_by},
               sum(amount) AS total_amount, count(transaction_id) AS txn_count
        FROM {relation} WHERE event_time IS NOT NULL GROUP BY ALL
    )
)"""


def watermark_sql(relation: str) -> str:
    """Return a scalar subquery for the watermark after all rows of ``relation`` have been processed."""
    return f"(SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 3 MINUTE FROM {relation})"


def sessionize_sql(relation: str, partition_by: str, time_col: str, gap: str) -> str:
    """Return a subquery that adds the session start as ``burst_start``; inactivity over ``gap`` starts a new session."""
    return f"""(
    SELECT *, max(CASE WHEN pause IS NULL OR pause > INTERVAL {gap} THEN {time_col} END)
              OVER (PARTITION BY {partition_by} ORDER BY {time_col}) AS burst_start
    FROM (SELECT *, {time_col} - lag({time_col}) OVER (PARTITION BY {partition_by} ORDER BY {time_col}) AS pause FROM {relation})
)"""


ON_TIME_ROWS_ACROSS_RESTART = f"""(
    SELECT * FROM decoded
    WHERE log_time < {CUTOVER} OR coalesce({WINDOW_END} > {watermark_sql(f"decoded WHERE log_time < {CUTOVER}")}, true)
)"""
LOG_HISTORY = running_stats_sql(
    "(SELECT * FROM decoded WHERE amount IS NOT NULL)", BY_LOG
)
