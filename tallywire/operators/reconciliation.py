"""Reconcile postings from the selling systems against the general ledger."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lag, max_by, when

from tallywire.functions.amounts import amount_to_key, round_money, sum_where
from tallywire.functions.clock import DAY, utc_date
from tallywire.operators.anomalies import filter_valid_transactions
from tallywire.operators.matching import match_fifo
from tallywire.schemas import EVENT_FIELDS, LEDGER_SYSTEM, SOURCE_SYSTEMS

BOOK_KEYS = ("account_id", "currency")
POSTING_MATCH_KEYS = (*BOOK_KEYS, "amount")
TOLERANCE = 0.005


def is_ledger() -> Column:
    """Return whether a posting comes from the general ledger."""
    return col("source_system") == LEDGER_SYSTEM


def postings(transactions: DataFrame) -> DataFrame:
    """Return reconcilable rows: those with a known source system, an account, an event time and a finite amount."""
    is_reconcilable = col("account_id").isNotNull() & col("source_system").isin(
        *SOURCE_SYSTEMS
    )
    return (
        filter_valid_transactions(transactions)
        .where(is_reconcilable)
        .select(*EVENT_FIELDS)
    )


def _aggregate_daily_totals(transactions: DataFrame) -> DataFrame:
    return (
        postings(transactions)
        .distinct()
        .groupBy(*BOOK_KEYS, utc_date("event_time").alias("event_date"))
        .agg(
            count_if(~is_ledger()).alias("source_count"),
            count_if(is_ledger()).alias("ledger_count"),
            sum_where(~is_ledger()).alias("source_total"),
            sum_where(is_ledger()).alias("ledger_total"),
        )
        .withColumn("difference", col("source_total") - col("ledger_total"))
    )


def reconcile_daily_balances(
    transactions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare source and ledger totals per account, currency and day, after deduplicating postings."""
    status = (
        when(col("ledger_count") == 0, "missing_in_ledger")
        .when(col("source_count") == 0, "missing_in_source")
        .when(F.abs("difference") < tolerance, "balanced")
        .otherwise("amount_differs")
    )
    rounded_cols = {
        name: round_money(name)
        for name in ("source_total", "ledger_total", "difference")
    }
    return (
        _aggregate_daily_totals(transactions)
        .withColumns(rounded_cols)
        .withColumn("status", status)
    )


def find_open_breaks(
    transactions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Find unresolved breaks per account and currency, with start date and age in days at the latest arrival."""
    date_window = Window.partitionBy(*BOOK_KEYS).orderBy("event_date")
    is_open = F.abs("gap") >= tolerance
    as_of_date = transactions.agg(utc_date(F.max("arrived_at"))).scalar()
    return (
        _aggregate_daily_totals(transactions)
        .withColumn("gap", round_money(F.sum("difference").over(date_window)))
        .withColumn("opens", is_open & ~lag(is_open, 1, False).over(date_window))
        .groupBy(*BOOK_KEYS)
        .agg(
            max_by("gap", "event_date").alias("open_difference"),
            F.max(when(col("opens"), col("event_date"))).alias("open_since"),
        )
        .where(F.abs("open_difference") >= tolerance)
        .withColumn("age_days", datediff(as_of_date, "open_since"))
    )


def match_postings(transactions: DataFrame, max_delay: timedelta = DAY) -> DataFrame:
    """Match each source posting to the first unmatched ledger posting of the same amount within ``max_delay``.

    Returns one row per matched pair and per unmatched posting on either side. Postings are deduplicated.
    """
    match_input = postings(transactions).withColumns(
        {"is_answer": is_ledger(), "amount": amount_to_key()}
    )

    def aggregate_side(prefix: str, condition: Column) -> list[Column]:
        return [
            F.max(when(condition, col("transaction_id"))).alias(
                f"{prefix}_transaction_id"
            ),
            F.max(when(condition, col("event_time"))).alias(f"{prefix}_time"),
        ]

    status = (
        when(col("ledger_time").isNull(), "source_only")
        .when(col("source_time").isNull(), "ledger_only")
        .otherwise("matched")
    )
    return (
        match_fifo(match_input, POSTING_MATCH_KEYS, max_delay)
        .groupBy(*POSTING_MATCH_KEYS, "pair")
        .agg(
            F.max(when(~is_ledger(), col("source_system"))).alias("source_system"),
            *aggregate_side("source", ~is_ledger()),
            *aggregate_side("ledger", is_ledger()),
        )
        .withColumns({"amount": col("amount").cast("double"), "status": status})
        .drop("pair")
    )
