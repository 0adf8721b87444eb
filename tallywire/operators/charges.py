"""Detection of duplicate charges and unmatched refunds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit, nullif, struct, when

from tallywire.functions.amounts import amount_to_key
from tallywire.operators.anomalies import filter_valid_transactions
from tallywire.operators.bursts import CONTINUES_BURST, with_burst_start
from tallywire.operators.timeline import Timeline, count, running_min, running_sum
from tallywire.schemas import EVENT_FIELDS

_CHANNEL_KEYS = ("account_id", "source_system", "currency")


def _get_account_postings(transactions: DataFrame) -> DataFrame:
    return (
        filter_valid_transactions(transactions)
        .where(col("account_id").isNotNull())
        .select(*EVENT_FIELDS)
    )


def find_duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find bursts of equal charges, each within ``max_gap`` of the previous, that span multiple transaction ids."""
    keys = [*_CHANNEL_KEYS, "amount"]
    charges_df = _get_account_postings(transactions).where(
        (col("amount") > 0) & col("transaction_id").isNotNull()
    )
    timeline = Timeline.of(
        charges_df.withColumn("amount", amount_to_key()),
        keys,
        ["event_time", "transaction_id"],
    )
    start_value = struct("event_time", "transaction_id")
    # Aggregate only the few rows that continue a burst. Each carries the time and id of the burst's first row.
    repeats_df = (
        with_burst_start(timeline, "event_time", max_gap, "first", start_value)
        .rows()
        .where(CONTINUES_BURST)
    )
    duplicate_charge_id = nullif("transaction_id", "first.transaction_id")
    return (
        repeats_df.groupBy(*keys, "first")
        .agg(
            F.max("event_time").alias("last_time"),
            count_distinct(duplicate_charge_id).alias("surplus"),
        )
        .where(col("surplus") > 0)
        .withColumn("amount", col("amount").cast("double"))
        .select(
            *keys,
            col("first.event_time").alias("first_time"),
            "last_time",
            (col("surplus") + 1).alias("charge_count"),
            col("first.transaction_id").alias("first_transaction_id"),
            (col("amount") * col("surplus")).alias("excess_amount"),
        )
    )


def find_unmatched_refunds(transactions: DataFrame) -> DataFrame:
    """Find refunds with no earlier, unrefunded charge of the same amount. Resent records are deduplicated.

    In a running balance where a charge is +1 and a refund is -1, a refund is unmatched exactly when it
    takes the balance below both zero and its previous minimum.
    """
    is_refund = col("is_refund")
    postings_df = _get_account_postings(transactions).where(col("amount") != 0)
    postings_df = postings_df.withColumns(
        {"size": amount_to_key(F.abs("amount")), "is_refund": col("amount") < 0}
    )
    reason = when(col("charges") == 0, "no_charge").otherwise("already_refunded")
    return (
        Timeline.of(
            postings_df,
            [*_CHANNEL_KEYS, "size"],
            ["event_time", "is_refund", "transaction_id"],
            distinct=True,
        )
        .through(
            position=count(),
            charges=count(when(~is_refund, 1)),
            balance=running_sum(when(is_refund, -1).otherwise(1)),
        )
        .where(is_refund)
        .refined_by("position")
        .before(deepest=running_min("balance"))
        .rows()
        .where(col("balance") < least("deepest", lit(0)))
        .select(*EVENT_FIELDS, reason.alias("reason"))
    )
