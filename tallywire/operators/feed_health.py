"""Data quality checks on the typed transaction feed: invalid fields, conflicting duplicates and outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from tallywire.functions.amounts import finite_or_null
from tallywire.functions.clock import elapsed_micros, floor_time, to_micros, utc_date
from tallywire.operators.skew import find_hot_keys, join_salted
from tallywire.schemas import EVENT_FIELDS, SOURCE_SYSTEMS
from tallywire.storage.folders import materialize

ACCOUNT_PATTERN = r"\AACC-[0-9]{4,}\z"
CURRENCY_PATTERN = r"\A[A-Z]{3}\z"


def profile_data_quality(transactions: DataFrame) -> DataFrame:
    """Count incomplete, malformed, future-dated and duplicate-id rows per source system and arrival date."""

    def is_invalid(column: str, pattern: str) -> Column:
        return col(column).isNull() | ~col(column).rlike(pattern)

    return transactions.groupBy(
        "source_system", utc_date("arrived_at").alias("arrival_date")
    ).agg(
        count("*").alias("row_count"),
        count_if(col("transaction_id").isNull()).alias("no_id"),
        count_if(is_invalid("account_id", ACCOUNT_PATTERN)).alias("bad_account"),
        count_if(finite_or_null().isNull()).alias("bad_amount"),
        count_if(is_invalid("currency", CURRENCY_PATTERN)).alias("bad_currency"),
        count_if(col("event_time").isNull()).alias("no_time"),
        count_if(col("event_time") > col("arrived_at")).alias("future_time"),
        (count("transaction_id") - count_distinct("transaction_id")).alias(
            "repeated_ids"
        ),
    )


def find_conflicting_ids(transactions: DataFrame) -> DataFrame:
    """Find transaction ids sent with conflicting payloads and list the fields that differ.

    A first pass over the id hashes alone filters out the vast majority of ids, which were sent only once.
    """
    fields = [name for name in EVENT_FIELDS if name != "transaction_id"]

    def name_if_conflicting(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return when(is_partially_null | (F.min(name) != F.max(name)), name)

    keyed_df = transactions.where(col("transaction_id").isNotNull())
    keyed_df = keyed_df.withColumn("fingerprint", xxhash64("transaction_id"))
    duplicate_hashes_df = materialize(
        keyed_df.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    versions_df = (
        join_salted(
            keyed_df,
            duplicate_hashes_df,
            ["fingerprint"],
            "left_semi",
            find_hot_keys(keyed_df, ["fingerprint"]),
        )
        .withColumn("amount", finite_or_null())
        .groupBy(*EVENT_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    return (
        versions_df.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            concat_ws(",", *map(name_if_conflicting, fields)).alias("differing_fields"),
            F.min("first").alias("first_arrived_at"),
            F.max("last").alias("last_arrived_at"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .where(col("version_count") > 1)
    )


def find_feed_gaps(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find delivery gaps longer than ``max_gap`` per source system and count the backlog sent afterwards.

    No such gap fits inside a time bucket of length ``max_gap``, so the first and last arrival of each bucket
    are enough to detect them. Each row joins only to gaps overlapping its event-time bucket (at most two).
    """

    def to_time_bucket(time_col: str) -> Column:
        return unix_micros(floor_time(time_col, max_gap))

    source_system = col("source_system")
    gap_start = col("silent_from")
    gap_end = col("resumed_at")
    monitored_df = transactions.where(source_system.isin(*SOURCE_SYSTEMS))
    latest_arrival = transactions.agg(F.max("arrived_at")).scalar()
    gaps_df = materialize(
        monitored_df.groupBy(source_system, to_time_bucket("arrived_at").alias("slot"))
        .agg(
            F.min("arrived_at").alias("first"), F.max("arrived_at").alias("silent_from")
        )
        .withColumn(
            "resumed_at",
            lead("first").over(Window.partitionBy(source_system).orderBy("slot")),
        )
        .where(
            elapsed_micros(gap_start, coalesce(gap_end, latest_arrival))
            > to_micros(max_gap)
        )
        .select(source_system, gap_start, gap_end)
    )
    gap_buckets = sequence(
        to_time_bucket("silent_from"),
        to_time_bucket("resumed_at"),
        lit(to_micros(max_gap)),
    )
    backlog_df = (
        monitored_df.withColumn("slot", to_time_bucket("event_time"))
        .join(
            gaps_df.withColumn("slot", explode(gap_buckets)), ["source_system", "slot"]
        )
        .where(
            (col("event_time") > gap_start)
            & (col("event_time") < gap_end)
            & (col("arrived_at") >= gap_end)
        )
        .select(*gaps_df.columns, "arrived_at")
    )
    return (
        gaps_df.unionByName(backlog_df, allowMissingColumns=True)
        .groupBy(*gaps_df.columns)
        .agg(count("arrived_at").alias("backlog_count"))
    )
