"""Revenue reports over the selling systems' postings. Amounts are never summed across currencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    grouping,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    when,
)

from tallywire.functions.amounts import round_money, sum_where
from tallywire.functions.clock import HOUR, floor_time, shift_time, utc_date
from tallywire.functions.joins import null_safe_join
from tallywire.operators.anomalies import filter_valid_transactions
from tallywire.schemas import EVENT_FIELDS, SELLING_SYSTEMS
from tallywire.storage.folders import materialize


def get_valid_sales(transactions: DataFrame) -> DataFrame:
    """Return deduplicated postings from the selling systems that have an event time and a finite amount."""
    sales = filter_valid_transactions(transactions).where(
        col("source_system").isin(*SELLING_SYSTEMS)
    )
    return sales.select(*EVENT_FIELDS).distinct()


def build_daily_report(transactions: DataFrame) -> DataFrame:
    """Aggregate gross, refunded and net revenue per currency at the "system_day", "day" and "total" grains."""
    dimensions = ["currency", "event_date", "source_system"]
    amount = col("amount")
    account_totals = (
        get_valid_sales(transactions)
        .withColumn("event_date", utc_date("event_time"))
        .groupBy(*dimensions, "account_id")
        .agg(
            count("*").alias("rows"),
            sum_where(amount > 0).alias("gross"),
            sum_where(amount < 0, -amount).alias("refunds"),
        )
    )
    grain = (
        when(grouping("event_date") == 1, "total")
        .when(grouping("source_system") == 1, "day")
        .otherwise("system_day")
    )
    report = account_totals.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(
        F.sum("rows").alias("row_count"),
        count_distinct("account_id").alias("account_count"),
        round_money(F.sum("gross")).alias("gross_amount"),
        round_money(F.sum("refunds")).alias("refund_amount"),
        round_money(F.sum("gross") - F.sum("refunds")).alias("net_amount"),
        grain.alias("grain"),
    )
    return report.select("grain", *report.drop("grain").columns)


def rank_hourly_top_accounts(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by net revenue per hour and currency, with their rank in the previous hour.

    This avoids a full sort of each hour. Spark keeps the ``top_n`` rows of each task before the shuffle,
    and a top account's previous rank is computed by counting the accounts that ranked at or above it.
    """
    ranking_keys = ["hour_start", "currency"]
    hourly_totals = materialize(
        get_valid_sales(transactions)
        .where(col("account_id").isNotNull())
        .groupBy(
            floor_time("event_time", HOUR).alias("hour_start"), "currency", "account_id"
        )
        .agg(
            round_money(F.sum("amount")).alias("net_amount"),
            count("*").alias("row_count"),
        )
    )
    rank_window = Window.partitionBy(*ranking_keys).orderBy(
        desc("net_amount"), "account_id"
    )
    ranked = hourly_totals.withColumn("rank_no", row_number().over(rank_window))
    top_accounts = materialize(ranked.where(col("rank_no") <= top_n))
    previous_totals = hourly_totals.select(
        shift_time("hour_start", HOUR).alias("hour_start"),
        "currency",
        "account_id",
        col("net_amount").alias("then"),
    )
    top_with_previous = materialize(
        null_safe_join(previous_totals, top_accounts, [*ranking_keys, "account_id"])
    )
    peer_totals = previous_totals.withColumnsRenamed(
        {"account_id": "rival", "then": "rival_then"}
    )
    ranks_at_or_above = (col("rival_then") > col("then")) | (
        (col("rival_then") == col("then")) & (col("rival") <= col("account_id"))
    )
    previous_ranks = (
        null_safe_join(peer_totals, top_with_previous, ranking_keys)
        .where(ranks_at_or_above)
        .groupBy(*ranking_keys, "rank_no")
        .agg(count("*").alias("previous_rank"))
    )
    return null_safe_join(
        top_accounts, previous_ranks, [*ranking_keys, "rank_no"], "left"
    ).select(
        *ranking_keys,
        col("rank_no").cast("long"),
        "account_id",
        "net_amount",
        "row_count",
        "previous_rank",
    )


def compute_month_to_date_revenue(transactions: DataFrame) -> DataFrame:
    """Compute daily and month-to-date net revenue per account and currency, filling gaps between a month's sales."""
    keys = ["account_id", "currency"]
    month_window = Window.partitionBy(*keys, trunc("sold_on", "month")).orderBy(
        "sold_on"
    )
    day_before_next_sale = date_sub(lead("sold_on").over(month_window), 1)
    has_sales = col("days_on") == 0
    return (
        get_valid_sales(transactions)
        .groupBy(*keys, utc_date("event_time").alias("sold_on"))
        .agg(count("*").alias("rows"), F.sum("amount").alias("net"))
        .withColumn("so_far", F.sum("net").over(month_window))
        .withColumn(
            "quiet_days", coalesce(datediff(day_before_next_sale, "sold_on"), lit(0))
        )
        .withColumn("days_on", explode(sequence(lit(0), "quiet_days")))
        .select(
            *keys,
            date_add("sold_on", col("days_on")).alias("event_date"),
            when(has_sales, col("rows")).otherwise(0).alias("row_count"),
            when(has_sales, round_money("net")).otherwise(0.0).alias("day_amount"),
            round_money("so_far").alias("month_to_date"),
        )
    )
