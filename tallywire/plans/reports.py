"""Revenue and activity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tallywire.operators import revenue, sketches
from tallywire.plans.replay import target, resolve_workspace
from tallywire.sources.tables import read_table, stream_table
from tallywire.storage.tables import publish
from tallywire.streaming.sinks import to_upserts


def daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross revenue, refunds and net revenue by day and selling system, with subtotals per currency."""
    return revenue.build_daily_report(read_table(spark, data_dir, "posted_txns"))


def top_accounts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten accounts by net revenue in each hour, including their rank in the previous hour."""
    return revenue.rank_hourly_top_accounts(read_table(spark, data_dir, "posted_txns"))


def month_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date net revenue per account, filling in days with no transactions."""
    return revenue.compute_month_to_date_revenue(
        read_table(spark, data_dir, "posted_txns")
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store hourly sketches of accounts and ids, and estimate distinct counts by hour, day and overall."""
    hourly_sketches = sketches.build_hourly_sketches(
        read_table(spark, data_dir, "posted_txns")
    )
    return sketches.estimate_distinct_counts(
        publish(hourly_sketches, f"{resolve_workspace(spark, root)}/hourly_activity")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per source system and currency, for setting alert thresholds."""
    return sketches.estimate_amount_quantiles(
        read_table(spark, data_dir, "posted_txns")
    )


def stream_heavy_accounts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track heavy hitters (accounts with at least 1% of a day's rows), with state size independent of account count."""
    heavy_hitters = sketches.daily_heavy_hitters(
        stream_table(spark, data_dir, "posted_txns")
    )
    table = to_upserts(
        heavy_hitters, target(spark, root, "heavy_accounts"), ["arrival_date"]
    ).result()
    return table.select("*", inline("heavy")).select(
        "arrival_date", "account_id", "day_rows", "approx_rows"
    )
