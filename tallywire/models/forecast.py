"""Forecast each source system's hourly revenue from the preceding days.

Hourly revenue is dominated by a few spikes, so the naive forecast (the mean of the same hour on earlier days)
is noisy. The model estimate is the hour's median posting count times the system's mean amount. The forecast
blends the two using credibility weighting: the naive forecast's weight is the share of their squared difference
not explained by noise (Bühlmann, 1967).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    median,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tallywire.functions.clock import DAY, HOUR, floor_time, to_micros
from tallywire.operators.anomalies import filter_valid_transactions
from tallywire.schemas import SOURCE_SYSTEMS


def forecast_latest_day(
    transactions: DataFrame, currency: str = "USD", history_days: int = 6
) -> DataFrame:
    """Return actual, naive and forecast revenue per source system and hour for the latest UTC arrival date."""
    (target_day_micros,) = transactions.agg(
        unix_micros(floor_time(F.max("arrived_at"), DAY))
    ).first()
    hourly_totals = _hourly_revenue(
        transactions, currency, target_day_micros, timedelta(days=history_days)
    )
    is_historical = col("hour") < 0

    def historical_col(name: str) -> Column:
        return when(is_historical, col(name))

    hourly_stats = hourly_totals.groupBy(
        "source_system", pmod("hour", lit(24)).alias("hour_of_day")
    ).agg(
        F.sum(when(~is_historical, col("revenue"))).alias("actual_amount"),
        avg(historical_col("revenue")).alias("naive_amount"),
        avg(historical_col("postings")).alias("mean_postings"),
        median(historical_col("postings")).alias("usual_postings"),
        (F.sum(historical_col("squares")) / history_days**2).alias("noise"),
    )
    system_window = Window.partitionBy("source_system")
    naive = col("naive_amount")
    modelled = col("modelled")
    mean_amount = try_divide(
        F.sum(naive).over(system_window), F.sum("mean_postings").over(system_window)
    )
    noise_share = try_divide(
        F.sum("noise").over(system_window),
        F.sum((naive - modelled) ** 2).over(system_window),
    )
    forecast = naive + least(noise_share, lit(1.0)) * (modelled - naive)
    return hourly_stats.withColumn(
        "modelled", coalesce(col("usual_postings") * mean_amount, lit(0.0))
    ).select(
        "source_system",
        timestamp_micros(
            col("hour_of_day") * to_micros(HOUR) + lit(target_day_micros)
        ).alias("hour_start"),
        "actual_amount",
        naive,
        F.round(forecast, 2).alias("forecast_amount"),
    )


def _hourly_revenue(
    transactions: DataFrame,
    currency: str,
    target_day_micros: int | None,
    lookback: timedelta,
) -> DataFrame:
    """Aggregate postings by source system and ``hour`` offset from the target day's start, zero-filling gaps."""
    day_start = lit(target_day_micros).cast("long")
    event_time = col("event_time")
    postings = filter_valid_transactions(transactions).where(
        (col("currency") == currency)
        & col("source_system").isin(*SOURCE_SYSTEMS)
        & (event_time >= timestamp_micros(day_start - to_micros(lookback)))
        & (event_time < timestamp_micros(day_start + to_micros(DAY)))
    )
    hour_spine = (
        transactions.sparkSession.range(
            -(lookback // HOUR), DAY // HOUR, numPartitions=1
        )
        .where(day_start.isNotNull())
        .select(
            explode(lit(list(SOURCE_SYSTEMS))).alias("source_system"),
            col("id").alias("hour"),
        )
    )
    amount = coalesce("amount", lit(0.0))
    return (
        postings.select(
            "source_system",
            floor((unix_micros(event_time) - day_start) / to_micros(HOUR)).alias(
                "hour"
            ),
            "amount",
        )
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("source_system", "hour")
        .agg(
            F.sum(amount).alias("revenue"),
            F.sum(amount * amount).alias("squares"),
            count("amount").alias("postings"),
        )
    )
