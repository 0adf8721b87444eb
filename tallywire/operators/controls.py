"""Control totals for reconciling output tables with their inputs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tallywire.functions.amounts import ZERO_TOLERANCE, finite_or_null
from tallywire.functions.clock import period_end, shift_time
from tallywire.operators.rollups import (
    DEFAULT_ROLLUP_SPEC,
    RollupSpec,
    rollup_aggregates,
)
from tallywire.storage.folders import materialize


class ControlMismatch(RuntimeError):
    """Raised when an output table does not reconcile with its input."""


def summarize_record_outcomes(
    transactions: DataFrame,
    restart_time: datetime,
    spec: RollupSpec = DEFAULT_ROLLUP_SPEC,
) -> DataFrame:
    """Summarize log record outcomes for a rollup that caught up once at ``restart_time`` and once at the end.

    Returns the record count, totals and summed ``magnitude`` per source system and outcome. The outcome is
    in the ``fate`` column: "no_event_time", "dropped_late", "published" or "open".
    """
    windows_df = materialize(
        transactions.groupBy(
            "source_system",
            period_end("event_time", spec.window).alias("window_end"),
            (col("log_time") >= lit(restart_time)).alias("after_restart"),
        ).agg(
            count("*").alias("record_count"),
            *rollup_aggregates(),
            F.sum(F.abs(finite_or_null())).alias("magnitude"),
            F.max("event_time").alias("newest"),
        )
    )

    def is_behind_watermark(processed_df: DataFrame) -> Column:
        return (
            col("window_end")
            <= processed_df.agg(shift_time(F.max("newest"), -spec.lateness)).scalar()
        )

    outcome = (
        when(col("window_end").isNull(), "no_event_time")
        .when(
            col("after_restart")
            & is_behind_watermark(windows_df.where(~col("after_restart"))),
            "dropped_late",
        )
        .when(is_behind_watermark(windows_df), "published")
        .otherwise("open")
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("record_count", "total_amount", "txn_count", "magnitude")
    )
    return (
        windows_df.withColumn("fate", outcome)
        .groupBy("source_system", "fate")
        .agg(*sums)
    )


def validate_published_totals(outcomes: DataFrame, rollups: DataFrame) -> None:
    """Raise :class:`ControlMismatch` unless ``rollups`` reconciles with the "published" rows of ``outcomes``."""
    negated_df = rollups.select(
        "source_system",
        *((-col(name)).alias(name) for name in ("total_amount", "txn_count")),
    )
    differences_df = (
        outcomes.where(col("fate") == "published")
        .unionByName(negated_df, allowMissingColumns=True)
        .groupBy("source_system")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_amount", "txn_count", "magnitude")
            )
        )
    )
    tolerance = ZERO_TOLERANCE * coalesce("magnitude", lit(0.0))
    mismatches = differences_df.where(
        (col("txn_count") != 0) | (F.abs("total_amount") > tolerance)
    ).take(5)
    if mismatches:
        raise ControlMismatch(f"the rollup table differs from the log by {mismatches}")


def compute_account_control_totals(
    df: DataFrame, table_name: str, txn_count: Column, amount_col: str
) -> DataFrame:
    """Compute the row count, transaction count and total amount per account for an output table."""
    return df.groupBy(lit(table_name).alias("output_table"), "account_id").agg(
        count("*").alias("row_count"),
        F.sum(txn_count).alias("txn_count"),
        F.sum(amount_col).alias("amount_total"),
    )


def compute_daily_control_totals(rollups: DataFrame) -> DataFrame:
    """Compute control totals for each ``window_date`` in a rollup table."""
    return rollups.groupBy("window_date").agg(
        count("*").alias("rollup_count"),
        count_distinct("account_id").alias("account_count"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"),
        F.min("window.start").alias("first_window"),
        F.max("window.start").alias("last_window"),
    )


def compute_table_control_totals(
    df: DataFrame, table_name: str, txn_count: Column, amount_col: str
) -> DataFrame:
    """Compute one row of control totals for a whole table, with zeros if it is empty."""
    return df.agg(
        lit(table_name).alias("output_table"),
        count("*").alias("row_count"),
        count_distinct("account_id").alias("account_count"),
        coalesce(F.sum(txn_count), lit(0)).alias("txn_count"),
        coalesce(F.sum(F.abs(amount_col)), lit(0.0)).alias("total_magnitude"),
    )
