"""Rule-based detection of amounts that far exceed the running mean of the account's earlier amounts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, try_divide, when

from tallywire.functions.amounts import is_finite, sum_where
from tallywire.functions.clock import floor_time
from tallywire.operators.bursts import with_burst_start
from tallywire.operators.rollups import SESSION_GAP, WINDOW_DURATION
from tallywire.operators.timeline import Timeline, count, running_sum
from tallywire.schemas import ARRIVAL_ORDER, EVENT_ORDER

ACCOUNT_KEYS = ("account_id",)


@dataclass(frozen=True)
class AnomalyRule:
    """Flag rows where |amount| exceeds ``multiplier`` times |baseline|, given at least ``min_history`` prior rows."""

    min_history: int = 5
    multiplier: float = 4

    @property
    def threshold(self) -> float:
        """``multiplier`` plus a small tolerance, so that floating-point error does not flag an exact tie."""
        return self.multiplier * (1 + 1e-11)

    def flags(
        self, baseline: str = "running_mean_before", amount: str = "amount"
    ) -> Column:
        """Return whether a row with ``prior_count`` earlier amounts is an anomaly; null for a null amount."""
        return (col("prior_count") >= self.min_history) & (
            F.abs(amount) > self.threshold * F.abs(baseline)
        )


DEFAULT_ANOMALY_RULE = AnomalyRule()


def to_anomaly_flag(condition: Column) -> Column:
    """Convert ``condition`` to the alert table's ``is_anomaly`` string, "true" or "false"."""
    return when(condition, "true").otherwise("false").alias("is_anomaly")


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions with an event time and a finite amount, as required for evaluation in event-time order."""
    return transactions.where(col("event_time").isNotNull() & is_finite())


def with_running_mean(timeline: Timeline) -> Timeline:
    """Add ``prior_count`` and ``running_mean_before``. Without history, the mean defaults to the row's amount."""
    mean = coalesce(try_divide("prior_total", "prior_count"), "amount")
    history = timeline.before(
        prior_count=count("amount"), prior_total=running_sum("amount")
    )
    return history.with_columns(running_mean_before=mean)


def build_account_timeline(
    transactions: DataFrame, order: Sequence[str] = EVENT_ORDER
) -> Timeline:
    """Build a per-account timeline sorted by ``order``, with each transaction's running-mean baseline."""
    columns = dict.fromkeys([*ACCOUNT_KEYS, "transaction_id", "amount", *order])
    return with_running_mean(
        Timeline.of(transactions.select(*columns), ACCOUNT_KEYS, order)
    )


def find_anomalies(
    transactions: DataFrame,
    order: Sequence[str] = EVENT_ORDER,
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE,
) -> DataFrame:
    """Return the transactions flagged by ``rule``. Flagged amounts still count towards later baselines."""
    return (
        build_account_timeline(filter_valid_transactions(transactions), order)
        .rows()
        .where(rule.flags())
    )


def find_ordering_mismatches(
    transactions: DataFrame, rule: AnomalyRule = DEFAULT_ANOMALY_RULE
) -> DataFrame:
    """Return transactions flagged in arrival order ("live") or event-time order ("backfill"), but not both."""
    live_timeline = build_account_timeline(
        filter_valid_transactions(transactions), ARRIVAL_ORDER
    ).with_columns(
        live_position=col("prior_count"),
        live_mean=col("running_mean_before"),
        live_flag=rule.flags(),
    )
    comparison_df = with_running_mean(
        live_timeline.reordered([*EVENT_ORDER, "live_position"])
    ).rows()
    return comparison_df.where(col("live_flag") != rule.flags()).select(
        "account_id",
        "transaction_id",
        "event_time",
        "arrived_at",
        "amount",
        when(col("live_flag"), "live").otherwise("backfill").alias("flagged_by"),
        "live_mean",
        col("running_mean_before").alias("backfill_mean"),
    )


def group_into_incidents(
    transactions: DataFrame,
    max_gap: timedelta = SESSION_GAP,
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE,
) -> DataFrame:
    """Sessionize each account's anomalies into incidents. A gap longer than ``max_gap`` starts a new incident."""
    alerts = build_account_timeline(filter_valid_transactions(transactions)).where(
        rule.flags()
    )
    peak = F.min(
        struct(
            (-F.abs("amount")).alias("size"), "prior_count", "amount", "transaction_id"
        )
    )
    return (
        with_burst_start(alerts, "event_time", max_gap, "incident_start")
        .rows()
        .groupBy("account_id", "incident_start")
        .agg(
            F.max("event_time").alias("incident_end"),
            F.count("*").alias("alert_count"),
            F.sum(F.abs("amount")).alias("total_magnitude"),
            peak["amount"].alias("peak_amount"),
            peak["transaction_id"].alias("peak_transaction_id"),
        )
    )


def split_totals_by_anomaly(
    transactions: DataFrame,
    window: timedelta = WINDOW_DURATION,
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE,
) -> DataFrame:
    """Sum flagged and unflagged amounts separately per window, account and source system."""
    is_flagged = rule.flags()
    return (
        build_account_timeline(
            filter_valid_transactions(transactions), [*EVENT_ORDER, "source_system"]
        )
        .rows()
        .groupBy(
            floor_time("event_time", window).alias("window_start"),
            "account_id",
            "source_system",
        )
        .agg(
            F.count("*").alias("row_count"),
            count_if(is_flagged).alias("flagged_count"),
            sum_where(is_flagged).alias("flagged_amount"),
            sum_where(~is_flagged).alias("ordinary_amount"),
        )
    )
