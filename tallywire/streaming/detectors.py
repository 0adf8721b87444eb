"""Streaming anomaly detectors.

Each detector adds an account's stored baseline to the batch as a single row that sorts before the new rows and
summarises the account's history. Results are therefore independent of micro-batch boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from tallywire.functions.amounts import is_finite, snap_to_zero
from tallywire.functions.clock import to_micros
from tallywire.operators.anomalies import (
    ACCOUNT_KEYS,
    DEFAULT_ANOMALY_RULE,
    AnomalyRule,
    to_anomaly_flag,
    filter_valid_transactions,
)
from tallywire.operators.bursts import with_burst_start
from tallywire.operators.recurrences import prefix_scan
from tallywire.operators.rollups import (
    SESSION_GAP,
    DEFAULT_ROLLUP_SPEC,
    flatten,
    rollup,
)
from tallywire.operators.timeline import Timeline, running_sum
from tallywire.schemas import ARRIVAL_ORDER, LOG_ORDER
from tallywire.storage.tables import AppendTable
from tallywire.streaming.folds import (
    StateReducer,
    SessionReducer,
    EwmaReducer,
    reduce_frames,
)
from tallywire.streaming.runner import QueryHandle, Target
from tallywire.streaming.sinks import Sink, computed_once, for_each_batch
from tallywire.streaming.stateful import (
    RunningTotals,
    read_sharded_state,
    apply_with_sharded_state,
    amount_sum,
    amount_count,
    with_expiry_watermark,
    union_with_state,
)

BASELINE_SCHEMA = "account_id string, running_count bigint, running_mean double"

_ALERT_SCHEMA = "account_id string, transaction_id string, amount double"
_ALERT_COLUMNS = ("account_id", "transaction_id", "amount")
_DETECTION_SCHEMA = f"{_ALERT_SCHEMA}, running_mean_before double, is_anomaly string, detected_at timestamp, prior_count bigint"
_ACCOUNT_TOTALS = RunningTotals(ACCOUNT_KEYS)
_MIN_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class RunningMeanDetector:
    """Flag anomalous amounts against the mean of all the account's preceding amounts, sorted by ``order``.

    With ``trace``, rows that are not flagged are written as well.
    """

    order: tuple[str, ...] = LOG_ORDER
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE
    trace: bool = False

    output_schema = _DETECTION_SCHEMA

    def start(
        self,
        transactions: DataFrame,
        target: Target,
        sink: Sink | None = None,
        saved: DataFrame | None = None,
    ) -> QueryHandle:
        """Start a query that appends alerts for ``transactions`` to ``target``, or to ``sink`` if given.

        The ``saved`` baselines are loaded on the first start only, but every restart must still pass the argument.
        """
        spark = transactions.sparkSession
        output_filter = col("is_new") if self.trace else self.rule.flags()
        initial_baselines = (
            None if saved is None else _stream_initial_baselines(saved, target)
        )
        rows = _ACCOUNT_TOTALS.track(
            _select_finite_amounts(transactions, self.order), initial_baselines
        )

        def detect(batch: DataFrame) -> DataFrame:
            return _flag_anomalies(
                _ACCOUNT_TOTALS.resolve(batch),
                self.order,
                self.rule,
                output_filter,
                sized_like=batch,
            )

        return _start_detection_query(
            rows,
            target,
            detect,
            sink or AppendTable(spark, target.output, self.output_schema),
            "update",
        )

    def baselines(self, spark: SparkSession, target: Target) -> DataFrame:
        """Read each account's count and mean from the checkpoint of ``target``."""
        return _ACCOUNT_TOTALS.stored(spark, target.checkpoint)


@dataclass(frozen=True)
class ExpiringMeanDetector:
    """Like :class:`RunningMeanDetector`, but idle accounts expire after ``expire_after`` of processing time.

    State timeouts evict baselines even when no input arrives. For a replay, set ``now`` to override the
    processing time of its batches; timeouts then use that time too.
    """

    expire_after: timedelta = SESSION_GAP
    order: tuple[str, ...] = LOG_ORDER
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE
    now: datetime | None = None

    output_schema = _DETECTION_SCHEMA

    def start(
        self, transactions: DataFrame, target: Target, sink: Sink | None = None
    ) -> QueryHandle:
        """Start a query that appends alerts for ``transactions`` to ``target``, or to ``sink`` if given."""
        sink = sink or AppendTable(
            transactions.sparkSession, target.output, self.output_schema
        )
        time_col = lit(self.now) if self.now else None
        rows = _with_session_state(
            _select_finite_amounts(transactions, self.order),
            time_col,
            self.expire_after,
            target,
        )
        if not self.now:
            # Processing-time timeouts trigger no-data batches indefinitely, so bounded runs must disable those batches.
            target = replace(target, idle_batches=bool(target.every))
        return _start_detection_query(
            rows,
            target,
            lambda batch: _flag_anomalies(
                batch, self.order, self.rule, self.rule.flags()
            ),
            sink,
        )

    def baselines(self, spark: SparkSession, target: Target) -> DataFrame:
        """Read each account's count and mean from the checkpoint of ``target``."""
        return _session_baselines(read_sharded_state(spark, target.checkpoint))


@dataclass(frozen=True)
class SessionMeanDetector:
    """Flag anomalous amounts against the account's session mean. An arrival gap over ``idle`` ends a session."""

    idle: timedelta = SESSION_GAP
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE

    output_schema = f"{_ALERT_SCHEMA}, running_mean_before double, spell_start timestamp, detected_at timestamp"

    def start(self, postings: DataFrame, target: Target) -> QueryHandle:
        """Start a query that appends alerts for ``postings`` to ``target``. Expired sessions are evicted from state."""
        rows = _with_session_state(
            _select_finite_amounts(postings, ARRIVAL_ORDER),
            col("arrived_at"),
            self.idle,
            target,
        )
        return _start_detection_query(
            rows,
            target,
            self._judge,
            AppendTable(postings.sparkSession, target.output, self.output_schema),
        )

    def _judge(self, batch: DataFrame) -> DataFrame:
        last_arrival = coalesce(
            "arrived_at", timestamp_micros(col("expires") - to_micros(self.idle))
        )
        timeline = _build_timeline(
            batch.withColumn("arrived_at", last_arrival), ACCOUNT_KEYS, ARRIVAL_ORDER
        )
        session_start = coalesce(timestamp_micros("began"), "arrived_at")
        sessions = with_burst_start(
            timeline, "arrived_at", self.idle, "spell_start", session_start
        ).split_by("spell_start")
        with_baseline = (
            _with_running_mean(sessions)
            .rows()
            .withColumn("running_mean_before", snap_to_zero("running_mean_before"))
        )
        return with_baseline.where(self.rule.flags())


@dataclass(frozen=True)
class EwmaDetector:
    """Flag anomalous amounts against an exponentially weighted moving average with smoothing factor ``pull``."""

    pull: float = 0.1
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE

    output_schema = (
        f"{_ALERT_SCHEMA}, weighted_mean_before double, detected_at timestamp"
    )

    def start(self, postings: DataFrame, target: Target) -> QueryHandle:
        """Start a query that appends alerts for ``postings`` to ``target``."""
        reducer = EwmaReducer(self.pull, ARRIVAL_ORDER)

        def track_baselines(amounts: DataFrame) -> DataFrame:
            null_sentinel = lit(_MIN_TIMESTAMP)
            time_columns = {
                name: coalesce(unix_micros(name), null_sentinel)
                for name in ("arrived_at", "event_time")
            }
            summaries = _reduce_partitions(
                amounts.withColumns({**time_columns, "amounts": lit(1).cast("bigint")}),
                reducer,
            )
            return apply_with_sharded_state(
                summaries, ACCOUNT_KEYS, reducer, target.checkpoint
            )

        rows = union_with_state(
            _select_finite_amounts(postings, ARRIVAL_ORDER), track_baselines
        )
        return _start_detection_query(
            rows,
            target,
            self._judge,
            AppendTable(postings.sparkSession, target.output, self.output_schema),
        )

    def _judge(self, batch: DataFrame) -> DataFrame:
        # A run of consecutive rows applies the affine transform scale * baseline + offset. The account's
        # first amount is its initial baseline.
        def compose(earlier, later):
            (count, origin, scale, offset), (
                later_count,
                _,
                later_scale,
                later_offset,
            ) = (earlier, later)
            return (
                count + later_count,
                origin,
                scale * later_scale,
                offset * later_scale + later_offset,
            )

        is_new = col("is_new")
        with_baseline = prefix_scan(
            _build_timeline(batch, ACCOUNT_KEYS, ARRIVAL_ORDER),
            compose,
            rows=amount_count().cast("double"),
            origin=coalesce("running_mean", "amount"),
            scale=when(is_new, 1.0 - self.pull).otherwise(1.0),
            offset=when(is_new, self.pull * col("amount")).otherwise(0.0),
        ).withColumns(
            {
                "prior_count": col("rows_before"),
                "weighted_mean_before": col("scale_before") * col("origin_before")
                + col("offset_before"),
            }
        )
        return with_baseline.where(self.rule.flags("weighted_mean_before"))


@dataclass(frozen=True)
class WindowSpikeDetector:
    """Flag spikes in finalised window totals against earlier windows for the same account and source system."""

    rule: AnomalyRule = DEFAULT_ANOMALY_RULE

    output_schema = (
        "window_start timestamp, account_id string, source_system string, total_amount double, "
        "row_count bigint, prior_windows bigint, mean_before double, detected_at timestamp"
    )

    def start(self, transactions: DataFrame, target: Target) -> QueryHandle:
        """Start the queries that append alerts for ``transactions`` to ``target``.

        Finalising windows requires append mode and running totals require update mode, so two queries are
        chained through an intermediate table of windows next to the output.
        """
        spark = transactions.sparkSession
        totals = RunningTotals(DEFAULT_ROLLUP_SPEC.keys, "total_amount")
        windows = flatten(
            rollup(
                filter_valid_transactions(transactions),
                DEFAULT_ROLLUP_SPEC,
                F.count("*").alias("row_count"),
            )
        )
        windows = windows.select(
            "window_start", *totals.keys, "total_amount", "row_count"
        )
        windows_target = replace(
            target,
            output=f"{target.output}_windows",
            checkpoint=f"{target.checkpoint}_windows",
        )
        windows_table = AppendTable(spark, windows_target.output, windows.schema)
        upstream = QueryHandle(
            for_each_batch(windows, windows_target, windows_table.append_batch),
            windows_table.read,
        )
        if not target.every:
            upstream.wait()

        def detect(batch: DataFrame) -> DataFrame:
            timeline = _build_timeline(
                totals.resolve(batch), totals.keys, ["window_start"], sized_like=batch
            )
            spikes = (
                _with_running_mean(timeline, "total_amount")
                .rows()
                .where(self.rule.flags(amount="total_amount"))
            )
            return spikes.withColumnsRenamed(
                {"prior_count": "prior_windows", "running_mean_before": "mean_before"}
            )

        alerts = AppendTable(spark, target.output, self.output_schema)
        handle = _start_detection_query(
            totals.track(windows_table.stream()), target, detect, alerts, "update"
        )
        return replace(handle, fed_by=[upstream.query])


def account_baselines(stream: DataFrame) -> DataFrame:
    """Return the count, mean and latest arrival time of each account's finite amounts."""
    return (
        stream.where(is_finite())
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.count("*").alias("running_count"),
            avg("amount").alias("running_mean"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def _select_finite_amounts(stream: DataFrame, order: Sequence[str]) -> DataFrame:
    return stream.where(is_finite()).select(*dict.fromkeys([*_ALERT_COLUMNS, *order]))


def _start_detection_query(
    df: DataFrame,
    target: Target,
    detect: Callable[[DataFrame], DataFrame],
    sink: Sink,
    output_mode: str = "append",
) -> QueryHandle:
    """Start a query that applies ``detect`` to each batch, adds ``detected_at`` and appends to ``sink``."""

    @computed_once
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink.append_batch(
            detect(batch).withColumn("detected_at", lit(datetime.now(UTC))), batch_id
        )

    return QueryHandle(for_each_batch(df, target, write_batch, output_mode), sink.read)


def _stream_initial_baselines(saved: DataFrame, target: Target) -> DataFrame:
    """Stream a snapshot of ``saved`` taken on the first start. The checkpoint ensures it is delivered only once."""
    snapshot = AppendTable(
        saved.sparkSession, f"{target.checkpoint}_saved", BASELINE_SCHEMA
    )
    if not snapshot.commits():
        snapshot.append(saved, "saved")
    return snapshot.stream()


def _reduce_partitions(df: DataFrame, reducer: StateReducer) -> DataFrame:
    """Pre-aggregate each partition. On a stream, ``groupBy`` would add a second stateful operator."""
    return df.mapInPandas(lambda frames: reduce_frames(reducer, frames), df.schema)


def _with_session_state(
    amounts: DataFrame, time_col: Column | None, gap: timedelta, target: Target
) -> DataFrame:
    """Union ``amounts`` with the stored sessions they extend. Uses processing time if ``time_col`` is None."""
    timeout_conf = (
        GroupStateTimeout.ProcessingTimeTimeout
        if time_col is None
        else GroupStateTimeout.EventTimeTimeout
    )
    start_micros = unix_micros(current_timestamp() if time_col is None else time_col)

    def track_baselines(df: DataFrame) -> DataFrame:
        session_columns = {
            "began": start_micros,
            "expires": start_micros + to_micros(gap),
            "amounts": lit(1).cast("bigint"),
        }
        sessions = df.withColumns(session_columns).select(
            *ACCOUNT_KEYS, *session_columns, col("amount").alias("total")
        )
        sessions = _reduce_partitions(sessions, SessionReducer())
        if time_col is not None:
            sessions = with_expiry_watermark(sessions, gap)
        return _session_baselines(
            apply_with_sharded_state(
                sessions,
                ACCOUNT_KEYS,
                SessionReducer(),
                target.checkpoint,
                timeout_conf,
            ),
            "began",
            "expires",
        )

    return union_with_state(amounts, track_baselines)


def _session_baselines(sessions: DataFrame, *extra_columns: str) -> DataFrame:
    count = col("amounts")
    return sessions.select(
        *ACCOUNT_KEYS,
        count.alias("running_count"),
        (col("total") / count).alias("running_mean"),
        *extra_columns,
    )


def _build_timeline(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_like: DataFrame | None = None,
) -> Timeline:
    return Timeline.of(df, keys, ["is_new", *order], sized_like=sized_like)


def _with_running_mean(timeline: Timeline, amount: str = "amount") -> Timeline:
    """Add ``prior_count`` and ``running_mean_before``, computed over the preceding rows."""
    return timeline.before(
        prior_weight=running_sum(amount_count()),
        prior_mass=running_sum(amount_sum(amount)),
    ).with_columns(
        prior_count=coalesce("prior_weight", lit(0)),
        running_mean_before=coalesce(col("prior_mass") / col("prior_weight"), amount),
    )


def _flag_anomalies(
    df: DataFrame,
    order: Sequence[str],
    rule: AnomalyRule,
    output_filter: Column,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    with_baseline = (
        _with_running_mean(_build_timeline(df, ACCOUNT_KEYS, order, sized_like))
        .rows()
        .where(output_filter)
    )
    return with_baseline.select("*", to_anomaly_flag(rule.flags()))
