"""The revenue job, which reads one log and writes tables of finalised rollups and anomaly alerts."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tallywire.functions.clock import WATERMARK_OFFSET, shift_time
from tallywire.operators.messages import decode, validate_records
from tallywire.operators.rollups import (
    DEFAULT_ROLLUP_SPEC,
    TRIGGER_INTERVAL,
    RollupSpec,
    flatten,
    rollup,
)
from tallywire.schemas import EVENT_FIELDS, LOG_ORDER, LOG_POSITION_COLUMNS
from tallywire.sources.log import LogSource, StartingOffsets, Topic
from tallywire.storage.live_table import LiveTable
from tallywire.storage.marked_table import CommitMarkerTable
from tallywire.storage.tables import AppendTable, batch_commit_name
from tallywire.streaming.detectors import ExpiringMeanDetector, RunningMeanDetector
from tallywire.streaming.intake import DEAD_LETTER_SCHEMA
from tallywire.streaming.layout import IncompatibleCheckpointError, Layout
from tallywire.streaming.metrics import (
    STATE_ROW_COUNT_SETTINGS,
    BatchMetrics,
    observe_input_metrics,
)
from tallywire.streaming.publisher import TopicSink
from tallywire.streaming.runner import Target, await_all, stop_all
from tallywire.streaming.sinks import CommitCheck, Sink, for_each_batch

log = logging.getLogger(__name__)

# The job's tables, the names of their checkpoints, and the current checkpoint version.
ROLLUPS = "windowed_aggregates"
ALERTS = "anomalies"
LIVE_VIEW = "live_aggregates"
DEAD_LETTERS = "dead_letters"
CHECKPOINT_NAMES = {
    ROLLUPS: "windowed_agg_file",
    ALERTS: "anomalies",
    LIVE_VIEW: "windowed_agg_live",
    DEAD_LETTERS: "dead_letters",
}
CHECKPOINT_VERSION = "v2"

# Increment whenever the semantics of the stored state change.
_STATE_FORMAT_VERSION = 2
_ALERT_MESSAGE_SCHEMA = (
    "account_id string, transaction_id string, amount double, running_mean_before double, "
    "log_partition bigint, log_offset bigint"
)


@dataclass(frozen=True)
class JobOptions:
    """Configuration for the revenue job.

    ``start`` applies only when there is no checkpoint yet. ``fresh_start`` resets both checkpoints and
    tables; ``clear_output`` resets only the tables. ``live_view`` also maintains a table that includes open
    windows. A ``bounded`` run ends when it has caught up with the log; otherwise the job runs with trigger
    interval ``every`` until stopped. Without ``idle_batches``, windows close only when new records arrive.

    ``dead_letters`` routes invalid records to a separate table so they do not affect totals, baselines or
    watermarks. ``metrics`` records per-batch metrics. With ``fixed_paths``, append-only tables stay at
    ``<root>/<table>`` across resets and commit without renaming folders, as object stores require. Rollups
    or alerts are published to a topic instead of a table if ``topics`` has an entry for that table's name.
    """

    checkpoint_version: str = CHECKPOINT_VERSION
    start: StartingOffsets = "latest"
    fresh_start: bool = False
    clear_output: bool = False
    live_view: bool = False
    bounded: bool = False
    every: timedelta = TRIGGER_INTERVAL
    rollup: RollupSpec = DEFAULT_ROLLUP_SPEC
    detector: RunningMeanDetector | ExpiringMeanDetector = RunningMeanDetector()
    idle_batches: bool = True
    dead_letters: bool = False
    metrics: bool = False
    fixed_paths: bool = False
    topics: Mapping[str, Topic] = field(default_factory=dict)

    @property
    def tables(self) -> list[str]:
        """The names of the tables that the job writes."""
        return [
            ROLLUPS,
            ALERTS,
            *[LIVE_VIEW] * self.live_view,
            *[DEAD_LETTERS] * self.dead_letters,
        ]


class RevenueJob:
    """Streaming job that reads ``source`` and writes its tables and checkpoints under ``root``.

    The constructor applies the resets in ``options`` and pins the starting offsets of a folder source. The job
    can then be run any number of times; each run resumes where the last one stopped. Each table has its own
    query and checkpoint, so commits are not atomic across tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: LogSource,
        root: str,
        options: JobOptions = JobOptions(),
    ):
        self.spark = spark
        self.root = root
        self.options = options
        self.layout = Layout.open(
            spark,
            root,
            options.checkpoint_version,
            options.fresh_start,
            options.clear_output,
        )
        log.info(
            "checkpoint version %s, fresh start %s, clear output %s, tables in %s",
            options.checkpoint_version,
            options.fresh_start,
            options.clear_output,
            self.layout.output,
        )
        self._check_state_layout()
        starting_offsets = self.layout.first_value(spark, "start", options.start)
        records = source.stream(
            spark, starting_offsets, f"{self.layout.checkpoints}/log_end"
        )
        self._records = observe_input_metrics(records) if options.metrics else records
        self.metrics = BatchMetrics(spark, f"{self.layout.output}/batch_metrics")
        self._queries: dict[str, StreamingQuery] = {}
        for sink in map(self.table, options.tables if options.fixed_paths else ()):
            if isinstance(sink, CommitMarkerTable):
                sink.activate()

    def start(
        self,
        tables: Sequence[str] | None = None,
        before_commit: CommitCheck | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries for ``tables`` (all by default). See ``AppendTable`` for ``before_commit``."""
        self._queries = {}
        try:
            for table in tables or self.options.tables:
                self._queries[table] = self._start(
                    table, self.table(table, before_commit)
                )
        except BaseException:
            stop_all(list(self._queries.values()))
            raise
        return list(self._queries.values())

    def run(
        self,
        tables: Sequence[str] | None = None,
        before_commit: CommitCheck | None = None,
    ) -> None:
        """Start the queries and :meth:`wait` for them."""
        self.start(tables, before_commit)
        self.wait()

    def wait(self) -> None:
        """Wait for the started queries to terminate. If one fails, stop the others and raise its error."""
        await_all(list(self._queries.values()), meanwhile=self._record_metrics)

    def catch_up(self) -> None:
        """Wait until the started queries have processed all records currently in the log."""
        for query in self._queries.values():
            query.processAllAvailable()
        self._record_metrics()

    def table(self, name: str, before_commit: CommitCheck | None = None) -> Sink:
        """Return the sink for ``name``: its topic if one is configured, otherwise its table."""
        options = self.options
        output_path = self._target(name).output
        key_schema = ", ".join(f"{key} string" for key in options.rollup.keys)
        totals_schema = f"{key_schema}, total_amount double, txn_count bigint"
        if topic := options.topics.get(name):
            group_keys = ("window_start", *options.rollup.keys)
            message_specs = {
                ROLLUPS: (
                    "aggregation_id",
                    f"window_start timestamp, {totals_schema}",
                    group_keys,
                ),
                ALERTS: ("account_id", _ALERT_MESSAGE_SCHEMA, LOG_POSITION_COLUMNS),
            }
            return TopicSink(
                self.spark, topic, self.layout.generation, *message_specs[name]
            )
        rollup_schema = (
            f"{totals_schema}, aggregation_id string, batch_timestamp timestamp"
        )
        if name == LIVE_VIEW:
            schema = f"window_start timestamp, window_end timestamp, {rollup_schema}"
            return LiveTable(self.spark, output_path, schema, options.rollup)
        schemas = {
            ROLLUPS: f"window struct<start: timestamp, end: timestamp>, {rollup_schema}",
            ALERTS: options.detector.output_schema,
            DEAD_LETTERS: DEAD_LETTER_SCHEMA,
        }
        if options.fixed_paths:
            return CommitMarkerTable(
                self.spark,
                f"{self.root}/{name}",
                schemas[name],
                self.layout.generation,
                before_commit,
            )
        return AppendTable(self.spark, output_path, schemas[name], before_commit)

    def rollups(self) -> DataFrame:
        """Return the committed totals of finalised windows."""
        return self.table(ROLLUPS).read()

    def live_rollups(self) -> DataFrame:
        """Return the latest totals of all windows. Requires ``live_view``."""
        return self.table(LIVE_VIEW).read()

    def open_windows(self) -> DataFrame:
        """Read from the state store the totals of windows that the watermark has not yet closed."""
        state = self.spark.read.format("statestore").load(
            self._target(ROLLUPS).checkpoint
        )
        aggregates = [
            col("value.sum").alias("total_amount"),
            col("value.count").alias("txn_count"),
        ]
        window_bounds = {
            bound: shift_time(bound, -WATERMARK_OFFSET)
            for bound in ("window_start", "window_end")
        }
        return flatten(state.select("key.*", *aggregates)).withColumns(window_bounds)

    def alerts(self) -> DataFrame:
        """Return the committed anomaly alerts."""
        return self.table(ALERTS).read()

    def baselines(self) -> DataFrame:
        """Return each account's count and mean from the detector's state."""
        return self.options.detector.baselines(self.spark, self._target(ALERTS))

    def _start(self, table: str, sink: Sink) -> StreamingQuery:
        target = self._target(table)
        options = self.options
        is_rejected = col("reason").isNotNull()
        if table == DEAD_LETTERS:
            return for_each_batch(
                validate_records(self._records).where(is_rejected),
                target,
                sink.append_batch,
            )
        if options.dead_letters:
            transactions = (
                validate_records(self._records)
                .where(~is_rejected)
                .select(*LOG_ORDER, *EVENT_FIELDS)
            )
        else:
            transactions = decode(self._records, keep=LOG_ORDER)
        if table == ALERTS:
            return options.detector.start(transactions, target, sink).query
        totals = rollup(
            transactions,
            options.rollup,
            row_id=LOG_POSITION_COLUMNS if options.metrics and table == ROLLUPS else (),
        )
        totals = totals.withColumn("batch_timestamp", current_timestamp())
        if table == LIVE_VIEW:
            return for_each_batch(flatten(totals), target, sink.append_batch, "update")
        return for_each_batch(
            flatten(totals) if table in options.topics else totals,
            target,
            sink.append_batch,
        )

    def _target(self, table: str) -> Target:
        return Target(
            output=f"{self.layout.output}/{table}",
            checkpoint=f"{self.layout.checkpoints}/{CHECKPOINT_NAMES[table]}",
            every=None if self.options.bounded else self.options.every,
            idle_batches=self.options.idle_batches,
            settings=STATE_ROW_COUNT_SETTINGS if self.options.metrics else {},
        )

    def _record_metrics(self) -> None:
        for table, query in self._queries.items() if self.options.metrics else ():
            self.metrics.record(
                CHECKPOINT_NAMES[table], query, partial(self._rows_written, table)
            )

    def _rows_written(self, table: str, batch_id: int) -> int | None:
        """Return a batch's committed row count, or None for topics and the live view, which have no commits."""
        sink = self.table(table)
        return (
            sink.read_commit(batch_commit_name(batch_id)).count()
            if isinstance(sink, AppendTable | CommitMarkerTable)
            else None
        )

    def _check_state_layout(self) -> None:
        """Reject incompatible checkpoints. Spark compares only state key types, so it can miss a changed grouping."""
        spec = self.options.rollup
        layouts = {
            "grouping": f"windows of {spec.window} by {', '.join(spec.keys)}",
            "baselines": f"the baselines of {type(self.options.detector).__name__} in format {_STATE_FORMAT_VERSION}",
            "metrics": f"a job {'with' if self.options.metrics else 'without'} metrics",
        }
        for name, expected in layouts.items():
            if (
                stored := self.layout.first_value(self.spark, name, expected)
            ) != expected:
                raise IncompatibleCheckpointError(
                    f"checkpoint version {self.options.checkpoint_version} holds {stored}, not {expected}; "
                    "choose a new checkpoint version or force a fresh start"
                )
