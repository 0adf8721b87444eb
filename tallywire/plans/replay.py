"""Shared helpers for jobs that replay a recorded feed."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywire.sources.deliveries import Deliveries
from tallywire.sources.log import ParquetLog
from tallywire.sources.tables import read_table, table_path
from tallywire.storage.folders import scratch_folder
from tallywire.streaming.job import JobOptions, RevenueJob
from tallywire.streaming.runner import QueryHandle, Target

# By default, replays are interrupted at the end of the first quarter.
CUTOVER = datetime(2024, 4, 1, tzinfo=UTC)
CATCH_UP_OPTIONS = JobOptions(start="earliest", bounded=True)
REPLAY_TRIGGER = timedelta(milliseconds=100)


def resolve_workspace(spark: SparkSession, root: str | None) -> str:
    """Return ``root``, falling back to a scratch directory."""
    return root or scratch_folder(spark, "job")


def target(spark: SparkSession, root: str | None, table: str) -> Target:
    """Return the target for a bounded run that writes to ``table`` in the workspace."""
    return Target.under(resolve_workspace(spark, root), table)


def build_backfill_job(
    spark: SparkSession, data_dir: str, root: str | None, **options
) -> RevenueJob:
    """Build a revenue job that backfills from the recorded log, reading it in place."""
    source = ParquetLog(table_path(data_dir, "txn_log"))
    return RevenueJob(
        spark,
        source,
        resolve_workspace(spark, root),
        replace(CATCH_UP_OPTIONS, **options),
    )


class LogReplay:
    """Replays the recorded log, split into deliveries at ``cutoffs``, to jobs that share a workspace."""

    def __init__(
        self, spark: SparkSession, data_dir: str, root: str | None, *cutoffs: datetime
    ):
        self._spark = spark
        self._last = len(cutoffs) + 1
        self.root = resolve_workspace(spark, root)
        records = read_table(spark, data_dir, "txn_log")
        self.deliveries = Deliveries.cut_at(
            records, "log_time", cutoffs, f"{self.root}/replayed_log"
        )

    def job(self, **options) -> RevenueJob:
        """Create a new revenue job instance on the workspace, simulating a process start."""
        return RevenueJob(
            self._spark,
            ParquetLog(self.deliveries.inbox),
            self.root,
            replace(CATCH_UP_OPTIONS, **options),
        )

    def deliver(
        self, delivery_number: int, tables: Sequence[str] | None = None, **options
    ) -> RevenueJob:
        """Release a delivery and run the job until it has processed all available data."""
        self.deliveries.release(delivery_number)
        job = self.job(**options)
        job.run(tables)
        return job

    def deliver_all(self, tables: Sequence[str]) -> RevenueJob:
        """Process every delivery, restarting from the same checkpoint between deliveries."""
        for delivery_number in range(1, self._last):
            self.deliver(delivery_number, tables)
        return self.deliver(self._last, tables)


def replay_postings_with_restart(
    spark: SparkSession,
    data_dir: str,
    root: str,
    cutover: datetime,
    start_query: Callable[[DataFrame], QueryHandle],
) -> DataFrame:
    """Run a query on the postings that arrived before ``cutover``, restart it for the rest, and return its output."""
    postings = read_table(spark, data_dir, "posted_txns")
    deliveries = Deliveries.cut_at(
        postings, "arrived_at", [cutover], f"{root}/replayed_postings"
    )
    deliveries.release(1)
    start_query(deliveries.stream()).wait()
    deliveries.release(2)
    return start_query(deliveries.stream()).result()
