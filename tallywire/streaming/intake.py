"""Streaming log ingestion: validation, dead-letter handling, deduplication and rollups."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tallywire.operators.messages import repair_dead_letters, validate_records
from tallywire.operators.rollups import DEFAULT_ROLLUP_SPEC, RollupSpec, rollup
from tallywire.schemas import (
    EVENT_FIELDS,
    LOG_ORDER,
    LOG_RECORD_SCHEMA,
    LOG_POSITION_COLUMNS,
    TRANSACTION_SCHEMA,
)
from tallywire.storage.tables import AppendTable
from tallywire.streaming.dedup import deduplicate_batch, with_occurrence_count
from tallywire.streaming.runner import QueryHandle, Target
from tallywire.streaming.sinks import computed_once, for_each_batch, to_parquet

DEAD_LETTER_SCHEMA = f"{LOG_RECORD_SCHEMA}, reason string"

_ACCEPTED_SCHEMA = f"log_partition bigint, log_offset bigint, log_time timestamp, {TRANSACTION_SCHEMA}, repairs string"


def _validate_records(records: DataFrame) -> DataFrame:
    """Validate ``records``, keeping the raw payload only for rejected ones."""
    return validate_records(records).withColumn(
        "msg_value", when(col("reason").isNotNull(), col("msg_value"))
    )


class IngestionPipeline:
    """Ingests log records into tables of validated transactions under ``root``.

    Each ``start_*`` method starts one query with its own checkpoint. Start either validation, which keeps all
    accepted records, or deduplication and its downstream rollups. With a trigger interval (``every``)
    those two run concurrently; without one, run them sequentially.
    """

    def __init__(self, spark: SparkSession, root: str, every: timedelta | None = None):
        self._root = root
        self._every = every
        self.accepted = AppendTable(
            spark, self._target("accepted").output, _ACCEPTED_SCHEMA
        )
        self.dead_letters = AppendTable(
            spark, self._target("dead_letters").output, DEAD_LETTER_SCHEMA
        )
        self._deduplicated = AppendTable(
            spark, self._target("deduplicated").output, TRANSACTION_SCHEMA
        )

    def start_validation(self, records: DataFrame) -> QueryHandle:
        """Route each record to either the accepted or the dead-letter table. The returned handle reads the latter."""

        @computed_once
        def route_batch(batch: DataFrame, batch_id: int) -> None:
            is_valid = col("reason").isNull()
            no_repairs = lit(None).cast("string")
            self.accepted.append_batch(
                batch.where(is_valid).withColumn("repairs", no_repairs), batch_id
            )
            self.dead_letters.append_batch(batch.where(~is_valid), batch_id)

        return QueryHandle(
            for_each_batch(
                _validate_records(records), self._target("accepted"), route_batch
            ),
            self.dead_letters.read,
        )

    def start_deduplication(self, records: DataFrame) -> QueryHandle:
        """Route invalid records to the dead-letter table and emit the first valid record per transaction id.

        Duplicates are emitted with a null id and amount, so they advance the watermark without affecting totals.
        """
        is_first = col("is_first")
        is_counted = col("counts")
        is_valid = col("reason").isNull()
        counted_flags = (
            when(~is_first, array(lit(False)))
            .when(
                col("newest_event_time") > col("event_time"),
                array(lit(True), lit(False)),
            )
            .otherwise(array(lit(True)))
        )
        output_columns = {
            "transaction_id": when(is_counted, col("transaction_id")),
            "amount": when(is_counted, col("amount")),
            "event_time": when(is_counted, col("event_time")).otherwise(
                col("newest_event_time")
            ),
        }

        @computed_once
        def route_batch(batch: DataFrame, batch_id: int) -> None:
            deduplicated = deduplicate_batch(batch, [*LOG_ORDER, *EVENT_FIELDS[1:]])
            self._deduplicated.append_batch(
                deduplicated.withColumn("counts", explode(counted_flags)).withColumns(
                    output_columns
                ),
                batch_id,
            )
            self.dead_letters.append_batch(batch.where(~is_valid), batch_id)

        validated = _validate_records(records).withColumn(
            "transaction_id", when(is_valid, col("transaction_id"))
        )
        query = for_each_batch(
            with_occurrence_count(validated),
            self._target("deduplicated"),
            route_batch,
            "update",
        )
        return QueryHandle(query, self._deduplicated.read)

    def start_rollups(self, spec: RollupSpec = DEFAULT_ROLLUP_SPEC) -> QueryHandle:
        """Start a query that appends the finalised totals of the deduplicated transactions."""
        totals = rollup(self._deduplicated.stream(), spec).where(col("txn_count") > 0)
        return to_parquet(totals, self._target("validated_rollups"))

    def redrive(self) -> None:
        """Append repairable dead letters to the accepted table, skipping those already redriven."""
        repaired_records = repair_dead_letters(self.unresolved())
        run_number = (
            sum(commit.startswith("redrive") for commit in self.accepted.commits()) + 1
        )
        self.accepted.append(repaired_records, f"redrive-{run_number:06d}")

    def repaired(self) -> DataFrame:
        """Return the accepted records that were redriven from the dead-letter table."""
        return self.accepted.read().where(col("repairs").isNotNull())

    def unresolved(self) -> DataFrame:
        """Return the dead letters that have not been repaired."""
        return self.dead_letters.read().join(
            self.repaired(), list(LOG_POSITION_COLUMNS), "left_anti"
        )

    def _target(self, name: str) -> Target:
        return Target.under(self._root, name, self._every)
