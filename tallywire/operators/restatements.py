"""Publish a rollup table and restate it with late-arriving transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from tallywire.functions.joins import null_safe_join
from tallywire.operators.rollups import DEFAULT_ROLLUP_SPEC, RollupSpec, flatten, rollup
from tallywire.schemas import EVENT_FIELDS
from tallywire.storage.folders import materialize
from tallywire.storage.tables import VersionedTable


def _compute_totals(transactions: DataFrame, spec: RollupSpec) -> DataFrame:
    return flatten(rollup(transactions, spec)).drop("aggregation_id")


def publish_rollups(
    transactions: DataFrame, path: str, spec: RollupSpec = DEFAULT_ROLLUP_SPEC
) -> VersionedTable:
    """Write the rollup totals of ``transactions`` to a versioned table, with every group marked unchanged."""
    totals = _compute_totals(transactions, spec).withColumns(
        {
            "total_before": col("total_amount"),
            "count_before": col("txn_count"),
            "change_kind": lit("unchanged"),
        }
    )
    table = VersionedTable(totals.sparkSession, path, totals.schema, spec.group)
    table.replace(totals)
    return table


def compute_correction_id(late_rows: DataFrame) -> str:
    """Return a deterministic ID derived only from the contents of ``late_rows``."""
    row_hash = xxhash64(
        to_json(struct(*EVENT_FIELDS[:-1], unix_micros("event_time")))
    ).cast("decimal(20)")
    count, checksum = late_rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count}x{int(checksum or 0) % 2**64:016x}"


def merge_late_rows(
    table: VersionedTable,
    late_rows: DataFrame,
    correction_id: str | None = None,
    spec: RollupSpec = DEFAULT_ROLLUP_SPEC,
) -> None:
    """Add ``late_rows`` to their groups' totals and record the previous values. Only those groups are upserted.

    The merge is idempotent: the table stores each ``correction_id``, by default the result of
    :func:`compute_correction_id`, and a correction that has already been applied is skipped.
    """
    late_rows = materialize(late_rows.select(*EVENT_FIELDS))
    correction_id = correction_id or compute_correction_id(late_rows)
    if correction_id in table.labels():
        return
    corrections = materialize(_compute_totals(late_rows, spec))
    published = table.read(matching=corrections).select(
        *spec.group,
        col("total_amount").alias("total_before"),
        col("txn_count").alias("count_before"),
    )
    late_total = col("total_amount")
    previous_total = col("total_before")
    restated = null_safe_join(corrections, published, spec.group, "left").withColumns(
        {
            "total_amount": coalesce(
                previous_total + late_total, previous_total, late_total
            ),
            "txn_count": col("txn_count") + coalesce("count_before", lit(0)),
            "change_kind": when(col("count_before").isNull(), "inserted").otherwise(
                "updated"
            ),
        }
    )
    table.upsert(restated, table.versions()[-1] + 1, correction_id)
