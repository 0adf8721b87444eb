"""Test helpers for building input tables and comparing results."""

import json
import math
import os
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallywire.sources.tables import TABLE_SCHEMAS

MIDNIGHT = datetime(2024, 4, 1)

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
SCHEMAS = {
    "posted_txns": {
        "transaction_id": _TEXT,
        "account_id": _TEXT,
        "source_system": _TEXT,
        "amount": _DOUBLE,
        "currency": _TEXT,
        "event_time": _TIME,
        "arrived_at": _TIME,
    },
    "txn_log": {
        "log_offset": _LONG,
        "log_partition": _LONG,
        "log_time": _TIME,
        "topic": _TEXT,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "export_lines": {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT},
    "saved_offsets": {
        "log_partition": _LONG,
        "sink_name": _TEXT,
        "batch_id": _LONG,
        "next_offset": _LONG,
        "committed_at": _TIME,
    },
    "saved_baselines": {
        "account_id": _TEXT,
        "checkpoint_version": _TEXT,
        "saved_at": _TIME,
        "state_tuple": _TEXT,
    },
    "txn_reviews": {
        "review_id": _LONG,
        "transaction_id": _TEXT,
        "is_spurious": pa.bool_(),
        "reviewed_at": _TIME,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": _DOUBLE,
    },
}


class InputTables:
    """A directory of Parquet input tables, each registered as a DuckDB view."""

    def __init__(self, path):
        self.path = str(path)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(f"{self.path}/{name}.parquet").create_view(name)

    def sql(self, statement: str) -> list[dict]:
        """Run a DuckDB statement and return its rows as dictionaries."""
        return collect_dicts(self._database.sql(statement).to_arrow_table())

    def postings(self) -> list[dict]:
        """Return the postings that have a finite amount."""
        return self.sql("SELECT * FROM posted_txns WHERE isfinite(amount)")


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write ``rows`` as one Parquet file with the schema of ``table_name``. Naive timestamps are treated as UTC."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def write_tables(directory: Path, **tables: Sequence[dict]) -> InputTables:
    """Write all input tables, leaving any that are not supplied empty."""
    for name in SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, tables.get(name, []))
    return InputTables(directory)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of ``table_name``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))
    )


class FileStreamFeed:
    """A file stream source directory to which tests append rows of ``table_name``, one file at a time."""

    def __init__(self, directory: Path, table_name: str):
        directory.mkdir(parents=True)
        self.path = str(directory)
        self.rows: list[dict] = []
        self._table = table_name
        self._files = 0

    def add(self, *rows: dict) -> None:
        """Write ``rows`` to a new file with a later modification time than all previous files."""
        self._files += 1
        self.rows += rows
        temp_path = Path(self.path, f".{self._files}.parquet")
        write_rows(temp_path, self._table, rows)
        os.utime(temp_path, (self._files, self._files))
        temp_path.rename(temp_path.with_name(f"{self._files}.parquet"))

    def send(self, *postings: dict) -> None:
        """Append ``postings`` as log records at the next offsets."""
        self.add(
            *(
                record(offset, make_payload(row))
                for offset, row in enumerate(postings, start=len(self.rows))
            )
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that reads one file per micro-batch."""
        return (
            spark.readStream.schema(TABLE_SCHEMAS[self._table])
            .option("maxFilesPerTrigger", 1)
            .parquet(self.path)
        )


def snapshot_files(directory) -> dict[str, bytes]:
    """Return the contents of every file under ``directory``, keyed by path."""
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``, the replay cutoff."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_posting(
    transaction_id: str | None, amount: float | None, seconds: float, **overrides
) -> dict:
    """Build a posting that defaults to a fixed account and an arrival time equal to its event time."""
    return {
        "transaction_id": transaction_id,
        "account_id": "ACC-0001",
        "source_system": "pos_sys",
        "amount": amount,
        "currency": "USD",
        "event_time": time_at(seconds),
        "arrived_at": time_at(seconds),
        **overrides,
    }


def make_payload(row: dict, **overrides) -> bytes:
    """Serialize a posting as the JSON payload a producer would send."""
    event = {
        name: value
        for name, value in {**row, **overrides}.items()
        if name != "arrived_at"
    }
    return json.dumps(event, default=datetime.isoformat).encode()


def record(offset: int, value: bytes | None, **overrides) -> dict:
    """Build a log record, in partition 0 by default."""
    return {
        "log_offset": offset,
        "log_partition": 0,
        "log_time": time_at(offset % 86_400),
        "topic": "revenue_transactions",
        "msg_key": None,
        "msg_value": value,
        **overrides,
    }


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect ``result`` as dictionaries with naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns))),
        key=lambda row: nulls_first_key(*row),
    )


def pick_columns(row: dict, *columns: str) -> dict:
    """Return only the given columns of ``row``."""
    return {column: row[column] for column in columns}


def nulls_first_key(*values) -> tuple:
    """Return a sort key that matches Spark's ordering: nulls first and strings by their UTF-8 bytes."""
    return tuple(
        (value is not None, value.encode() if isinstance(value, str) else value)
        for value in values
    )


def group_rows(
    rows: Iterable[dict], keys: Sequence[str], order_by: Sequence[str] = ()
) -> dict[tuple, list[dict]]:
    """Group ``rows`` by ``keys`` and sort each group by ``order_by``."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: nulls_first_key(*(row[column] for column in order_by))
    ):
        groups[tuple(row[column] for column in keys)].append(row)
    return groups


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that both results have the same columns and rows, ignoring row order and floating-point rounding."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual_groups = _group_doubles_by_other_columns(actual)
    expected_groups = _group_doubles_by_other_columns(expected)
    for key in expected_groups.keys() | actual_groups.keys():
        assert len(actual_groups[key]) == len(
            expected_groups[key]
        ), f"{key}: {actual_groups[key]} instead of {expected_groups[key]}"
        for left, right in zip(
            sorted(actual_groups[key], key=_format_rounded),
            sorted(expected_groups[key], key=_format_rounded),
        ):
            assert all(map(_is_close, left, right)), f"{key}: {left} instead of {right}"


def _group_doubles_by_other_columns(rows: list[dict]) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        key = tuple(
            float if isinstance(value, float) else value for value in row.values()
        )
        groups[key].append(
            tuple(value for value in row.values() if isinstance(value, float))
        )
    return groups


def _format_rounded(values: tuple) -> list[str]:
    return [f"{round(value, 6) + 0.0:.8e}" for value in values]


def _is_close(left: float, right: float) -> bool:
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8) or (
        math.isnan(left) and math.isnan(right)
    )
