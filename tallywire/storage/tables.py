"""Idempotent appends, overwrites and upserts on plain Parquet.

Every write is staged in a hidden directory and committed with a single rename. Commits are named after their
micro-batch or version, so repeating one after a crash is a no-op. Each table supports one writer at a time
and requires a file system with atomic directory renames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, regexp_extract, row_number
from pyspark.sql.types import StructType

from tallywire.functions.joins import null_safe_join
from tallywire.storage import folders

Schema = StructType | str


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def batch_commit_name(batch_id: int) -> str:
    """Return a micro-batch's commit name, zero-padded so that names sort in batch order."""
    return f"batch-{batch_id:012d}"


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet data from ``paths``, or return an empty DataFrame if no paths are given."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


class AppendTable:
    """An append-only table of named commits. Parquet readers see the name as the ``commit`` partition column.

    The ``before_commit`` hook receives the staged rows before they become visible and can raise to abort
    the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        before_commit: Callable[[DataFrame], None] | None = None,
    ):
        self.spark = spark
        self.path = folders.create(spark, path)
        self.schema = _to_struct_type(schema)
        self._before_commit = before_commit

    def commits(self) -> list[str]:
        """Return the names of all existing commits."""
        return [
            name.removeprefix("commit=")
            for name in folders.list_children(self.spark, self.path)
        ]

    def append(self, rows: DataFrame, commit_name: str) -> bool:
        """Append ``rows`` and return True, or return False if ``rows`` is empty or the commit already exists."""
        staged = folders.StagedFolder(rows.select(*self.schema.names), self.path)
        part_files = staged.part_files()
        if self._before_commit:
            self._before_commit(read_folders(self.spark, self.schema, part_files))
        # Only Spark's first task writes a file for an empty partition, so multiple files imply data.
        if (
            len(part_files) < 2
            and read_folders(self.spark, self.schema, part_files).isEmpty()
        ):
            staged.discard()
            return False
        return staged.publish(f"commit={commit_name}")

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once. Can be passed to ``foreachBatch``."""
        self.append(rows, batch_commit_name(batch_id))

    def read_commit(self, commit_name: str) -> DataFrame:
        """Read a single commit, or return an empty DataFrame if it does not exist."""
        path = f"{self.path}/commit={commit_name}"
        return read_folders(
            self.spark, self.schema, [path] if folders.exists(self.spark, path) else []
        )

    def read(self, with_commit: bool = False) -> DataFrame:
        """Read all committed rows, optionally including the ``commit`` column."""
        df = self.spark.read.schema(
            StructType(list(self.schema)).add("commit", "string")
        ).parquet(self.path)
        return df if with_commit else df.drop("commit")

    def stream(self, with_commit: bool = False) -> DataFrame:
        """Stream committed rows for a downstream stage, optionally including the ``commit`` column."""
        df = self.spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
        commit_name = regexp_extract("_metadata.file_path", "/commit=([^/]+)/[^/]+$", 1)
        return df.withColumn("commit", commit_name) if with_commit else df


class VersionedTable:
    """A merge-on-read table: the latest snapshot plus subsequent deltas, merged on ``keys``.

    If ``compact_every`` is set, that many consecutive upserts trigger compaction into a new snapshot, which
    bounds read cost. Snapshots and deltas written by this instance are deleted once two newer snapshots
    exist; data written by earlier runs is retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = (),
        compact_every: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = _to_struct_type(schema)
        self.keys = tuple(keys)
        self._compact_every = compact_every
        self._written: dict[str, folders.StagedFolder] = {}

    def versions(self) -> list[int]:
        """Return the stored version numbers, oldest first."""
        return sorted(
            {
                self._number(name)
                for name in folders.list_children(self.spark, self.path)
            }
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state ``before`` a version, optionally only for the keys in ``matching``."""
        layers = self._layers(before)
        if not layers:
            return read_folders(self.spark, self.schema, [])
        if matching is not None or len(layers) == 1:
            return self._newest(layers, matching)
        # Anti-join the changed keys out of the base layer, which avoids shuffling it while the deltas are small.
        base_df = self._newest(layers[:1])
        changes_df = self._newest(layers[1:])
        return null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(changes_df)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with a snapshot of ``rows`` at ``version``, which defaults to the next version."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        previous_layers = self._layers(version)
        self._write(rows.select(*self.schema.names), version, "snapshot", partition_by)
        min_retained_version = (
            self._number(previous_layers[0]) if previous_layers else version
        )
        for name in [
            name for name in self._written if self._number(name) < min_retained_version
        ]:
            self._written.pop(name).discard()

    def labels(self) -> list[str]:
        """Return the labels of the upserts since the latest snapshot."""
        return [
            label
            for name in self._layers(None)
            if (label := name.partition("-changes-")[2])
        ]

    def upsert(self, rows: DataFrame, version: int, label: str = "") -> None:
        """Upsert ``rows``, which must contain one row per key. Key matching is null-safe."""
        versioned_df = rows.select(
            *self.schema.names, lit(version).cast("long").alias("version")
        )
        self._write(versioned_df, version, f"changes-{label}" if label else "changes")
        if self._compact_every and len(self._layers(version + 1)) > self._compact_every:
            self.replace(self.read(before=version + 1), version)

    def _newest(
        self, layers: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        storage_schema = StructType(list(self.schema)).add("version", "long")
        df = self.spark.read.schema(storage_schema).parquet(
            *(f"{self.path}/{name}" for name in layers)
        )
        if matching is not None:
            df = null_safe_join(
                df, matching.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        if len(layers) > 1:
            latest_first_window = Window.partitionBy(*self.keys).orderBy(
                desc("version")
            )
            df = df.withColumn("_age", row_number().over(latest_first_window)).where(
                "_age = 1"
            )
        return df.select(*self.schema.names)

    def _write(
        self,
        rows: DataFrame,
        version: int,
        layer_type: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        staged = folders.StagedFolder(rows, self.path, tuple(partition_by))
        if staged.publish(name := f"{version:012d}-{layer_type}"):
            self._written[name] = staged

    def _layers(self, before: int | None) -> list[str]:
        names = folders.list_children(self.spark, self.path)
        names = [
            name for name in names if before is None or self._number(name) < before
        ]
        snapshot_index = max(
            (i for i, name in enumerate(names) if name.split("-")[1] == "snapshot"),
            default=0,
        )
        return names[snapshot_index:]

    @staticmethod
    def _number(name: str) -> int:
        return int(name.split("-")[0])


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``rows`` and return the stored data."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows, partition_by=partition_by)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written to ``path`` by :func:`publish`."""
    names = folders.list_children(spark, path)
    if not names:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(f"{path}/{names[-1]}")
