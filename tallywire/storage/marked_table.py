"""A Parquet table with a stable path across resets, for storage without atomic directory renames.

    <path>/_generations/000002=<generation>                  the highest number marks the active generation
    <path>/_data/<generation>/commits/<batch>=<attempt>      committed batches, visible to readers
    <path>/_data/<generation>/<attempt>/*.parquet

Markers are empty files with all metadata encoded in their names, so creating one is atomic on any store.
Nothing is moved or deleted. Read the table with :func:`read_committed`.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywire.storage import folders
from tallywire.storage.tables import batch_commit_name, read_folders


class CommitMarkerTable:
    """A writer for one ``generation`` of the table at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        generation: str,
        before_commit: Callable[[DataFrame], None] | None = None,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._path = path
        self._generation = generation
        self._data = f"{path}/_data/{generation}"
        self._before_commit = before_commit

    def activate(self) -> None:
        """Make this the active generation, so readers see only its rows."""
        marker_dir = f"{self._path}/_generations"
        generations = _read_markers(self._spark, marker_dir)
        if not generations or generations[max(generations)] != self._generation:
            folders.read_or_create_text(
                self._spark, f"{self._data}/schema.json", self._schema.json()
            )
            folders.touch(
                self._spark,
                f"{marker_dir}/{len(generations) + 1:06d}={self._generation}",
            )

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once: write it to a new directory, then create its commit marker."""
        attempt_id = uuid.uuid4().hex
        batch_df.select(*self._schema.names).write.parquet(f"{self._data}/{attempt_id}")
        if self._before_commit:
            self._before_commit(_read_attempts(self._spark, self._data, [attempt_id]))
        if batch_commit_name(batch_id) not in self._commits():
            folders.touch(
                self._spark,
                f"{self._data}/commits/{batch_commit_name(batch_id)}={attempt_id}",
            )

    def read(self) -> DataFrame:
        """Read this generation's committed rows."""
        return _read_attempts(self._spark, self._data, self._commits().values())

    def read_commit(self, commit_name: str) -> DataFrame:
        """Read a single commit, or return an empty DataFrame if it does not exist."""
        return _read_attempts(
            self._spark, self._data, filter(None, [self._commits().get(commit_name)])
        )

    def _commits(self) -> dict[str, str]:
        return _read_markers(self._spark, f"{self._data}/commits")


def read_committed(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of the committed rows at ``path``. Later commits and resets do not affect the result."""
    generations = _read_markers(spark, f"{path}/_generations")
    if not generations:
        raise FileNotFoundError(f"there is no table at {path}")
    data_dir = f"{path}/_data/{generations[max(generations)]}"
    return _read_attempts(
        spark, data_dir, _read_markers(spark, f"{data_dir}/commits").values()
    )


def _read_markers(spark: SparkSession, marker_dir: str) -> dict[str, str]:
    return dict(name.split("=", 1) for name in folders.list_children(spark, marker_dir))


def _read_attempts(spark: SparkSession, data_dir: str, attempt_ids) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(folders.read_text(spark, f"{data_dir}/schema.json"))
    )
    return read_folders(
        spark, schema, [f"{data_dir}/{attempt_id}" for attempt_id in attempt_ids]
    )
