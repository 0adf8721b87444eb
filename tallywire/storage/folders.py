"""Utilities for Hadoop-compatible file systems and per-run scratch directories."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallywire.session import is_local

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_MOVE_LOCK = threading.Lock()
_SCOPED_SCRATCH_PATHS: ContextVar[list[str] | None] = ContextVar(
    "short_lived_scratch", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so non-Spark readers resolve the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create(spark: SparkSession, path: str) -> str:
    """Create a directory and any missing parents, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Move ``source`` to ``target`` with a single rename. Do nothing and return False if ``target`` exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    with _MOVE_LOCK:
        if fs.exists(target_path):
            return False
        if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
            raise OSError(f"could not rename {source} to {target}")
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is not overwritten."""
    parent_dir, name = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/_{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not move(spark, temp_path, path):
        fs.delete(hadoop_path, False)


def read_or_create_text(spark: SparkSession, path: str, text: str) -> str:
    """Read the small text file at ``path``, first creating it with ``text`` if it does not exist."""
    if not exists(spark, path):
        write_text(spark, path, text)
    return read_text(spark, path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class StagedFolder:
    """A staging directory containing ``rows``, hidden from readers of ``parent_dir`` until it is published."""

    def __init__(
        self,
        rows: DataFrame,
        parent_dir: str,
        partition_by: tuple[str, ...] = (),
        file_format: str = "parquet",
    ):
        self._spark = rows.sparkSession
        self._parent = parent_dir
        self.path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).save(self.path, file_format)

    def part_files(self) -> list[str]:
        """Return the paths of the written part files."""
        return [f"{self.path}/{name}" for name in list_children(self._spark, self.path)]

    def publish(self, name: str) -> bool:
        """Rename the staging directory to ``name``. If that exists, discard the staged data and return False."""
        target = f"{self._parent}/{name}"
        if not move(self._spark, self.path, target):
            self.discard()
            return False
        self.path = target
        return True

    def discard(self) -> None:
        """Delete the directory, whether staged or already published."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors. By default, it is deleted on application exit."""
    shared_dir = _shared_folder(spark)
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    path = create(
        spark, f"{shared_dir.rstrip('/')}/tallywire-{label}-{uuid.uuid4().hex}"
    )
    if (scoped_paths := _SCOPED_SCRATCH_PATHS.get()) is not None:
        scoped_paths.append(path)
    else:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return path


def _shared_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so long-running jobs do not accumulate them."""
    scoped_paths: list[str] = []
    token = _SCOPED_SCRATCH_PATHS.set(scoped_paths)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_PATHS.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a shared scratch directory and read them back, so they are computed only once.

    The copy survives executor loss, truncates the lineage, and provides size statistics that Spark uses to
    decide whether to broadcast it in a join.
    """
    path = f"{scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
