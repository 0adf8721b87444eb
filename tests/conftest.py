"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallywire.operators.skew import SLICE_ROWS_CONF, TASK_ROWS_CONF
from tallywire.session import build_session, overridden
from tests.awkward import write_edge_case_tables
from tests.support import FileStreamFeed, InputTables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A Spark session in a non-UTC time zone with a DST transition during the week of test data."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            # The tests run hundreds of short jobs, so skip the optimizing JIT compiler and checksum files.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def small_slices(spark) -> Iterator[None]:
    """Lower the slice size so that a key with a few dozen rows is treated as skewed."""
    with overridden(spark, {SLICE_ROWS_CONF: "25"}):
        yield


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    """Lower the task size to 100 rows."""
    with overridden(spark, {TASK_ROWS_CONF: "100"}):
        yield


@pytest.fixture
def root(tmp_path) -> str:
    """The root directory for a job's tables and checkpoints."""
    return str(tmp_path / "root")


@pytest.fixture
def log(tmp_path) -> FileStreamFeed:
    """An empty transaction log."""
    return FileStreamFeed(tmp_path / "log", "txn_log")


@pytest.fixture
def feed(tmp_path) -> FileStreamFeed:
    """An empty input directory for postings."""
    return FileStreamFeed(tmp_path / "postings", "posted_txns")


@pytest.fixture(scope="session")
def data_folder() -> str:
    """The directory containing the test tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def recorded(data_folder) -> InputTables:
    """A week of recorded feeds."""
    return InputTables(os.path.join(data_folder, "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> InputTables:
    """Small edge-case tables with ties, nulls and duplicates, skewed so that one account has nearly half of the rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> InputTables:
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["recorded", "awkward", "empty"])
def tables(request) -> InputTables:
    """Parametrize over all sets of input tables. The edge-case set runs with its skewed keys split into slices."""
    if request.param == "awkward":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(request.param)
