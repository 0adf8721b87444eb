"""Shared helpers for reproducible training and model persistence."""

import json
import math
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallywire.session import cached
from tallywire.storage import folders

SEED = 17

_ROWS_PER_TASK = 100_000
_DIGITS = 9


def sample_training_set(
    df: DataFrame, key: str, row_count: int
) -> AbstractContextManager[DataFrame]:
    """Cache ``df``, partitioned and sorted by its unique ``key``. ``row_count`` sets the partition count.

    This makes seeded sampling and floating-point sums independent of the file layout and the cluster.
    """
    return cached(
        df.repartition(math.ceil(row_count / _ROWS_PER_TASK), key).sortWithinPartitions(
            key
        )
    )


def reproducible(values: Iterable[float]) -> list[float]:
    """Round ``values`` to remove floating-point noise that depends on task completion order."""
    return [round(float(value), _DIGITS) for value in values]


def save_parameters(spark: SparkSession, path: str, parameters: dict) -> None:
    """Save model parameters as a new versioned JSON file in the directory ``path``."""
    version = len(folders.list_children(spark, path)) + 1
    folders.write_text(
        spark, f"{path}/{version:06d}.json", json.dumps(parameters, indent=2)
    )


def load_parameters(spark: SparkSession, path: str) -> dict:
    """Load the latest model parameters from the directory ``path``."""
    file_names = folders.list_children(spark, path)
    if not file_names:
        raise FileNotFoundError(f"no model has been saved at {path}")
    return json.loads(folders.read_text(spark, f"{path}/{file_names[-1]}"))
