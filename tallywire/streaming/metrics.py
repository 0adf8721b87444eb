"""Metrics for every completed micro-batch, used to detect stalls and state growth."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallywire.functions.clock import utc_date
from tallywire.storage import folders
from tallywire.streaming.progress import late_rows, get_watermark

# State store row counting is opt-in because it costs a lookup for each write.
STATE_ROW_COUNT_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}

_INPUT_OBSERVATION_NAME = "log_records"
_METRICS_SCHEMA = (
    "sink_name string, batch_id bigint, batch_date date, input_rows bigint, watermark timestamp, "
    "late_rows bigint, output_rows bigint, state_rows bigint, duration_ms bigint"
)


def observe_input_metrics(records: DataFrame) -> DataFrame:
    """Attach observed metrics so every query on ``records`` reports the row count and latest UTC log date."""
    latest_date = utc_date(F.max("log_time")).cast("string")
    return records.observe(
        _INPUT_OBSERVATION_NAME,
        count("*").alias("input_rows"),
        latest_date.alias("batch_date"),
    )


class BatchMetrics:
    """Stores one small JSON file per sink and batch under ``path``. A batch reported again keeps its original row."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._seen_until: dict[str, str] = {}

    def record(
        self,
        sink_name: str,
        query: StreamingQuery,
        output_rows: Callable[[int], int | None],
    ) -> None:
        """Write metrics for the batches that ``query`` has completed since the last call."""
        last_progress = query.lastProgress
        last_seen_timestamp = self._seen_until.get(sink_name, "")
        if last_progress is None or last_progress.timestamp == last_seen_timestamp:
            return
        self._seen_until[sink_name] = last_progress.timestamp
        for progress in query.recentProgress:
            if (
                progress.timestamp > last_seen_timestamp
                and "addBatch" in progress.durationMs
            ):
                input_metrics = progress.observedMetrics.get(_INPUT_OBSERVATION_NAME)
                metrics = (
                    input_metrics.asDict() if input_metrics else {"input_rows": 0}
                ) | {
                    "sink_name": sink_name,
                    "batch_id": progress.batchId,
                    "watermark": get_watermark(progress),
                    "late_rows": late_rows(progress),
                    "output_rows": output_rows(progress.batchId),
                    "state_rows": (
                        progress.stateOperators[0].numRowsTotal
                        if progress.stateOperators
                        else 0
                    ),
                    "duration_ms": progress.batchDuration,
                }
                path = f"{self._path}/{sink_name}-{progress.batchId:012d}.json"
                folders.write_text(self._spark, path, json.dumps(metrics))

    def read(self) -> DataFrame:
        """Return the stored metrics."""
        return self._spark.read.schema(_METRICS_SCHEMA).json(
            folders.create(self._spark, self._path)
        )
