"""Logging of streaming query progress for monitoring, one line per completed micro-batch."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallywire.functions.clock import WATERMARK_OFFSET_YEARS

log = logging.getLogger(__name__)


def get_watermark(batch: StreamingQueryProgress) -> str | None:
    """Return the batch's watermark as an ISO-8601 string with the year offset removed, or None if not yet set."""
    year, _, rest = batch.eventTime.get("watermark", "0").partition("-")
    return (
        f"{int(year) - WATERMARK_OFFSET_YEARS:04d}-{rest}"
        if int(year) >= WATERMARK_OFFSET_YEARS
        else None
    )


def late_rows(batch: StreamingQueryProgress) -> int:
    """Return the number of rows that the batch's stateful operators dropped for being behind the watermark."""
    return sum(operator.numRowsDroppedByWatermark for operator in batch.stateOperators)


class ProgressLogger(StreamingQueryListener):
    """Logs each batch's row count, duration and watermark, and warns when late rows were dropped."""

    def onQueryStarted(self, event) -> None:
        log.info("%s: started", event.name)

    def onQueryProgress(self, event) -> None:
        batch = event.progress
        dropped_count = late_rows(batch)
        log.log(
            logging.WARNING if dropped_count else logging.INFO,
            "%s: batch %d read %d rows in %d ms, watermark %s, late groups dropped %d",
            batch.name,
            batch.batchId,
            batch.numInputRows,
            batch.batchDuration,
            get_watermark(batch) or "none",
            dropped_count,
        )

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            log.error("query %s failed: %s", event.id, event.exception.splitlines()[0])


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming queries while the context is active."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
