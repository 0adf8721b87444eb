"""Replay a directory of CSV exports as messages."""

import time
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from tallywire.operators.messages import decode, encode
from tallywire.sources.csv_exports import (
    parse_export_lines,
    stream_export_lines,
    with_file_name,
)
from tallywire.sources.deliveries import Deliveries
from tallywire.sources.log import Topic
from tallywire.storage import folders
from tallywire.storage.tables import AppendTable
from tallywire.streaming.publisher import publish_messages
from tallywire.streaming.runner import QueryHandle, Target
from tallywire.streaming.sinks import computed_once, for_each_batch


def replay_exports(
    spark: SparkSession,
    exports_dir: str,
    root: str,
    trigger_interval: timedelta | None = None,
) -> QueryHandle:
    """Append each new file's valid lines to ``root/messages`` and its invalid lines to ``root/quarantine``."""
    target = Target.under(root, "messages", trigger_interval)
    messages_table = AppendTable(
        spark, target.output, "msg_key binary, msg_value binary"
    )
    quarantine_table = AppendTable(
        spark, f"{root}/quarantine", "file_name string, line_text string, reason string"
    )

    @computed_once
    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        messages_table.append_batch(encode(batch_df.where(is_valid)), batch_id)
        quarantine_table.append_batch(
            with_file_name(batch_df.where(~is_valid), exports_dir), batch_id
        )

    parsed_df = parse_export_lines(stream_export_lines(spark, exports_dir))
    return QueryHandle(
        for_each_batch(parsed_df, target, route_batch), messages_table.read
    )


@dataclass(frozen=True)
class TimedReplay:
    """Publishes the CSV files under ``exports`` in event-time order, in ``instalments`` batches a ``pause`` apart.

    Files present on the first run are split into batches of roughly equal size, stored under ``root``.
    """

    exports: str
    root: str
    instalments: int = 4
    pause: timedelta = timedelta(seconds=30)

    def publish(self, spark: SparkSession, topic: Topic) -> None:
        """Publish the batches not completed by an earlier run."""
        valid_df = decode(replay_exports(spark, self.exports, self.root).result())
        event_micros = unix_micros("event_time")
        quantiles = [i / self.instalments for i in range(self.instalments)]
        lower_bounds = (
            valid_df.agg(percentile_approx(event_micros, quantiles)).first()[0] or []
        )
        batch_number_col = sum(
            ((event_micros >= bound).cast("int") for bound in lower_bounds[1:]), lit(1)
        )
        deliveries = Deliveries(valid_df, batch_number_col, f"{self.root}/instalments")
        published = set(map(int, folders.list_children(spark, f"{self.root}/sent")))
        for i, batch_number in enumerate(
            sorted({*range(1, self.instalments + 1), *deliveries.pending()} - published)
        ):
            time.sleep(self.pause.total_seconds() if i else 0)
            batch_df = deliveries.released(batch_number).withColumn(
                "arrived_at", lit(datetime.now(UTC))
            )
            publish_messages(batch_df, topic, f"instalment-{batch_number:06d}")
            folders.touch(spark, f"{self.root}/sent/{batch_number}")
