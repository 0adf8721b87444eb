"""Incremental replay of a recorded feed into a directory, in its original arrival order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_date

from tallywire.functions.clock import utc_date
from tallywire.storage import folders


class Deliveries:
    """Recorded rows, partitioned by ``delivery`` number and released in order into the ``inbox`` directory.

    Rows are staged under ``root`` only once. Released deliveries stay released for later replays on the same root.
    """

    def __init__(self, rows: DataFrame, delivery: Column, root: str):
        self._spark = rows.sparkSession
        self._rows = rows
        self._waiting = f"{root}/waiting"
        self._expired = f"{root}/expired"
        self.inbox = folders.create(self._spark, f"{root}/inbox")
        if not folders.exists(self._spark, self._waiting):
            folders.StagedFolder(
                rows.withColumn("delivery", delivery), root, ("delivery",)
            ).publish("waiting")

    @classmethod
    def cut_at(
        cls, rows: DataFrame, time_column: str, cutoffs: Sequence[datetime], root: str
    ) -> "Deliveries":
        """Split ``rows`` at ``cutoffs``. Delivery 1 precedes the first cutoff; each cutoff starts the next delivery."""
        return cls(
            rows,
            sum(
                ((col(time_column) >= lit(cutoff)).cast("int") for cutoff in cutoffs),
                lit(1),
            ),
            root,
        )

    @classmethod
    def daily(cls, rows: DataFrame, time_column: str, root: str) -> "Deliveries":
        """Split ``rows`` into one delivery per UTC date of ``time_column``."""
        return cls(rows, unix_date(utc_date(time_column)), root)

    def pending(self) -> list[int]:
        """Return the sorted numbers of the non-empty deliveries that have not been released."""
        names = folders.list_children(self._spark, self._waiting)
        return sorted(int(name.removeprefix("delivery=")) for name in names)

    def release(self, delivery_number: int) -> None:
        """Atomically move a delivery into the inbox. An empty delivery still triggers a micro-batch."""
        source = f"{self._waiting}/delivery={delivery_number}"
        target = f"{self.inbox}/{delivery_number}"
        if folders.exists(self._spark, target):
            return
        if not folders.exists(self._spark, source):
            self._rows.limit(0).write.parquet(source)
        folders.move(self._spark, source, target)

    def released(self, delivery_number: int) -> DataFrame:
        """Release a delivery and return its rows."""
        self.release(delivery_number)
        return self._spark.read.schema(self._rows.schema).parquet(
            f"{self.inbox}/{delivery_number}"
        )

    def expire(self, delivery_number: int) -> None:
        """Simulate log retention by moving a released delivery from the inbox to the ``expired`` directory."""
        folders.move(
            self._spark,
            f"{self.inbox}/{delivery_number}",
            f"{folders.create(self._spark, self._expired)}/{delivery_number}",
        )

    def stream(self) -> DataFrame:
        """Read the inbox as a streaming DataFrame."""
        return self._spark.readStream.schema(self._rows.schema).parquet(
            self.inbox, recursiveFileLookup=True
        )
