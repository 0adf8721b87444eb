"""Small-file compaction for rollup tables written by streaming jobs."""

from pyspark.sql import DataFrame

from tallywire.functions.clock import utc_date
from tallywire.storage.tables import publish


def compact_rollups(rollups_df: DataFrame, path: str) -> DataFrame:
    """Publish ``rollups_df`` to ``path``, partitioned by ``window_date``. The source files are not modified.

    Range partitioning by window and account keeps file sizes roughly equal despite skew between days, and
    lets readers skip files when filtering by time.
    """
    sort_columns = ["window_date", "window.start", "account_id"]
    dated_df = rollups_df.withColumn("window_date", utc_date("window.start"))
    return publish(
        dated_df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        path,
        ["window_date"],
    )
