"""Corpus table schemas and the document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    make_valid_utf8,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tallywire.session import overridden, get_shuffle_parallelism
from tallywire.sources.tables import table_path
from tallywire.storage.folders import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STAGING_CONF = {
    # Clean up shuffle files as soon as the rows are materialized, and send Python workers small Arrow batches.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return concat_ws(
        ":", col("doc_id").cast("string"), xxhash64("text").cast("string")
    ).alias("row_key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and the full row, nested in a ``doc`` struct to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("doc"))


def shingles(words: Column, length: int) -> Column:
    """Return all space-joined n-grams of ``length`` words, or an empty array if there are too few words."""
    num_shingles = greatest(size(words) - (length - 1), lit(0))
    return transform(
        F.slice(words, 1, num_shingles),
        lambda word, i: concat_ws(" ", word, *(words[i + k] for k in range(1, length))),
    )


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage, with settings that limit memory and disk usage."""
    with overridden(df.sparkSession, _STAGING_CONF):
        return materialize(df)


def with_prefix_sum(
    df: DataFrame, output_col: str, value: Column, *order_by: Column
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` in ``order_by`` order, without moving all rows to one partition."""
    partitioned = df.repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *order_by
    )
    staged_df = staged(partitioned.withColumn("range", spark_partition_id()))
    totals = staged_df.groupBy("range").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - col("total")).alias("carried"),
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("carried") + F.sum(value).over(window) - value
    # The broadcast side has only one row per partition.
    return (
        staged_df.join(broadcast(offsets), "range")
        .withColumn(output_col, prefix_sum)
        .drop("range", "carried")
    )
