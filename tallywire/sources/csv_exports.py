"""CSV exports of transactions, one record per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    substring_index,
    try_url_decode,
    when,
)

from tallywire.functions.amounts import finite_or_null
from tallywire.functions.clock import parse_iso_timestamp
from tallywire.functions.payloads import expand_struct
from tallywire.schemas import EVENT_FIELDS
from tallywire.storage import folders

_FIELD_PATTERN = r"""("(?:[^"]++|"")*+"|[^,"][^,]*+|)"""
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(EVENT_FIELDS))}\z"
_HEADER_PATTERN = r"""\A("?)transaction_id\1(,|\z)"""
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def unpack_exports(lines: DataFrame, path: str) -> None:
    """Write archived lines to text files partitioned by export, unless ``path`` already exists.

    A large export may span several part files. File names can contain arbitrary characters, so the partition key
    is a hash of the name. A lookup table next to ``path`` maps hashes back to file names.
    """
    if folders.exists(lines.sparkSession, path):
        return
    parent, name = path.rsplit("/", 1)
    exports = lines.withColumn("export", sha1("file_name"))
    folders.StagedFolder(
        exports.select("export", "file_name").distinct(), parent
    ).publish(f"{name}_names")
    sorted_lines = exports.repartitionByRange("export", "line_no").sortWithinPartitions(
        "export", "line_no"
    )
    folders.StagedFolder(
        sorted_lines.select("export", "line_text"), parent, ("export",), "text"
    ).publish(name)


def stream_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the files under ``path`` as one row per line, with ``file_path`` and ``line_text`` columns."""
    lines = spark.readStream.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select("_metadata.file_path", col("value").alias("line_text"))


def with_file_name(lines: DataFrame, path: str) -> DataFrame:
    """Add ``file_name`` to lines read under ``path``: the archived export's name, or else the file's base name."""
    encoded_name = substring_index("file_path", "/", -1)
    base_name = coalesce(
        try_url_decode(replace(encoded_name, lit("+"), lit("%2B"))), encoded_name
    )
    if not folders.exists(lines.sparkSession, f"{path}_names"):
        return lines.withColumn("file_name", base_name)
    name_lookup = lines.sparkSession.read.schema(
        "export string, file_name string"
    ).parquet(f"{path}_names")
    exports = lines.withColumn(
        "export", regexp_extract("file_path", "/export=([^/]+)/[^/]+$", 1)
    )
    return exports.join(name_lookup, "export", "left").withColumn(
        "file_name", coalesce("file_name", base_name)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns, setting ``reason`` for invalid lines. Blank lines and headers are skipped.

    Lines are split with a regex because, with ``from_csv``, a U+FFFF in one line can corrupt the next.
    """
    text = regexp_replace("line_text", r"\r\z", "")
    raw_fields = (
        regexp_extract(text, _RECORD_PATTERN, group).alias(name)
        for group, name in enumerate(EVENT_FIELDS, start=1)
    )
    records = lines.where((text != "") & ~text.rlike(_HEADER_PATTERN))
    split_records = records.select(
        "*",
        expand_struct(
            struct(*raw_fields, text.rlike(_RECORD_PATTERN).alias("is_record"))
        ),
    )
    fields = {name: _unquote(col(name)) for name in EVENT_FIELDS}
    amount = when(
        fields["amount"].rlike(_DECIMAL_PATTERN),
        finite_or_null(fields["amount"].try_cast("double")),
    )
    event_time = parse_iso_timestamp(fields["event_time"])
    reason = (
        when(~col("is_record"), "wrong_field_count")
        .when(fields["amount"].isNotNull() & amount.isNull(), "bad_amount")
        .when(event_time.isNull(), "bad_event_time")
    )
    typed_columns = {
        **fields,
        "amount": amount,
        "event_time": event_time,
        "reason": reason,
    }
    return split_records.select(
        *lines.columns, *(column.alias(name) for name, column in typed_columns.items())
    )
