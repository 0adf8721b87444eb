"""Tests for the timestamp, amount and join helpers, run with a non-UTC session time zone."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from tallywire.functions.amounts import amount_to_key, finite_or_null
from tallywire.functions.clock import (
    floor_time,
    parse_iso_timestamp,
    utc_date,
    format_utc_compact,
    utc_hour,
)
from tallywire.functions.joins import null_safe_join
from tests.support import (
    make_dataframe,
    make_posting,
    collect_dicts,
    collect_sorted_tuples,
)

TIMESTAMP_CASES = {
    "2024-03-31T02:30:00": datetime(2024, 3, 31, 2, 30),
    "2024-01-01 00:00:00.5": datetime(2024, 1, 1, 0, 0, 0, 500_000),
    "2024-01-01T00:00:00.123456789Z": datetime(2024, 1, 1, 0, 0, 0, 123_456),
    "2024-01-01T00:00:00+02:00": datetime(2023, 12, 31, 22),
    "2024-01-01T00:00:00-0530": datetime(2024, 1, 1, 5, 30),
    "2024-01-01T00:00:00+01": datetime(2023, 12, 31, 23),
    "2024-02-30T10:15:00": None,
    "2024-01-01T25:00:00": None,
    "2024-01-01T00:00:00 Europe/Paris": None,
    "1711929600123": None,
    "now": None,
    "": None,
}


def test_timestamps_parse_as_utc_unless_offset_is_given(spark):
    input_df = spark.createDataFrame(
        [(text,) for text in TIMESTAMP_CASES], "text string"
    )
    assert (
        dict(
            collect_sorted_tuples(
                input_df.withColumn("time", parse_iso_timestamp(col("text"))),
                "text",
                "time",
            )
        )
        == TIMESTAMP_CASES
    )


def test_date_parts_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 31, 23, 2),
        None,
    ]
    date_parts_df = make_dataframe(
        spark, "posted_txns", [{"event_time": timestamp} for timestamp in timestamps]
    ).select(
        floor_time("event_time", timedelta(minutes=2)).alias("window"),
        utc_date("event_time").alias("date"),
        utc_hour("event_time").alias("hour"),
        format_utc_compact("event_time").alias("digits"),
    )
    assert collect_sorted_tuples(date_parts_df, "*") == [
        (None, None, None, None),
        (datetime(1969, 12, 31, 23, 58), date(1969, 12, 31), 23, "19691231235959"),
        (datetime(2024, 3, 31, 23, 2), date(2024, 3, 31), 23, "20240331230200"),
    ]


def test_finite_or_null_replaces_only_nan_and_infinity(spark):
    amounts = [math.nan, math.inf, -math.inf, None, -1.7e308, 0.0]
    postings_df = make_dataframe(
        spark, "posted_txns", [make_posting("t", amount, 0) for amount in amounts]
    )
    assert [
        row["usable"]
        for row in collect_dicts(postings_df.select(finite_or_null().alias("usable")))
    ] == [None] * 4 + [-1.7e308, 0.0]


def test_amount_to_key_preserves_precision_and_normalizes_negative_zero(spark):
    amounts = [0.0, -0.0, 0.3, 0.1 + 0.2, 5e-324, 2e23, -1.7e308]
    keys_df = make_dataframe(
        spark, "posted_txns", [make_posting("t", amount, 0) for amount in amounts]
    ).select(amount_to_key().alias("key"))
    assert collect_sorted_tuples(keys_df.distinct(), col("key").cast("double")) == [
        (amount,) for amount in sorted(set(amounts))
    ]


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [(None, 1), ("a", 2), ("b", 3)], "key string, left int"
    )
    right_df = spark.createDataFrame([(None, 10), ("a", 20)], "key string, right int")
    assert collect_sorted_tuples(
        null_safe_join(left_df, right_df, ["key"], "left"), "*"
    ) == [(None, 1, 10), ("a", 2, 20), ("b", 3, None)]
