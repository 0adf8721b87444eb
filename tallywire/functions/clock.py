"""Timestamp arithmetic in UTC.

Spark's built-in date functions and casts depend on the session time zone. These helpers use epoch time instead,
so a job gives the same result on any cluster.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark watermarks cannot precede 1970, so streams shift theirs forward by this many Gregorian years.
WATERMARK_OFFSET_YEARS = 2000
WATERMARK_OFFSET = WATERMARK_OFFSET_YEARS // 400 * 146_097 * DAY

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned window of length ``duration`` containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def period_end(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned window of length ``duration`` containing ``timestamp``."""
    return shift_time(floor_time(timestamp, duration), duration)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(
        (unix_micros(floor_time(timestamp, DAY)) / to_micros(DAY)).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_micros(timestamp), lit(to_micros(DAY))) / to_micros(HOUR)).cast(
        "int"
    )


def format_utc_compact(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyyMMddHHmmss`` in UTC."""
    date = utc_date(timestamp)
    second_of_day = pmod(unix_seconds(timestamp), lit(86_400))
    yyyymmdd = year(date).cast("long") * 10_000 + month(date) * 100 + dayofmonth(date)
    hhmmss = (
        floor(second_of_day / 3_600) * 10_000
        + floor(second_of_day / 60) % 60 * 100
        + second_of_day % 60
    )
    return lpad((yyyymmdd * 1_000_000 + hhmmss).cast("string"), 14, "0")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for any other input."""
    with_offset = when(
        text.rlike(rf"{_DATETIME_PATTERN}\z"), concat(text, lit("Z"))
    ).when(text.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text)
    return with_offset.try_cast("timestamp")
