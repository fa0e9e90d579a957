"""Timestamp arithmetic, formatting and parsing. Everything uses UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    to_timestamp,
    try_to_timestamp,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Accepted ISO-8601 formats. A plain Spark cast would also parse "86400" as a year and
# "10:00:05" as a time on the current date.
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d\d(\.\d+)?"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding `datetime` time zone conversion and range limits."""
    return timestamp_micros(lit(epoch_micros).cast("long"))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    return f"{to_micros(duration)} microseconds"


def window_bounds() -> tuple[Column, Column]:
    """Split the `window` column into `window_start` (inclusive) and `window_end` (exclusive)."""
    return col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down. Plain `div` would round negative values, such as pre-1970 times, up."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp for an index produced by `bucket`."""
    return timestamp_micros(bucket_index.cast("long") * to_micros(width))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned bucket of size `width`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    """Add a fixed duration to `timestamp`. Adding an interval would adjust whole days for daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return `end - start` in whole units, computed at full precision and then truncated toward zero."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(to_micros(unit))
    )


def watermark(max_event_time: Column | str, allowed_lateness: timedelta) -> Column:
    """Compute a stream's watermark from its maximum event time. Spark tracks watermarks in milliseconds."""
    return shift(floor_time(max_event_time, MILLISECOND), -allowed_lateness)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(bucket(timestamp, HOUR), lit(24)).cast("int")


def date_key(timestamp: Column | str) -> Column:
    """Return the data lake partition value: the UTC date as `yyyy-MM-dd`."""
    return utc_date(timestamp).cast("string")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a `timestamp_ntz` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def from_utc_ntz(ntz_col: str) -> Column:
    """Invert `to_utc_ntz`. A cast would use the session time zone, where some wall-clock times do not exist."""
    return to_timestamp(concat(col(ntz_col).cast("string"), lit("Z")))


def format_time(timestamp: Column | str) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss` in UTC, plus any fractional seconds without trailing zeros."""
    return to_utc_ntz(timestamp).cast("string")


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, or return null if invalid. The zone defaults to UTC and the time to midnight."""
    normalized = (
        when(text.rlike(_SECOND_PATTERN + " ?[Z+-]"), text)
        .when(text.rlike(_SECOND_PATTERN + "$"), concat(text, lit("Z")))
        .when(
            text.rlike(_MINUTE_PATTERN + " ?[Z+-]"),
            regexp_replace(text, _MINUTE_PATTERN, "$0:00"),
        )
        .when(text.rlike(_MINUTE_PATTERN + "$"), concat(text, lit(":00Z")))
        .when(text.rlike(_DATE_PATTERN + "$"), concat(text, lit("T00:00:00Z")))
    )
    return try_to_timestamp(normalized)
