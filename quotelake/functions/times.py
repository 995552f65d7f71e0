"""UTC timestamp arithmetic and time bucketing."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

Instant = datetime | str

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
FIRST_MONDAY = datetime(1970, 1, 5, tzinfo=timezone.utc)

# Options that make Spark's JSON and CSV writers preserve microseconds and the time zone.
LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def instant(value: Instant | None = None) -> datetime:
    """Convert a datetime or ISO-8601 string to an aware datetime. Naive is UTC; None is now."""
    if value is None:
        return datetime.now(timezone.utc)
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for triggers, watermarks and windows."""
    return f"{micros(duration)} microseconds"


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return whole milliseconds from `start` to `end`, rounded half away from zero."""
    return F.round(micros_between(start, end).cast("decimal(20,0)") / 1000).cast(
        "bigint"
    )


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round `number` down to a multiple of `step`. Exact for any bigint."""
    return number - pmod(number, lit(step))


def bucket_start(
    timestamp: Column | str, width: timedelta, origin: datetime = EPOCH
) -> Column:
    """Floor `timestamp` to its bucket's start. Buckets extend from `origin` in both directions."""
    offset = micros(origin - EPOCH)
    return timestamp_micros(
        floor_to_multiple(unix_micros(timestamp) - offset, micros(width)) + offset
    )


def chunk_start(timestamp: Column | str, days: int) -> Column:
    """Return the start date of the `days`-day chunk containing `timestamp`, aligned to the epoch."""
    start_micros = floor_to_multiple(unix_micros(timestamp), micros(days * DAY))
    return date_from_unix_date(
        call_function("div", start_micros, lit(micros(DAY))).cast("int")
    )


def utc_date(timestamp: Column | str) -> Column:
    return chunk_start(timestamp, 1)


def in_range(
    time_col: str, start: Instant | None = None, end: Instant | None = None
) -> Column:
    """Check whether `time_col` is in the half-open range [start, end). None means unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= col(time_col) >= instant(start)
    if end is not None:
        condition &= col(time_col) < instant(end)
    return condition
