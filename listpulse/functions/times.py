"""Arithmetic on timezone-naive timestamps, which are always interpreted as UTC.

These helpers avoid Spark's timezone-aware ``TIMESTAMP`` type, so results are unaffected by the
session time zone and daylight saving time.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    if dt.tzinfo is None:
        return dt
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def add_days(day: date, days: int) -> date:
    """Add days to a date, clamping to ``date.min`` and ``date.max``, which are common sentinels in dirty data."""
    return date.fromordinal(
        min(max(day.toordinal() + days, date.min.toordinal()), date.max.toordinal())
    )


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit(dt)`` would apply the local time zone."""
    return F.lit(as_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch as a double, preserving microseconds."""
    return seconds_between(timestamp_ntz_literal(EPOCH), time).cast("double")


def floor_time(time: Column, step: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``step``, which must be a whole number of seconds."""
    # Integer division is much faster than decimal. The cast truncates towards the epoch, so pre-1970 times round up.
    seconds = (time - timestamp_ntz_literal(EPOCH)).cast("long")
    bucket_start = timestamp_ntz_literal(EPOCH) + (
        seconds - F.pmod(seconds, F.lit(int(step.total_seconds())))
    ).cast("interval second")
    return F.when(bucket_start > time, bucket_start - F.lit(step)).otherwise(
        bucket_start
    )


def ceil_time(time: Column, step: timedelta) -> Column:
    """Round ``time`` up to a multiple of ``step``, which must be a whole number of seconds."""
    return floor_time(time - F.lit(MICROSECOND), step) + F.lit(step)
