"""Epoch-based time arithmetic, so that results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal from a datetime, which must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return F.timestamp_micros(F.lit(to_micros(timestamp - EPOCH)))


def micros_to_millis(microseconds: Column) -> Column:
    """Convert microseconds to milliseconds, truncating toward zero."""
    return F.call_function("div", microseconds, F.lit(1000))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return micros_to_millis(micros_between(start, end))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a numeric sort key that puts the latest timestamp first when sorted ascending."""
    return F.bitwise_not(F.unix_micros(timestamp))
