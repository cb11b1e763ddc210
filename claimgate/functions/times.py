"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_timestamp_column(ts: datetime | Column) -> Column:
    """Return a timestamp as a column. A `datetime` must be timezone-aware."""
    return (
        ts
        if isinstance(ts, Column)
        else F.timestamp_micros(F.lit(to_micros(ts - _EPOCH)))
    )


def from_unix_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC `datetime`."""
    return _EPOCH + timedelta(microseconds=micros)


def utc_today(now: datetime) -> date:
    """Return the UTC date of `now`."""
    return now.astimezone(UTC).date()


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full bigint range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference in microseconds, negative if `end` precedes `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Compute the exact difference, then floor it to seconds."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in fractional hours."""
    return micros_between(start, end) / (SECONDS_PER_HOUR * MICROS_PER_SECOND)


def latency_seconds(start: Column | str, end: Column | str) -> Column:
    """Compute latency as all reports define it: floor both timestamps to seconds, then subtract."""
    return F.unix_seconds(end) - F.unix_seconds(start)
