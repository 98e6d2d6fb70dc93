"""Helpers for days, weeks, time buckets and lookback windows. The session time zone is UTC."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

# Ordered per-key processing is split into buckets of this size to spread hot keys across tasks.
TIME_BUCKET_SIZE = timedelta(minutes=15)

# Approximate limit of a Spark timestamp, in seconds from the epoch (about 285,000 years).
MAX_EPOCH_SECONDS = 9 * 10**12


def timestamp_lit(dt: datetime | date) -> Column:
    """Return a timestamp literal. Naive values are UTC regardless of the system time zone."""
    return lit(dt.isoformat()).cast("timestamp")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_epoch(seconds_col: str) -> Column:
    """Convert epoch seconds to a timestamp, clamped to Spark's range. Null only for null input."""
    value = col(seconds_col)
    clamped = when(value > MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    clamped = clamped.when(value < -MAX_EPOCH_SECONDS, -MAX_EPOCH_SECONDS)
    return timestamp_seconds(clamped.otherwise(value))


def end_of_day(date_col: str) -> Column:
    """Return the timestamp at 23:59:59 on the given date."""
    return col(date_col).cast("timestamp") + timedelta(days=1, seconds=-1)


def truncate_to_week(time_col: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(time_col, "week")


def truncate_to_month(time_col: str) -> Column:
    return trunc(time_col, "month")


def time_bucket(
    time_col: str | Column, bucket_size: timedelta = TIME_BUCKET_SIZE
) -> Column:
    """Return the index of the time bucket containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(time_col) / bucket_size.total_seconds())


def day_range(start_date: date, end_date: date) -> Column:
    """Return an array of the dates from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The period ends on {end_date}, before it starts on {start_date}."
        )
    return sequence(lit(start_date), lit(end_date))


def to_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC, defaulting to now. Naive datetimes are treated as UTC."""
    dt = dt or datetime.now(UTC)
    return dt.replace(tzinfo=dt.tzinfo or UTC).astimezone(UTC)


def lookback_start(as_of: datetime | None, days: int) -> datetime:
    """Return the UTC datetime `days` days before `as_of`, or before now if `as_of` is None."""
    return to_utc(as_of) - timedelta(days=days)
