"""Date helpers for selecting the daily partitions a job reads or rewrites."""

import json
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    struct,
    to_date,
    to_json,
    when,
    year,
)

# None is the null partition: rows whose timestamp is null or outside the years 1 to 9999.
Day = date | None


def to_partition_day(time_col: str | Column) -> Column:
    """Convert a date or timestamp column to its partition `Day`."""
    day = to_date(time_col)
    return when(year(day).between(date.min.year, date.max.year), day)


def date_range(start_date: date, end_date: date) -> list[date]:
    if end_date < start_date:
        raise ValueError(
            f"The window ends on {end_date}, before it starts on {start_date}."
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def get_distinct_days(df: DataFrame, time_col: str) -> set[Day]:
    """Collect the distinct days of `time_col`. The result size is bounded by the date range."""
    return parse_days_json(df.agg(collect_days_json(time_col)).first()["days"])


def collect_days(time_col: Column, where: Column | None = None) -> Column:
    """Aggregate the distinct days of `time_col` into an array, including null."""
    # Wrap in a struct because `collect_set` drops nulls.
    day_struct = struct(to_partition_day(time_col).alias("day"))
    return collect_set(day_struct if where is None else when(where, day_struct))["day"]


def is_on_days(time_col: str, days: Collection[Day]) -> Column:
    """Return a predicate for whether `time_col` falls on one of `days`. Never evaluates to null."""
    literals = ", ".join(["NULL", *(f"DATE '{day}'" for day in days if day)])
    in_days = expr(f"(to_date(`{time_col}`) IN ({literals})) IS TRUE")
    return in_days | to_partition_day(time_col).isNull() if None in days else in_days


def collect_days_json(time_col: str) -> Column:
    """Aggregate the distinct days into a JSON column named `days`, for `parse_days_json`."""
    return to_json(collect_days(col(time_col))).alias("days")


def parse_days_json(days_json: str) -> set[Day]:
    return {day and date.fromisoformat(day) for day in json.loads(days_json)}
