"""Point-in-time (as-of) joins.

A range join on `time BETWEEN valid_from AND valid_to` shuffles all rows of a key to one task and
compares each with every version. These operators avoid that. They never add or drop rows: a row
with a null key, a null time or no match gets nulls. Versions must be unique per key and time.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    last,
    least,
    pmod,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from tillhouse.functions.time import TIME_BUCKET_SIZE, time_bucket
from tillhouse.operators.history import ScdType2
from tillhouse.operators.joins import union_all

# Number of salt buckets per key in a daily as-of join.
DAY_SALT_BUCKETS = 16


def asof_join_daily(
    rows: DataFrame, versions: DataFrame, key: str, time: str, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the key's latest version with a `valid_from` on or before the row's date.

    Versions are first compacted to those that change `columns`. The join is then salted by day:
    each version is replicated to the salt buckets of the days it covers, and each row is compared
    only with the versions in its own bucket.
    """
    scd = ScdType2(key, tuple(columns))
    intervals = scd.intervals(scd.compact(versions.select(key, "valid_from", *columns)))
    first_day = unix_date("valid_from")
    last_day = unix_date("valid_to")
    salt_day = explode(
        sequence(first_day, least(last_day, first_day + (DAY_SALT_BUCKETS - 1)))
    )
    salted_versions = intervals.select(
        col(key).alias("_key"),
        salt_day.alias("_day"),
        first_day.alias("_first"),
        last_day.alias("_last"),
        *columns,
    )
    day = unix_date(to_date(time))
    join_condition = [
        col(key) == col("_key"),
        pmod(day, DAY_SALT_BUCKETS) == pmod("_day", DAY_SALT_BUCKETS),
        day.between(col("_first"), col("_last")),
    ]
    return rows.join(salted_versions, join_condition, "left").select(
        *rows.columns, *columns
    )


def asof_join_daily_totals(
    rows: DataFrame, versions: DataFrame, key: str, day: str, columns: Sequence[str]
) -> DataFrame:
    """Like `asof_join_daily`, for rows that are already aggregated per key and `day`.

    Rows per key are bounded by the number of days, so one unsalted window per key is enough.
    """
    version_rows = _prepare_version_rows(versions, key, columns)
    timeline = union_all(rows.withColumn("_at", col(day)), version_rows)
    return _resolve_versions(timeline, [key], rows.columns, columns)


def asof_join(
    rows: DataFrame, versions: DataFrame, key: str, time: str, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the key's latest version with a `valid_from` at or before `time`.

    Rows and versions are unioned into one timeline, and the latest version is forward-filled.
    The timeline is partitioned into time buckets. Each bucket that contains rows is seeded with
    the version in effect at its start, so the buckets of a hot key are processed independently.
    """
    version_rows = _prepare_version_rows(versions, key, columns).withColumn(
        "_slot", time_bucket("_at")
    )
    probe_rows = _prepare_probe_rows(rows, time, TIME_BUCKET_SIZE)

    probe_buckets = probe_rows.select(key, "_slot").dropna().distinct()
    closing_versions = version_rows.groupBy(key, "_slot").agg(
        F.max("_version").alias("_version")
    )
    key_window = Window.partitionBy(key).orderBy("_slot", col("_version").isNotNull())
    opening_versions = (
        union_all(probe_buckets, closing_versions)
        .withColumn("_opening", _forward_fill_version(key_window))
        .filter(col("_version").isNull() & col("_opening").isNotNull())
        .select(key, "_slot", "_opening._at", col("_opening").alias("_version"))
    )

    timeline = union_all(probe_rows, version_rows, opening_versions)
    return _resolve_versions(timeline, [key, "_slot", "_lane"], rows.columns, columns)


def with_nearest_neighbours(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    time: str,
    other_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add `before` and `after` structs: the key's nearest row in `other` on each side of `time`.

    `tolerance` is inclusive, and a row with an equal timestamp matches in both directions. Rows
    of `other` are replicated to every time bucket within their tolerance.
    """
    bucket_size = max(TIME_BUCKET_SIZE, tolerance)
    ts = col(other_time)
    candidates = other.dropna(subset=[key, other_time]).select(
        key,
        ts.alias("_at"),
        struct(*other.drop(key).columns).alias("_version"),
        explode(
            sequence(
                time_bucket(ts - tolerance, bucket_size),
                time_bucket(ts + tolerance, bucket_size),
            )
        ).alias("_slot"),
    )
    probe_rows = _prepare_probe_rows(rows, time, bucket_size)

    is_probe = col("_version").isNull()
    bucket_window = Window.partitionBy(key, "_slot", "_lane")
    nearest = {
        "before": _forward_fill_version(bucket_window.orderBy(asc("_at"), is_probe)),
        "after": _forward_fill_version(bucket_window.orderBy(desc("_at"), is_probe)),
    }
    earliest = col(time) - tolerance
    latest = col(time) + tolerance
    within_tolerance = (
        when(col(side)[other_time].between(earliest, latest), col(side)).alias(side)
        for side in nearest
    )
    timeline = union_all(probe_rows, candidates).withColumns(nearest)
    return timeline.filter(is_probe).select(*rows.columns, *within_tolerance)


def _prepare_probe_rows(
    rows: DataFrame, time: str, bucket_size: timedelta
) -> DataFrame:
    # Rows with a null time have no bucket and never match, so salt them by row hash to avoid skew.
    salt = when(col(time).isNull(), xxhash64(*rows.columns))
    return rows.withColumns(
        {"_at": col(time), "_slot": time_bucket(time, bucket_size), "_lane": salt}
    )


def _prepare_version_rows(
    versions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    ts = col("valid_from").alias("_at")
    valid_versions = versions.dropna(subset=[key, "valid_from"])
    return valid_versions.select(key, ts, struct(ts, *columns).alias("_version"))


def _forward_fill_version(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last("_version", ignorenulls=True).over(running_window)


def _resolve_versions(
    timeline: DataFrame,
    partition_keys: Sequence[str],
    probe_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    is_probe = col("_version").isNull()
    window = Window.partitionBy(*partition_keys).orderBy("_at", is_probe)
    return (
        timeline.withColumn("_match", _forward_fill_version(window))
        .filter(is_probe)
        .select(*probe_columns, *(f"_match.{name}" for name in columns))
    )
