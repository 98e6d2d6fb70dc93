"""Next-row lookups, sessionization and trailing sums that avoid sorting a whole key in one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tillhouse.functions.time import to_micros, time_bucket
from tillhouse.operators.joins import lookup_join, union_all


def with_next_row(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Add the struct `next` with the `order` and `columns` values of the key's next row.

    `order` must start with a non-null timestamp and be unique within a key. `lead` runs within
    time buckets, each padded with a copy of the first row of the key's next bucket. Only those
    first rows are sorted per key, so that sort scales with the time range, not the row count.
    """
    values = struct(*order, *columns)
    bucketed = df.withColumn("_slot", time_bucket(order[0]))
    first_rows = bucketed.groupBy(key, "_slot").agg(F.min(values).alias("_head"))
    boundary_rows = (
        first_rows.withColumn(
            "_head", lead("_head").over(Window.partitionBy(key).orderBy("_slot"))
        )
        .filter(col("_head").isNotNull())
        .select(key, "_slot", "_head.*", lit(True).alias("_is_lent"))
    )
    bucket_window = Window.partitionBy(key, "_slot").orderBy(*order)
    with_next = union_all(bucketed, boundary_rows).withColumn(
        "next", lead(values).over(bucket_window)
    )
    return with_next.filter(col("_is_lent").isNull()).select(*df.columns, "next")


def sessionize_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add `session_start` to spans (`first_ts`, `last_ts`), grouping those less than `gap` apart.

    Spans may overlap. All spans of a key are processed in one task, so pass one span per time
    bucket rather than individual events.
    """
    key_window = Window.partitionBy(key).orderBy("first_ts", "last_ts")
    max_prior_end = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (col("first_ts") >= max_prior_end + gap)
    return (
        spans.withColumn("_opening", when(is_new_session, col("first_ts")))
        .withColumn("session_start", F.max("_opening").over(key_window))
        .drop("_opening")
    )


def with_session_start(
    df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add each row's `session_start`; inactivity of `gap` or more starts a new session.

    A key's rows in one time bucket of length `gap` always share a session, so sessions are computed
    on one span per bucket and joined back. Even an unbounded session is spread across many tasks.
    """
    bucketed = df.withColumn("_slot", time_bucket(time_col, gap))
    spans = bucketed.groupBy(key, "_slot").agg(
        F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")
    )
    session_starts = sessionize_spans(spans, key, gap).select(
        key, "_slot", "session_start"
    )
    return lookup_join(bucketed, session_starts, [key, "_slot"]).drop("_slot")


def with_trailing_sum(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    duration: timedelta,
    name: str,
) -> DataFrame:
    """Add the per-key sum of `value_col` over the window `(time_col - duration, time_col]`.

    Rows near the end of a time bucket are replicated into the next, so each bucket can be computed
    independently. The sum is the difference of two running totals, because Spark recomputes a
    sliding frame for every row.
    """
    buckets = sequence(time_bucket(time_col), time_bucket(col(time_col) + duration))
    bucket_window = Window.partitionBy(key, "_slot").orderBy("_micros")
    running_total, expired_total = (
        F.sum(value_col).over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        for offset in (0, -to_micros(duration))
    )
    return (
        df.select(
            "*", explode(buckets).alias("_slot"), unix_micros(time_col).alias("_micros")
        )
        .withColumn(name, running_total - coalesce(expired_total, lit(0)))
        .filter(col("_slot") == time_bucket(time_col))
        .drop("_slot", "_micros")
    )
