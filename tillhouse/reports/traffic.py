"""Sessionization, burst detection and anomaly detection on the deduplicated event fact table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    percentile,
    struct,
    to_date,
    when,
)

from tillhouse.functions.funnel import PURCHASE, FUNNEL_STAGES, is_event
from tillhouse.models.events import SESSION_GAP, filter_customer_events
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.sequence import with_session_start, with_trailing_sum

BASELINE_WEEKS = 4
HIGH_FACTOR = 1.5
LOW_FACTOR = 0.5


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per customer session. Inactivity of at least `gap` ends a session."""
    sessionized = with_session_start(
        filter_customer_events(events), "customer_id", "ts", gap
    )
    per_sku = sessionized.groupBy("customer_id", "session_start", "sku").agg(
        F.max("ts").alias("last_ts"),
        count("*").alias("events"),
        F.min(struct("ts", "event_id", "device")).alias("entry"),
        count_if(is_event(PURCHASE)).alias("purchases"),
    )
    return per_sku.groupBy("customer_id", "session_start").agg(
        F.max("last_ts").alias("session_end"),
        F.sum("events").alias("events"),
        count("sku").alias("skus"),
        F.min("entry")["device"].alias("entry_device"),
        (F.sum("purchases") > 0).alias("purchased"),
    )


def detect_bursts(
    events: DataFrame, window_size: timedelta, min_events: int
) -> DataFrame:
    """Return customers with at least `min_events` events in `window_size`, and their first peak."""
    counts_by_ts = (
        filter_customer_events(events)
        .groupBy("customer_id", "ts")
        .agg(
            count("*").alias("events"), count_if(is_event(PURCHASE)).alias("purchases")
        )
    )
    rolling_counts = with_trailing_sum(
        counts_by_ts, "customer_id", "ts", "events", window_size, "pace"
    )
    customer_peaks = rolling_counts.groupBy("customer_id").agg(
        F.max("pace").alias("peak_events"),
        F.min(struct(-col("pace"), "ts"))["ts"].alias("peak_ts"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    return customer_peaks.filter(col("peak_events") >= min_events)


def detect_anomalies(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compare each funnel stage's daily volume with the same-weekday median of prior weeks."""
    baseline_start = start_date - timedelta(weeks=BASELINE_WEEKS)
    daily_counts = (
        events.withColumn("date", to_date("ts"))
        .filter(col("date").between(baseline_start, end_date))
        .groupBy("date")
        .agg(*(count_if(is_event(stage)).alias(stage) for stage in FUNNEL_STAGES))
    )
    series = fill_missing_days(daily_counts, [], baseline_start, end_date).unpivot(
        "date", list(FUNNEL_STAGES), "event", "events"
    )

    weekday_window = Window.partitionBy("event", dayofweek("date")).orderBy("date")
    baseline = percentile("events", 0.5).over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    flag = (
        when(col("events") > col("baseline") * HIGH_FACTOR, "high")
        .when(col("events") < col("baseline") * LOW_FACTOR, "low")
        .otherwise("normal")
    )
    series_with_baseline = series.withColumn("baseline", baseline).filter(
        col("date") >= start_date
    )
    return series_with_baseline.withColumn("flag", flag)
