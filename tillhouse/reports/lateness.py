"""Reports on late-arriving events and their impact on daily metrics.

`events` is the deduplicated event fact table with arrival delays.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse.functions.funnel import PURCHASE, is_event
from tillhouse.functions.money import ratio
from tillhouse.models.events import is_late


def impact_by_threshold(events: DataFrame, thresholds_h: Sequence[int]) -> DataFrame:
    """Compute the late-event share and the mean daily late-purchase share for each threshold.

    Days with a purchase are weighted equally in the mean. All thresholds are computed in one pass.
    """
    is_purchase = is_event(PURCHASE)
    count_exprs = [count("*").alias("events"), count_if(is_purchase).alias("purchases")]
    threshold_metrics = []
    for index, hours in enumerate(thresholds_h):
        count_exprs.append(count_if(is_late(hours)).alias(f"late_{index}"))
        count_exprs.append(
            count_if(is_late(hours) & is_purchase).alias(f"late_purchases_{index}")
        )
        late_events = coalesce(F.sum(f"late_{index}"), lit(0))
        daily_share = ratio(f"late_purchases_{index}", "purchases")
        threshold_metrics.append(
            struct(
                lit(hours).alias("threshold_h"),
                late_events.alias("late_events"),
                ratio(late_events, F.sum("events")).alias("share_late_events"),
                avg(daily_share).alias("avg_daily_late_purchase_share"),
            )
        )
    daily_counts = events.groupBy(to_date("ts")).agg(*count_exprs)
    return daily_counts.agg(array(*threshold_metrics).alias("results")).select(
        inline("results")
    )


def restatements(web_events: DataFrame) -> DataFrame:
    """Compare each day's initial (end-of-day) and final event counts, using raw events.

    An event is included in the initial count of at most one day: the earliest day for which a
    record arrived on time, unless a duplicate with an earlier event date had arrived by then.
    """
    event_date = to_date("ts")
    load_day = col("load_day")
    per_event = (
        web_events.dropna(subset=["event_id", "ts", "load_day"])
        .groupBy("event_id")
        .agg(
            F.min(event_date).alias("final"),
            F.min(when(load_day <= event_date, event_date)).alias("on_time"),
            F.min(when(load_day > event_date, load_day)).alias("backdated"),
        )
    )
    not_superseded = col("backdated").isNull() | (col("on_time") < col("backdated"))
    transitions = per_event.groupBy(
        when(not_superseded, col("on_time")).alias("first"), "final"
    ).count()

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    in_first, in_final = (
        col(name).eqNullSafe(col("date")) for name in ("first", "final")
    )
    affected_dates = array_distinct(array_compact(array("first", "final")))
    return (
        transitions.withColumn("date", explode(affected_dates))
        .groupBy("date")
        .agg(
            count_events_if(in_first).alias("first_events"),
            count_events_if(in_final).alias("final_events"),
            count_events_if(in_final & ~in_first).alias("gained"),
            count_events_if(in_first & ~in_final).alias("lost"),
        )
    )


def completeness(events: DataFrame) -> DataFrame:
    """Compute the cumulative share of events received, by device and arrival lag in days."""
    lag_counts = (
        events.withColumn("lag_days", _lag_days())
        .filter(col("lag_days").isNotNull())
        .groupBy("device", "lag_days")
        .agg(count("*").alias("events"))
    )
    device_window = Window.partitionBy("device")
    cumulative_events = F.sum("events").over(device_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "arrived_share", ratio(cumulative_events, F.sum("events").over(device_window))
    )


def estimate_final_event_counts(
    events: DataFrame, end_date: date, days: int, settled_before: date
) -> DataFrame:
    """Estimate final daily event counts per device for the `days` days ending on `end_date`.

    The count observed by `end_date` is divided by the device's historical completeness at the
    same lag, measured on events dated before `settled_before`.
    """
    event_date = to_date("ts")
    is_settled = event_date < settled_before
    counts_by_age = [
        struct(
            lit(end_date - timedelta(days=age)).alias("date"),
            count_if(event_date == end_date - timedelta(days=age)).alias("seen"),
            count_if(is_settled & (_lag_days() <= age)).alias("arrived"),
        )
        for age in range(days)
    ]
    device_counts = (
        events.filter(event_date.isNotNull() & (to_date("load_ts") <= end_date))
        .groupBy("device")
        .agg(count_if(is_settled).alias("settled"), array(*counts_by_age).alias("ages"))
    )
    return (
        device_counts.select("device", "settled", inline("ages"))
        .filter(col("seen") > 0)
        .select(
            "date", "device", "seen", ratio("arrived", "settled").alias("completeness")
        )
        .withColumn("expected", ratio("seen", "completeness"))
    )


def _lag_days() -> Column:
    return datediff("load_ts", "ts")
