"""Purchase funnel reports built from the deduplicated event fact table."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    lit,
    nullif,
    size,
    to_date,
    when,
)

from tillhouse.functions.funnel import (
    PAGE_VIEW,
    FUNNEL_STAGES,
    funnel_rates,
    is_event,
    stage_counts,
)
from tillhouse.functions.money import sum_usd
from tillhouse.functions.time import timestamp_lit, time_bucket, truncate_to_week
from tillhouse.models.dimensions import with_daily_category
from tillhouse.models.events import filter_customer_events
from tillhouse.operators.asof import asof_join
from tillhouse.operators.dedup import deduplicate_by_min

# Maps each funnel stage to its column name in the sequential funnel.
STAGE_COLUMNS = dict(
    zip(FUNNEL_STAGES, ("viewed", "carted", "checked_out", "purchased"), strict=True)
)


def funnel_since(events: DataFrame, start: datetime) -> DataFrame:
    """Return one row of stage counts and rates since `start`; stages with no events are null."""
    counts = events.filter(col("ts") >= timestamp_lit(start)).agg(*stage_counts())
    nullable_counts = counts.select(
        *(nullif(name, lit(0)).alias(name) for name in FUNNEL_STAGES.values())
    )
    return nullable_counts.withColumns(funnel_rates())


def funnel_by_segment(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute stage counts and rates by week, device and product category as of the event date."""
    daily_counts = (
        events.filter(col("ts").isNotNull())
        .groupBy("sku", to_date("ts").alias("date"), "device")
        .agg(*stage_counts())
    )
    return (
        with_daily_category(daily_counts, products)
        .groupBy(truncate_to_week("date").alias("week"), "category", "device")
        .agg(*(F.sum(name).alias(name) for name in FUNNEL_STAGES.values()))
        .withColumns(funnel_rates())
    )


def sequential_funnel(events: DataFrame) -> DataFrame:
    """Count customers per day who reach each stage in order within 24 hours of their first view.

    Whichever stage a funnel attempt needs next at the start of a time bucket, it uses the bucket's
    first event of that stage, then the first subsequent event of the next stage, and so on. Each
    bucket is pruned to those timestamps (at most ten), so the data collected per attempt is
    bounded by the number of buckets, even for customers with very many events.
    """
    ts, stages = col("ts"), list(FUNNEL_STAGES)
    funnel_events = filter_customer_events(events).filter(is_event(*stages))
    funnel_events = funnel_events.select(
        "customer_id", "event", "ts", time_bucket("ts").alias("slot")
    )
    bucket_window = Window.partitionBy("customer_id", "slot")
    is_candidate = lit(False)
    for stage_index, stage in enumerate(stages):
        # A path to this stage either starts in this bucket or extends a path to the previous stage.
        lower_bounds = [
            ts,
            *(
                col(f"way_{stage_index - 1}_{path_index}")
                for path_index in range(stage_index)
            ),
        ]
        path_columns = {
            f"way_{stage_index}_{path_index}": F.min(
                when(is_event(stage) & (ts >= lower_bound), ts)
            ).over(bucket_window)
            for path_index, lower_bound in enumerate(lower_bounds)
        }
        funnel_events = funnel_events.withColumns(path_columns)
        is_candidate |= is_event(stage) & ts.isin(*map(col, path_columns))

    event_date = to_date(ts)
    attempt_dates = when(is_event(PAGE_VIEW), array(event_date)).otherwise(
        array(event_date, date_sub(event_date, 1))
    )
    funnel_events = funnel_events.filter(is_candidate).select(
        "customer_id", "event", ts, explode(attempt_dates).alias("date")
    )
    stage_timestamps = (
        collect_set(when(is_event(stage), ts)).alias(stage) for stage in stages
    )
    attempts = (
        funnel_events.groupBy("customer_id", "date")
        .agg(*stage_timestamps)
        .filter(size(PAGE_VIEW) > 0)
    )

    attempts = attempts.withColumn("viewed", array_min(PAGE_VIEW))
    for previous_stage, stage in pairwise(stages):
        reached_at = _first_before_deadline(stage, col(STAGE_COLUMNS[previous_stage]))
        attempts = attempts.withColumn(STAGE_COLUMNS[stage], reached_at)
    counts = (count(name).alias(name) for name in STAGE_COLUMNS.values())
    return attempts.groupBy("date").agg(*counts)


def _first_before_deadline(timestamps_column: str, lower_bound: Column) -> Column:
    deadline = col("viewed") + timedelta(hours=24)
    return array_min(
        F.filter(timestamps_column, lambda ts: (ts >= lower_bound) & (ts < deadline))
    )


def revenue_by_last_touch(
    orders: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Attribute daily orders and revenue to the device of the last page view within `lookback`."""
    order_totals = orders.groupBy("customer_id", "order_ts").agg(
        count("*").alias("orders"), F.sum("total_amount_usd").alias("usd")
    )
    page_views = filter_customer_events(events).filter(is_event(PAGE_VIEW))
    touchpoints = deduplicate_by_min(
        page_views, ["customer_id", "ts"], ["event_id", "device"]
    )
    orders_with_last_touch = asof_join(
        order_totals,
        touchpoints.withColumnRenamed("ts", "valid_from"),
        "customer_id",
        "order_ts",
        ["valid_from", "device"],
    )
    is_attributed = coalesce(
        col("valid_from") >= col("order_ts") - lookback, lit(False)
    )
    return orders_with_last_touch.groupBy(
        to_date("order_ts").alias("date"),
        is_attributed.alias("attributed"),
        when(is_attributed, col("device")).alias("device"),
    ).agg(F.sum("orders").alias("orders"), sum_usd("usd").alias("revenue_usd"))
