"""Daily gold marts for business metrics and late-arrival impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, to_date

from tillhouse.functions.funnel import PURCHASE, funnel_rates, is_event, stage_counts
from tillhouse.functions.money import ratio
from tillhouse.models.events import LATE_AFTER_HOURS, is_late
from tillhouse.models.orders import is_valid_sale
from tillhouse.schemas import GOLD_DAILY_METRICS, USD_TOTAL_TYPE, conform_to_schema

DAILY_ORDER_TOTALS_SCHEMA = {
    "date": "date",
    "orders": "bigint",
    "gmv_usd": USD_TOTAL_TYPE,
}


def daily_order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate by order date: `orders` counts valid sales, `gmv_usd` includes cancelled orders."""
    return orders.groupBy(to_date("order_ts").alias("date")).agg(
        count_if(is_valid_sale()).alias("orders"),
        F.sum("total_amount_usd").alias("gmv_usd"),
    )


def daily_metrics(events: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Compute orders, revenue, average order value and funnel rates for each day with events.

    Days with orders but no events are omitted, and days without orders have nulls, not zeros.
    Revenue is gross while the order count is net of cancellations, which inflates `aov_usd`. The
    net revenue report avoids both effects.
    """
    funnel_counts = events.groupBy(to_date("ts").alias("date")).agg(*stage_counts())
    ratios = {"aov_usd": ratio("gmv_usd", "orders")} | funnel_rates()
    daily_totals = funnel_counts.join(order_totals, "date", "left")
    return conform_to_schema(daily_totals.withColumns(ratios), GOLD_DAILY_METRICS)


def daily_late_impact(
    events: DataFrame, threshold_h: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Compute the daily count and share of late-arriving events and purchases."""
    late = is_late(threshold_h)
    purchase = is_event(PURCHASE)
    counts = events.groupBy(to_date("ts").alias("date")).agg(
        count("*").alias("events"),
        count_if(late).alias("late_events"),
        count_if(purchase).alias("purchases"),
        count_if(purchase & late).alias("late_purchases"),
    )
    return counts.withColumns(
        {
            "share_late_events": ratio("late_events", "events"),
            "share_late_purchases": ratio("late_purchases", "purchases"),
        }
    )
