"""Reports computed directly from the bronze feeds in `data_dir`, or from warehouse tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import AS_OF, FIRST_DAY, LAST_DAY, SETTLED_BEFORE, TODAY
from tillhouse.functions.time import lookback_start
from tillhouse.models.dimensions import (
    customer_versions,
    product_versions,
    product_versions_since,
)
from tillhouse.models.events import (
    LATE_AFTER_HOURS,
    filter_dedup_candidates,
    event_fact,
    event_fact_with_delay,
    build_fact_with_selective_dedup,
)
from tillhouse.models.orders import (
    latest_headers,
    valid_customer_orders,
    is_valid_sale,
    order_headers,
    order_items,
    with_usd_total,
)
from tillhouse.models.sales import daily_sales, daily_sales_since
from tillhouse.reports import (
    customers,
    funnels,
    lateness,
    revenue,
    sketches,
    summary,
    traffic,
)
from tillhouse.sources.feeds import FeedReader, select_records
from tillhouse.sources.warehouse import Warehouse


def report_warehouse(
    spark: SparkSession,
    target: str,
    as_of: datetime | None = None,
    revenue_days: int = 7,
    funnel_days: int = 14,
    k: int = 5,
) -> DataFrame:
    """Report top categories, funnel and lateness from warehouse tables, by default as of now."""
    warehouse = Warehouse.open(spark, target)
    return summary.build_business_summary(
        warehouse, as_of, revenue_days, funnel_days, k
    )


def top_categories_by_gmv(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = AS_OF,
    days: int = 7,
    k: int = 5,
) -> DataFrame:
    """Return the top `k` categories by USD revenue over the last `days` days."""
    feeds = FeedReader(spark, data_dir)
    start = lookback_start(as_of, days)
    products = product_versions_since(feeds.catalog, start.date())
    return revenue.top_categories(
        daily_sales_since(feeds.opdb, feeds.rates, start), products, k
    )


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue net of cancellations, using the latest header for each order."""
    feeds = FeedReader(spark, data_dir)
    return revenue.net_revenue(with_usd_total(latest_headers(feeds.opdb), feeds.rates))


def category_revenue_trend(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Report each category's daily, rolling 7-day and month-to-date revenue."""
    feeds = FeedReader(spark, data_dir)
    return revenue.category_trend(
        _load_daily_sales(feeds), product_versions(feeds.catalog), first, last
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, customer country and category, with all subtotals."""
    feeds = FeedReader(spark, data_dir)
    return revenue.build_revenue_cube(
        order_headers(feeds.opdb),
        order_items(feeds.opdb),
        feeds.rates,
        customer_versions(feeds.opdb),
        product_versions(feeds.catalog),
    )


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly gross margin per category, using unit costs as of the order date."""
    feeds = FeedReader(spark, data_dir)
    valid_headers = order_headers(feeds.opdb).filter(is_valid_sale())
    sales = daily_sales(valid_headers, order_items(feeds.opdb), feeds.rates)
    return revenue.weekly_margin(sales, product_versions(feeds.catalog))


def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top `k` products by revenue for each category and month."""
    feeds = FeedReader(spark, data_dir)
    return revenue.top_selling_skus(
        _load_daily_sales(feeds), product_versions(feeds.catalog), k
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return revenue.abc_classes(_load_daily_sales(FeedReader(spark, data_dir)))


def customer_base_daily(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count customers by country and status as of the end of each day."""
    return customers.daily_customer_counts(
        select_records(FeedReader(spark, data_dir).opdb, "customers"), first, last
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per customer: current state, lifetime spend and web activity."""
    feeds = FeedReader(spark, data_dir)
    customer_changes = select_records(feeds.opdb, "customers")
    return customers.summary(
        customer_changes, _load_priced_orders(feeds), event_fact(feeds.web_events)
    )


def rfm_scores(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    profiles = customers.buyer_profiles(
        _load_priced_orders(FeedReader(spark, data_dir)), today
    )
    return customers.with_rfm_scores(profiles)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for weekly cohorts of first-time buyers."""
    return customers.weekly_cohort_retention(
        _load_priced_orders(FeedReader(spark, data_dir))
    )


def active_customers(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active customer counts."""
    return customers.rolling_active_customers(
        _load_events(spark, data_dir), first, last
    )


def conversion_funnel(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF, days: int = 14
) -> DataFrame:
    """Report the four funnel stage counts and two conversion rates over the last `days` days."""
    start = lookback_start(as_of, days)
    dedup_candidates = filter_dedup_candidates(
        FeedReader(spark, data_dir).web_events, start
    )
    return funnels.funnel_since(event_fact(dedup_candidates), start)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per day who reach each of the four stages in order within 24 hours."""
    return funnels.sequential_funnel(_load_events(spark, data_dir))


def funnel_by_category_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the funnel by week, product category and device."""
    feeds = FeedReader(spark, data_dir)
    return funnels.funnel_by_segment(
        event_fact(feeds.web_events), product_versions(feeds.catalog)
    )


def last_touch_revenue(
    spark: SparkSession, data_dir: str, hours: int = 168
) -> DataFrame:
    """Attribute each order's revenue to the device of the buyer's last page view."""
    feeds = FeedReader(spark, data_dir)
    return funnels.revenue_by_last_touch(
        _load_priced_orders(feeds), event_fact(feeds.web_events), timedelta(hours=hours)
    )


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events and return one summary row per session."""
    return traffic.sessions(_load_events(spark, data_dir))


def burst_traffic(
    spark: SparkSession, data_dir: str, seconds: int = 60, min_events: int = 30
) -> DataFrame:
    """Detect accounts with event bursts that suggest crawler traffic."""
    return traffic.detect_bursts(
        _load_events(spark, data_dir), timedelta(seconds=seconds), min_events
    )


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY + timedelta(weeks=traffic.BASELINE_WEEKS),
    last: date = LAST_DAY,
) -> DataFrame:
    """Flag days when a funnel stage's volume deviates sharply from its same-weekday baseline."""
    return traffic.detect_anomalies(_load_events(spark, data_dir), first, last)


def late_events_impact(
    spark: SparkSession, data_dir: str, threshold_h: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Report the share of late events and the average daily share of late purchases."""
    return late_threshold_sweep(spark, data_dir, [threshold_h]).drop(
        "threshold_h", "late_events"
    )


def late_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds_h: Sequence[int] = (0, 6, 12, 24, 36, 48, 72),
) -> DataFrame:
    """Report the late-event and late-purchase shares for each lateness threshold."""
    return lateness.impact_by_threshold(
        _load_events_with_delay(spark, data_dir), thresholds_h
    )


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's initially published event count with its final value."""
    return lateness.restatements(FeedReader(spark, data_dir).web_events)


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of events received, by device and arrival lag in days."""
    return lateness.completeness(_load_events_with_delay(spark, data_dir))


def nowcast_daily_events(
    spark: SparkSession,
    data_dir: str,
    last: date = LAST_DAY,
    days: int = 7,
    settled_before: date = SETTLED_BEFORE,
) -> DataFrame:
    """Estimate final event counts for recent days, accounting for late-arriving data."""
    return lateness.estimate_final_event_counts(
        _load_events_with_delay(spark, data_dir), last, days, settled_before
    )


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct customers and events per day, week and month."""
    table = Warehouse(spark, target).table(
        "gold/daily_visitor_sketches", sketches.DAILY_VISITOR_SKETCHES_SCHEMA
    )
    table.replace(
        sketches.daily_visitor_sketches(FeedReader(spark, data_dir).web_events)
    )
    return sketches.estimate_unique_visitors(table.read())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per week and device."""
    return sketches.delay_percentiles(_load_events_with_delay(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order value per month and currency."""
    feeds = FeedReader(spark, data_dir)
    return sketches.order_value_percentiles(
        with_usd_total(order_headers(feeds.opdb), feeds.rates)
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent customer IDs and SKUs in the raw web events."""
    return sketches.find_heavy_hitters(
        FeedReader(spark, data_dir).web_events, ["customer_id", "sku"], share
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of product categories."""
    feeds = FeedReader(spark, data_dir)
    return sketches.estimate_audience_overlap(
        feeds.web_events, product_versions(feeds.catalog)
    )


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_fact(FeedReader(spark, data_dir).web_events)


def _load_events_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact_with_selective_dedup(
        event_fact_with_delay, FeedReader(spark, data_dir).web_events
    )


def _load_priced_orders(feeds: FeedReader) -> DataFrame:
    return with_usd_total(valid_customer_orders(feeds.opdb), feeds.rates)


def _load_daily_sales(feeds: FeedReader) -> DataFrame:
    return daily_sales(order_headers(feeds.opdb), order_items(feeds.opdb), feeds.rates)
