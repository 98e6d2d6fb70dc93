"""Jobs that each build one model from the bronze feeds in `data_dir`.

Jobs that take a `target` overwrite their table in that warehouse and return the written rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import dimensions, events, marts, orders, sales
from tillhouse.models.dimensions import customer_versions, product_versions
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.tables import DailyTable, write_concurrently
from tillhouse.sources.warehouse import Warehouse


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the slowly changing customer dimension from the change log."""
    dimension = dimensions.customer_dimension(FeedReader(spark, data_dir).opdb)
    stored = _rebuild_and_read(Warehouse(spark, target).dim_customer, dimension)
    return dimensions.with_valid_to_as_text(stored)


def dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the slowly changing product dimension from the daily snapshots."""
    dimension = dimensions.product_dimension(FeedReader(spark, data_dir).catalog)
    return _rebuild_and_read(Warehouse(spark, target).dim_product, dimension)


def fact_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the order fact, with line item counts and USD totals."""
    feeds = FeedReader(spark, data_dir)
    fact = orders.order_fact(feeds.opdb, feeds.rates)
    return _rebuild_and_read(Warehouse(spark, target).fact_orders, fact)


def fact_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the line-level sales fact, with category and cost as of the order date."""
    feeds = FeedReader(spark, data_dir)
    fact = sales.order_line_fact(
        feeds.opdb, feeds.rates, product_versions(feeds.catalog)
    )
    return _rebuild_and_read(Warehouse(spark, target).fact_order_lines, fact)


def fact_web_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the event fact from the earliest record of each event."""
    parts = events.split_fact_for_write(
        events.event_fact, FeedReader(spark, data_dir).web_events
    )
    return _rebuild_and_read(Warehouse(spark, target).fact_web_events, *parts)


def fact_web_events_v2(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the v2 event fact, which adds each event's arrival time and delay."""
    parts = events.split_fact_for_write(
        events.event_fact_with_delay, FeedReader(spark, data_dir).web_events
    )
    return _rebuild_and_read(Warehouse(spark, target).fact_web_events_v2, *parts)


def gold_daily_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the order and event facts, then the daily metrics mart derived from them."""
    warehouse = Warehouse(spark, target)
    stored_orders, stored_events = write_concurrently(
        spark,
        lambda: fact_orders(spark, data_dir, warehouse.root),
        lambda: fact_web_events(spark, data_dir, warehouse.root),
    )
    mart = marts.daily_metrics(stored_events, marts.daily_order_totals(stored_orders))
    return _rebuild_and_read(warehouse.gold_daily_metrics, mart)


def gold_daily_late_impact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    threshold_h: int = events.LATE_AFTER_HOURS,
) -> DataFrame:
    """Rebuild the event fact with delays, then the daily late-arrival mart derived from it."""
    warehouse = Warehouse(spark, target)
    mart = marts.daily_late_impact(
        fact_web_events_v2(spark, data_dir, warehouse.root), threshold_h
    )
    return _rebuild_and_read(warehouse.gold_daily_late_impact, mart)


def orders_asof_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the customer's status and country as of the order time."""
    opdb = FeedReader(spark, data_dir).opdb
    return orders.enrich_orders_with_customer(
        orders.order_headers(opdb), customer_versions(opdb)
    )


def orders_usd_carried_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert EUR orders to USD, forward-filling FX rates so days without one keep their revenue."""
    feeds = FeedReader(spark, data_dir)
    return orders.convert_euro_orders_asof(
        orders.order_headers(feeds.opdb), feeds.rates
    )


def events_asof_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the customer and product attributes valid at event time."""
    feeds = FeedReader(spark, data_dir)
    return events.enrich_events(
        events.build_fact_with_selective_dedup(events.event_fact, feeds.web_events),
        customer_versions(feeds.opdb),
        product_versions(feeds.catalog),
    )


def compact_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the product dimension to one version per attribute change."""
    return dimensions.compact_product_versions(
        product_versions(FeedReader(spark, data_dir).catalog)
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the daily snapshots into a change feed of added, removed and changed products."""
    return dimensions.diff_product_snapshots(
        product_versions(FeedReader(spark, data_dir).catalog)
    )


def _rebuild_and_read(
    table: DailyTable, df: DataFrame, aligned_df: DataFrame | None = None
) -> DataFrame:
    table.replace(df, aligned_df)
    return table.read()
