"""Data-quality jobs that run on the bronze feeds in `data_dir` or on an existing warehouse."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import FIRST_DAY, TODAY
from tillhouse.functions.time import to_utc
from tillhouse.models.events import event_fact
from tillhouse.models.jobs import gold_daily_metrics
from tillhouse.models.orders import (
    latest_headers,
    order_headers,
    order_items,
    with_usd_total,
)
from tillhouse.quality import checks, profiles, reconciliation
from tillhouse.sources.feeds import FeedReader, select_records
from tillhouse.sources.warehouse import Warehouse


def quality_checks(
    spark: SparkSession, data_dir: str, today: date = TODAY, target: str | None = None
) -> DataFrame:
    """Write the fact tables and the daily mart, then run key and freshness checks on them."""
    warehouse = Warehouse(spark, target)
    gold_daily_metrics(spark, data_dir, warehouse.root)
    return checks.run_standard_checks(warehouse, today).drop("row_count")


def audit_warehouse(
    spark: SparkSession, target: str, today: date | None = None
) -> DataFrame:
    """Check an existing warehouse's keys, freshness, current versions and mart-fact consistency."""
    warehouse = Warehouse.open(spark, target)
    standard_results = checks.run_standard_checks(
        warehouse, today or to_utc(None).date()
    )
    return standard_results.union(checks.run_consistency_checks(warehouse))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate business keys in each feed and whether their payloads conflict."""
    feeds = FeedReader(spark, data_dir)
    return profiles.profile_duplicate_keys(feeds.opdb, feeds.web_events, feeds.catalog)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order ids, customer ids and SKUs that have no matching referenced record."""
    feeds = FeedReader(spark, data_dir)
    return profiles.find_orphan_keys(feeds.opdb, feeds.web_events, feeds.catalog)


def feed_calendar(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = TODAY
) -> DataFrame:
    """Report the row count and freshness of each feed per day."""
    feeds = FeedReader(spark, data_dir)
    days_by_feed = {
        "opdb": feeds.opdb.select("file_day"),
        "web_events": feeds.web_events.select("load_day"),
        "catalog": feeds.catalog.select("snapshot_date"),
        "fx": feeds.rates.dropna().select("rate_date"),
    }
    return profiles.arrival_calendar(days_by_feed, first, last)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feeds' string columns for nulls, empty or untrimmed values and top values."""
    feeds = FeedReader(spark, data_dir)
    tables = {
        "opdb_feed": feeds.opdb,
        "web_events": feeds.web_events,
        "catalog_snapshots": feeds.catalog,
    }
    return profiles.profile_text_columns(tables)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header total does not match the sum of their line items."""
    return reconciliation.reconcile_order_totals(FeedReader(spark, data_dir).opdb)


def purchase_order_matching(
    spark: SparkSession, data_dir: str, seconds: int = 300
) -> DataFrame:
    """Match each purchase event to the same customer's nearest order in time."""
    feeds = FeedReader(spark, data_dir)
    return reconciliation.match_purchases_to_orders(
        event_fact(feeds.web_events),
        order_headers(feeds.opdb),
        timedelta(seconds=seconds),
    )


def double_submitted_orders(
    spark: SparkSession, data_dir: str, seconds: int = 600
) -> DataFrame:
    """Find orders resubmitted under a new id, which key uniqueness checks cannot detect."""
    opdb = FeedReader(spark, data_dir).opdb
    max_gap = timedelta(seconds=seconds)
    return reconciliation.find_double_submits(
        latest_headers(opdb), order_items(opdb), max_gap
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart's gross revenue to net revenue for each day."""
    feeds = FeedReader(spark, data_dir)
    return reconciliation.reconcile_gross_to_net(
        with_usd_total(order_headers(feeds.opdb), feeds.rates),
        with_usd_total(latest_headers(feeds.opdb), feeds.rates),
    )


def late_dimension_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of orders with a late-arriving customer version, and the max delay."""
    opdb = FeedReader(spark, data_dir).opdb
    return reconciliation.count_late_dimension_orders(
        order_headers(opdb), select_records(opdb, "customers")
    )
