"""Jobs that publish to, repair or query a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.loader import get_bronze_tables
from tillhouse.models.orders import order_fact
from tillhouse.plans import repair
from tillhouse.plans.changes import RowChangeTracker, DayChangeTracker
from tillhouse.plans.publication import OrderPublisher
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.warehouse import Warehouse


def publish_checked_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the order fact, quarantine rows that fail its key checks, and publish the rest."""
    feeds = FeedReader(spark, data_dir)
    publisher = OrderPublisher(Warehouse(spark, target))
    publisher.stage(order_fact(feeds.opdb, feeds.rates))
    publisher.publish()
    return publisher.tally()


def backfill_warehouse(
    spark: SparkSession, target: str, first: date, last: date
) -> DataFrame:
    """Backfill a date range in all facts and marts, and report row counts for every day."""
    warehouse = Warehouse.open(spark, target)
    tracker = DayChangeTracker(warehouse.facts_and_marts)
    repair.rebuild_window(warehouse, first, last)
    return tracker.all_days()


def retract_delivery(spark: SparkSession, target: str, day: date) -> DataFrame:
    """Roll back one day's deliveries from bronze and all models, and report the changed days.

    Event duplicates and dimension versions that they superseded are restored. Their files stay in
    the ledger, so a corrected delivery needs new file names.
    """
    warehouse = Warehouse.open(spark, target)
    repair.finish_interrupted(warehouse)
    tracker = RowChangeTracker(warehouse.core_models)
    repair.remove_rows(warehouse, repair.build_arrival_day_markers(day))
    return tracker.changed_days()


def erase_customer(spark: SparkSession, target: str, customer_id: str) -> DataFrame:
    """Erase a customer from bronze and the full build's models, and report daily row counts.

    Landing files, the quarantine, and tables written by streams or other jobs are not covered.
    """
    warehouse = Warehouse.open(spark, target)
    repair.finish_interrupted(warehouse)
    bronze_tables = [
        get_bronze_tables(warehouse)[name] for name in ("opdb_feed", "web_events")
    ]
    tracker = DayChangeTracker(
        [*bronze_tables, warehouse.dim_customer, *warehouse.facts_and_marts]
    )
    repair.remove_rows(
        warehouse, repair.build_customer_markers(warehouse.bronze.opdb, customer_id)
    )
    return tracker.all_days()


def query_warehouse(spark: SparkSession, target: str, statement: str) -> DataFrame:
    """Run Spark SQL on a warehouse's silver and gold tables; filter on `day` to prune partitions."""
    Warehouse(spark, target).create_views()
    return spark.sql(statement)
