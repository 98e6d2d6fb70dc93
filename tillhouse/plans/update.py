"""Incremental daily update for large warehouses, producing the same tables as a full build."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.dimensions import merge_customer_changes, merge_snapshots
from tillhouse.incremental.events import upsert_events
from tillhouse.incremental.marts import refresh_late_impact, refresh_metrics
from tillhouse.incremental.orders import rebuild_order_partitions
from tillhouse.models.orders import filter_by_order_ids, order_headers, order_items
from tillhouse.operators.joins import union_all
from tillhouse.plans.build import build_report, load_bronze
from tillhouse.sources.days import Day, get_distinct_days
from tillhouse.sources.tables import write_concurrently
from tillhouse.sources.warehouse import Warehouse


def update_warehouse(
    spark: SparkSession, landing_dir: str, target: str, as_of: datetime | None = None
) -> DataFrame:
    """Load new files, rewrite only the affected days, and return the same report as a full build.

    Full builds and updates can alternate on one warehouse. To recover an interrupted update, rerun
    it. The checks in the report still scan the keys of the full history.
    """
    handlers = {
        "opdb": _apply_opdb_batch,
        "web_events": _apply_events_batch,
        "catalog": merge_snapshots,
        "fx": _apply_rates_batch,
    }
    warehouse = Warehouse(spark, target)
    for feed_batch in load_bronze(warehouse, landing_dir):
        handlers[feed_batch.feed](warehouse, feed_batch.read(), feed_batch.name)
        feed_batch.mark_modelled()
    return build_report(warehouse, as_of)


def _apply_opdb_batch(warehouse: Warehouse, opdb: DataFrame, batch: str) -> None:
    headers_with_new_items = filter_by_order_ids(
        order_headers(warehouse.bronze.opdb), order_items(opdb)
    )
    days = get_distinct_days(
        union_all(order_headers(opdb), headers_with_new_items), "order_ts"
    )
    write_concurrently(
        warehouse.spark,
        lambda: merge_customer_changes(warehouse, opdb, batch),
        lambda: _recompute_order_days(warehouse, days),
    )


def _apply_events_batch(
    warehouse: Warehouse, web_events: DataFrame, batch: str
) -> None:
    fact = warehouse.fact_web_events
    fact_with_delay = warehouse.fact_web_events_v2
    write_concurrently(
        warehouse.spark,
        lambda: refresh_metrics(warehouse, upsert_events(fact, web_events, batch)),
        lambda: refresh_late_impact(
            warehouse, upsert_events(fact_with_delay, web_events, batch)
        ),
    )


def _apply_rates_batch(warehouse: Warehouse, rates: DataFrame, _batch: str) -> None:
    _recompute_order_days(warehouse, get_distinct_days(rates, "rate_date"))


def _recompute_order_days(warehouse: Warehouse, days: set[Day]) -> None:
    rebuild_order_partitions(
        warehouse.fact_orders, warehouse.bronze.opdb, warehouse.bronze.rates, days
    )
    refresh_metrics(warehouse, days)
