"""Repairs to an existing warehouse: backfilling a date range and deleting rows."""

import uuid
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bool_and, col, lit

from tillhouse.incremental.events import rebuild_event_partitions
from tillhouse.incremental.marts import refresh_late_impact, refresh_metrics
from tillhouse.incremental.orders import rebuild_order_partitions
from tillhouse.ingest.loader import FEED_FORMATS, FeedFormat, get_bronze_tables
from tillhouse.models import dimensions, events, marts, orders
from tillhouse.operators.joins import find_differing_rows, lookup_join, split_by_keys
from tillhouse.schemas import WEB_EVENTS, conform_to_schema
from tillhouse.session import materialize, release_materialized
from tillhouse.sources.days import (
    Day,
    to_partition_day,
    collect_days_json,
    date_range,
    parse_days_json,
    get_distinct_days,
    is_on_days,
)
from tillhouse.sources.feeds import select_records
from tillhouse.sources.tables import DailyTable, write_concurrently
from tillhouse.sources.warehouse import Warehouse

# Adds an `is_removed` flag to a bronze DataFrame. The input includes the partition columns.
RowMarker = Callable[[DataFrame], DataFrame]


def rebuild_window(warehouse: Warehouse, first: date, last: date) -> None:
    """Rebuild a date range in the three facts from bronze, then in the marts from the facts."""
    bronze = warehouse.bronze
    days = date_range(first, last)
    write_concurrently(
        warehouse.spark,
        lambda: rebuild_order_partitions(
            warehouse.fact_orders, bronze.opdb, bronze.rates, days
        ),
        lambda: rebuild_event_partitions(
            warehouse.fact_web_events, bronze.web_events, first, last
        ),
        lambda: rebuild_event_partitions(
            warehouse.fact_web_events_v2, bronze.web_events, first, last
        ),
    )
    write_concurrently(
        warehouse.spark,
        lambda: refresh_metrics(warehouse, days),
        lambda: refresh_late_impact(warehouse, days),
    )


def build_arrival_day_markers(day: date) -> dict[str, RowMarker]:
    """Return markers that flag all rows that arrived on `day`. FX rates have no arrival day."""
    table_names = ("opdb_feed", "web_events", "web_events_base", "catalog_snapshots")
    is_removed = col("arrival") == day.isoformat()
    return dict.fromkeys(
        table_names, lambda df: df.withColumn("is_removed", is_removed)
    )


def build_customer_markers(
    opdb: DataFrame, customer_id: str | None
) -> dict[str, RowMarker]:
    """Return markers for a customer's rows and the items of orders whose headers are all theirs."""
    # This form of the predicate is pushed down to Parquet, so files without the customer are skipped.
    is_customer = col("customer_id").isNotNull() & col("customer_id").eqNullSafe(
        customer_id
    )
    headers = orders.order_headers(opdb).dropna(subset=["order_id"])
    headers = orders.filter_by_order_ids(headers, headers.filter(is_customer))
    owned_orders = headers.groupBy("order_id").agg(
        bool_and(is_customer).alias("is_owned")
    )
    # Every removal step reapplies the marker, so materialize to avoid rescanning the headers.
    owned_orders = materialize(owned_orders.filter("is_owned"))

    def mark_events(df: DataFrame) -> DataFrame:
        return df.withColumn("is_removed", is_customer)

    def mark_records(df: DataFrame) -> DataFrame:
        is_owned_item = (col("source_table") == "order_items") & col("is_owned")
        return lookup_join(df, owned_orders, ["order_id"]).withColumn(
            "is_removed", is_customer | is_owned_item
        )

    return {
        "opdb_feed": mark_records,
        "web_events": mark_events,
        "web_events_base": mark_events,
    }


def finish_interrupted(warehouse: Warehouse) -> None:
    """Complete any partial writes left by an interrupted run, so that all tables are readable."""
    for table in (*get_bronze_tables(warehouse).values(), *warehouse.core_models):
        table.finish_interrupted()


def remove_rows(warehouse: Warehouse, markers: Mapping[str, RowMarker]) -> None:
    """Delete the marked rows from the named bronze tables, and update models to match a rebuild.

    Only the affected keys are recomputed, and only days that differ are rewritten.
    Bronze is modified last, so a retry after an interrupted run finds the same rows.
    """
    spark = warehouse.spark
    batch = f"removal-{uuid.uuid4().hex}"
    tables = get_bronze_tables(warehouse)
    removed = {}
    retained = {}
    for name in ("opdb_feed", "catalog_snapshots", "web_events"):
        df = tables[name].read_with_partitions().withColumn("is_removed", lit(False))
        df = markers[name](df) if name in markers else df
        removed[name], retained[name] = df.filter("is_removed"), df.filter(
            "is_removed IS NOT TRUE"
        )

    def recompute_keys(
        table: DailyTable, key: str, feed: str, removed_df: DataFrame, build: Callable
    ) -> set[Day]:
        if feed not in markers:
            return set()
        keys = materialize(removed_df.select(key).distinct())
        remaining, _ = split_by_keys(retained[feed], keys, [key])
        days = _replace_rows_by_key(table, keys, build(remaining), batch)
        release_materialized(keys)
        return days

    removed_customers = select_records(removed["opdb_feed"], "customers")
    removed_orders = removed["opdb_feed"].filter(
        col("source_table").isin("orders", "order_items")
    )
    removed_snapshots = removed["catalog_snapshots"]
    order_fact = partial(orders.order_fact, rates=warehouse.bronze.rates)
    dimension_specs = {
        "dim_customer": (
            "customer_id",
            "opdb_feed",
            removed_customers,
            dimensions.customer_dimension,
        ),
        "dim_product": (
            "sku",
            "catalog_snapshots",
            removed_snapshots,
            dimensions.product_dimension,
        ),
    }
    event_days, order_days, *_ = write_concurrently(
        spark,
        lambda: _recompute_events(
            warehouse, removed["web_events"], retained["web_events"], batch
        ),
        lambda: recompute_keys(
            warehouse.fact_orders, "order_id", "opdb_feed", removed_orders, order_fact
        ),
        *(
            partial(recompute_keys, getattr(warehouse, name), *spec)
            for name, spec in dimension_specs.items()
        ),
    )

    # Derive these days from bronze, since an earlier run may already have repaired the facts.
    order_days |= get_distinct_days(orders.order_headers(removed_orders), "order_ts")
    _recompute_marts(warehouse, event_days, order_days)

    def remove_from_feed(feed: FeedFormat) -> None:
        # Delete from the main table last, so it remains a superset of the others if interrupted.
        for name in reversed(feed.tables):
            if name in markers:
                tables[name].remove_rows(markers[name], batch)

    write_concurrently(
        spark, *(partial(remove_from_feed, feed) for feed in FEED_FORMATS.values())
    )
    write_concurrently(
        spark,
        *(table.clear_staging for table in (*tables.values(), *warehouse.core_models)),
    )


def _recompute_events(
    warehouse: Warehouse, removed: DataFrame, retained: DataFrame, batch: str
) -> set[Day]:
    """Recompute events with removed rows, and return the days of their removed and remaining rows.

    History is scanned once for the remaining rows, which are reused for both facts and those days.
    """
    day = to_partition_day("ts").alias("day")
    removed_events = materialize(removed.select("event_id", day).distinct())
    keys = removed_events.select("event_id")
    remaining = materialize(
        split_by_keys(retained.select(*WEB_EVENTS), keys, keys.columns)[0]
    )
    fact = events.event_fact(remaining)
    fact_with_delay = events.event_fact_with_delay(remaining)
    write_concurrently(
        warehouse.spark,
        lambda: _replace_rows_by_key(warehouse.fact_web_events, keys, fact, batch),
        lambda: _replace_rows_by_key(
            warehouse.fact_web_events_v2, keys, fact_with_delay, batch
        ),
    )
    days = get_distinct_days(
        removed_events.select("day").union(remaining.select(day)), "day"
    )
    release_materialized(removed_events, remaining)
    return days


def _replace_rows_by_key(
    table: DailyTable, keys: DataFrame, rebuilt: DataFrame, batch: str
) -> set[Day]:
    """Replace the table's rows for `keys` with `rebuilt`, rewriting only the days that differ.

    Returns the days of all rebuilt rows, whether or not they were rewritten.
    """
    observation = Observation()
    expected = materialize(
        conform_to_schema(rebuilt, table.schema).observe(
            observation, collect_days_json(table.time)
        )
    )
    existing, _ = split_by_keys(table.read(), keys, keys.columns)
    if days := get_distinct_days(find_differing_rows(existing, expected), table.time):
        _, unaffected = split_by_keys(table.read_days(days), keys, keys.columns)
        table.revise_days(
            unaffected.union(expected.filter(is_on_days(table.time, days))), days, batch
        )
    release_materialized(expected)
    return parse_days_json(observation.get["days"])


def _recompute_marts(
    warehouse: Warehouse, event_days: set[Day], order_days: set[Day]
) -> None:
    all_days = event_days | order_days
    order_totals = marts.daily_order_totals(warehouse.fact_orders.read_days(all_days))
    metrics = marts.daily_metrics(
        warehouse.fact_web_events.read_days(all_days), order_totals
    )
    late_impact = marts.daily_late_impact(
        warehouse.fact_web_events_v2.read_days(event_days)
    )

    def replace_changed_days(
        mart: DailyTable, rebuilt: DataFrame, days: set[Day]
    ) -> None:
        expected = materialize(conform_to_schema(rebuilt, mart.schema))
        mart.replace_days(
            expected,
            get_distinct_days(
                find_differing_rows(mart.read_days(days), expected), "date"
            ),
        )
        release_materialized(expected)

    write_concurrently(
        warehouse.spark,
        lambda: replace_changed_days(warehouse.gold_daily_metrics, metrics, all_days),
        lambda: replace_changed_days(
            warehouse.gold_daily_late_impact, late_impact, event_days
        ),
    )
