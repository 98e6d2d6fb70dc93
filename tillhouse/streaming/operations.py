"""Streaming updates to the tables derived from the operational feed.

Order headers, items and customer versions can arrive arbitrarily far apart, so no watermark could
bound a stream-stream join. Join state is stored in tables instead, where it is pre-aggregated
and skewed keys can be split. FX rates and snapshots are reloaded from `static_feeds` for
each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.incremental.dimensions import merge_customer_changes
from tillhouse.incremental.orders import IncrementalOrderFact
from tillhouse.incremental.totals import increment_totals
from tillhouse.models import sales
from tillhouse.models.dimensions import product_versions_since
from tillhouse.models.orders import order_headers, order_items
from tillhouse.operators.joins import union_all, filter_by_key_ranges
from tillhouse.reports.revenue import daily_category_sales
from tillhouse.schemas import USD_TOTAL_TYPE
from tillhouse.sources.days import get_distinct_days
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.tables import DailyTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_job

CATEGORY_GMV = {
    "date": "date",
    "category": "string",
    "line_count": "bigint",
    "gmv_usd": USD_TOTAL_TYPE,
}
NEW_SALES = {
    "date": "date",
    "sku": "string",
    "line_count": "bigint",
    "gmv_usd": USD_TOTAL_TYPE,
}


def maintain_customer_dimension(
    opdb: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `dim_customer` (SCD2); a backdated version splits the validity interval it is in."""

    def process_batch(changes: DataFrame, batch_id: str) -> None:
        merge_customer_changes(warehouse, changes, batch_id)

    return start_job(
        _filter_by_kinds(opdb, "customers"),
        warehouse,
        "dim_customer",
        process_batch,
        trigger_interval,
    )


def maintain_order_fact(
    opdb: DataFrame,
    static_feeds: FeedReader,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `fact_orders`, incrementing line counts of existing orders when items arrive late."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        IncrementalOrderFact(warehouse).add(batch_df, static_feeds.rates, batch_id)

    orders = _filter_by_kinds(opdb, "orders", "order_items")
    return start_job(orders, warehouse, "fact_orders", process_batch, trigger_interval)


def category_gmv_table(warehouse: Warehouse) -> DailyTable:
    return warehouse.daily_table("gold/daily_category_gmv", CATEGORY_GMV, "date")


def maintain_category_gmv(
    opdb: DataFrame,
    static_feeds: FeedReader,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain line counts and USD GMV per order date and category."""
    mart = category_gmv_table(warehouse)
    keys = ["date", "category"]
    new_sales = warehouse.table("streams/category_gmv/new_sales", NEW_SALES)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        order_lines = _get_new_order_lines(warehouse, batch_df, batch_id).dropna(
            subset=["date"]
        )
        new_sales.replace(sales.sum_by_product_day(order_lines, static_feeds.rates))
        if days := get_distinct_days(new_sales.read(), "date"):
            products = product_versions_since(static_feeds.catalog, min(days))
            deltas = daily_category_sales(new_sales.read(), products)
            mart.merge(
                increment_totals(mart.read_days(days), deltas, keys), keys, batch_id
            )

    orders = _filter_by_kinds(opdb, "orders", "order_items")
    return start_job(orders, warehouse, "category_gmv", process_batch, trigger_interval)


def _get_new_order_lines(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: str
) -> DataFrame:
    """Append the batch to the join state and return the newly matched order lines.

    New headers are joined to all items, and previously seen headers to new items only.
    """
    headers = warehouse.append_table(
        "state/order_header_groups", sales.HEADER_COUNTS_SCHEMA
    )
    items = warehouse.append_table("state/order_item_totals", sales.ITEM_TOTALS_SCHEMA)
    headers.append(sales.count_headers(order_headers(batch_df)), batch_id)
    items.append(sales.aggregate_items(order_items(batch_df)), batch_id)

    new_headers = headers.read_batch(batch_id)
    new_items = items.read_batch(batch_id)
    all_items = filter_by_key_ranges(items.read(), new_headers, "order_id")
    old_headers = filter_by_key_ranges(
        headers.read_other_batches(batch_id), new_items, "order_id"
    )
    return union_all(
        sales.join_line_totals(new_headers, all_items),
        sales.join_line_totals(old_headers, new_items),
    )


def _filter_by_kinds(opdb: DataFrame, *record_types: str) -> DataFrame:
    return opdb.filter(col("source_table").isin(*record_types))
