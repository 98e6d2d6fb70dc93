"""Order lines: the join of order items to order headers on order id.

Headers are resent and ids are reused, so the join is many-to-many. Only the order line fact
materializes every pair. Aggregations over lines pre-aggregate each side and then multiply, so
their cost stays linear regardless of how often an id repeats.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, when

from tillhouse.functions.money import line_amount, to_usd
from tillhouse.models.dimensions import with_product_asof
from tillhouse.models.orders import order_headers, order_items, with_fx_rate
from tillhouse.operators.joins import filter_by_key_ranges
from tillhouse.schemas import FACT_ORDER_LINES, USD, conform_to_schema

HEADER_COUNTS_SCHEMA = {
    "order_id": "bigint",
    "date": "date",
    "currency": "string",
    "copies": "bigint",
}
ITEM_MEASURES = {
    "line_count": "bigint",
    "units": "bigint",
    "priced_lines": "bigint",
    "priced_units": "bigint",
    "amount": "decimal(38,2)",
}
ITEM_TOTALS_SCHEMA = {"order_id": "bigint", "sku": "string"} | ITEM_MEASURES


def order_line_fact(
    opdb: DataFrame, rates: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order line, in USD, with the category and cost as of the order date."""
    headers = order_headers(opdb).select(
        "order_id", "order_ts", "customer_id", "currency"
    )
    lines = order_items(opdb).join(with_fx_rate(headers, rates, "order_ts"), "order_id")
    priced = lines.withColumn("amount_usd", to_usd(line_amount()).cast(USD))
    enriched = with_product_asof(
        priced, products, "order_ts", ["category", "unit_cost", "active_flag"]
    )
    return conform_to_schema(enriched, FACT_ORDER_LINES)


def count_headers(headers: DataFrame, *extra_keys: str) -> DataFrame:
    """Count headers per order id, order `date` and currency, as `copies`."""
    keys = ["order_id", to_date("order_ts").alias("date"), "currency", *extra_keys]
    valid_headers = headers.filter(col("order_id").isNotNull())
    return valid_headers.groupBy(*keys).agg(count("*").alias("copies"))


def aggregate_items(items: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate items per order id and SKU. An item is priced if it has a quantity and a price."""
    return items.groupBy("order_id", "sku", *extra_keys).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        count(line_amount()).alias("priced_lines"),
        F.sum(when(col("unit_price").isNotNull(), col("quantity"))).alias(
            "priced_units"
        ),
        F.sum(line_amount()).alias("amount"),
    )


def join_line_totals(header_counts: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Join `count_headers` to `aggregate_items`, multiplying each measure by the header count."""
    scaled_measures = {name: col(name) * col("copies") for name in ITEM_MEASURES}
    return (
        item_totals.join(header_counts, "order_id")
        .withColumns(scaled_measures)
        .drop("copies")
    )


def with_gmv(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `gmv_usd` to line totals. EUR lines with no FX rate for their date count as unpriced."""
    has_gmv = col("gmv_usd").isNotNull()
    priced_measures = {
        name: when(has_gmv, col(name)) for name in ("priced_lines", "priced_units")
    }
    converted = with_fx_rate(lines, rates, "date").withColumn(
        "gmv_usd", to_usd(col("amount"))
    )
    return (
        converted.withColumns(priced_measures)
        .fillna(0, list(priced_measures))
        .drop("amount", "eur_usd")
    )


def sum_by_product_day(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum line totals per `sku` and order `date`, in USD."""
    measures = ["line_count", "priced_lines", "priced_units", "gmv_usd"]
    sums = (F.sum(name).alias(name) for name in measures)
    return with_gmv(lines, rates).groupBy("sku", "date").agg(*sums)


def daily_sales(headers: DataFrame, items: DataFrame, rates: DataFrame) -> DataFrame:
    """Return lines, units and USD revenue per `sku` and order `date`. Either key may be null."""
    return sum_by_product_day(
        join_line_totals(count_headers(headers), aggregate_items(items)), rates
    )


def daily_sales_since(opdb: DataFrame, rates: DataFrame, start: datetime) -> DataFrame:
    """Return `daily_sales` for orders placed at or after the timezone-aware `start`."""
    # Filter on the stored epoch seconds so that predicate pushdown skips older headers. Items
    # have no timestamp, so they are pruned by order id range before aggregation.
    headers = order_headers(opdb).filter(
        col("order_timestamp") >= math.ceil(start.timestamp())
    )
    return daily_sales(
        headers, filter_by_key_ranges(order_items(opdb), headers, "order_id"), rates
    )
