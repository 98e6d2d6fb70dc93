"""Order headers, USD conversion and the order fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, datediff, lit, to_date

from tillhouse.functions.money import to_usd
from tillhouse.functions.time import from_epoch
from tillhouse.models.dimensions import with_customer_asof
from tillhouse.operators.asof import asof_join_daily_totals
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.joins import (
    lookup_join,
    null_safe_semi_join,
    filter_by_key_ranges,
)
from tillhouse.schemas import FACT_ORDERS, FX_RATES, USD, conform_to_schema
from tillhouse.sources.feeds import select_records

CANCELLED = "cancelled"

# Among headers with the same order ID, the one that sorts last by these columns is current.
HEADER_DEDUP_ORDER = (
    "file_day",
    "order_ts",
    "status",
    "customer_id",
    "currency",
    "total_amount",
)


def order_headers(opdb: DataFrame) -> DataFrame:
    """Return all order headers, including duplicates, with the order time as `order_ts`."""
    return select_records(opdb, "orders").withColumn(
        "order_ts", from_epoch("order_timestamp")
    )


def order_items(opdb: DataFrame) -> DataFrame:
    """Return all order items with a non-null `order_id`, including duplicates."""
    return select_records(opdb, "order_items").filter(col("order_id").isNotNull())


def is_valid_sale() -> Column:
    """Return whether an order counts as a sale: its status is neither null nor 'cancelled'."""
    return col("status") != CANCELLED


def valid_customer_orders(opdb: DataFrame) -> DataFrame:
    """Return valid sales with a non-null `customer_id` and `order_ts`, including duplicates."""
    has_required_fields = col("customer_id").isNotNull() & col("order_ts").isNotNull()
    return order_headers(opdb).filter(is_valid_sale() & has_required_fields)


def latest_headers(opdb: DataFrame) -> DataFrame:
    """Return the most recently delivered header for each order ID."""
    headers_with_id = order_headers(opdb).filter(col("order_id").isNotNull())
    return deduplicate_by_max(headers_with_id, ["order_id"], HEADER_DEDUP_ORDER)


def filter_by_order_ids(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of `df` whose `order_id` appears in `keys_df`."""
    return null_safe_semi_join(
        filter_by_key_ranges(df, keys_df, "order_id"), keys_df, ["order_id"]
    )


def with_fx_rate(df: DataFrame, rates: DataFrame, time_col: str) -> DataFrame:
    """Add the `eur_usd` rate for the exact date of `time_col`. Duplicate rate dates fan out rows."""
    same_day = to_date(time_col) == col("rate_date")
    return df.join(rates.select("rate_date", "eur_usd"), same_day, "left").drop(
        "rate_date"
    )


def with_usd_total(
    headers: DataFrame, rates: DataFrame, amount_col: str = "total_amount"
) -> DataFrame:
    """Add `total_amount_usd` at the order date's FX rate; null for EUR orders without a rate."""
    usd_amount = to_usd(col(amount_col)).cast(USD)
    headers_with_rate = with_fx_rate(headers, rates, "order_ts")
    return headers_with_rate.withColumn("total_amount_usd", usd_amount).drop("eur_usd")


def item_counts(opdb: DataFrame) -> DataFrame:
    """Count line items (not units) per order ID."""
    return order_items(opdb).groupBy("order_id").agg(count("*").alias("item_count"))


def with_item_count(orders: DataFrame, counts: DataFrame) -> DataFrame:
    return lookup_join(orders, counts, ["order_id"]).fillna({"item_count": 0})


def order_fact_without_item_count(opdb: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the header-level columns of the order fact, i.e. all except `item_count`."""
    headers_usd = with_usd_total(order_headers(opdb), rates)
    columns = [name for name in FACT_ORDERS if name != "item_count"]
    return headers_usd.withColumnRenamed("total_amount", "total_amount_source").select(
        *columns
    )


def order_fact(opdb: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the order fact: one row per source header, with its line item count and USD total.

    Rows are not deduplicated. Headers with the same ID each count all of that ID's items, and the
    data quality checks report them.
    """
    fact = with_item_count(
        order_fact_without_item_count(opdb, rates), item_counts(opdb)
    )
    return conform_to_schema(fact, FACT_ORDERS)


def enrich_orders_with_customer(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's status and country to each order as of `order_ts`."""
    columns = ["customer_status", "country", "valid_from"]
    orders = headers.select("order_id", "customer_id", "order_ts", "status")
    return with_customer_asof(orders, customers, "order_ts", columns).select(
        "order_id",
        "customer_id",
        "order_ts",
        col("status").alias("order_status"),
        *columns
    )


def convert_euro_orders_asof(headers: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert EUR orders to USD at the latest rate as of the order date, with no staleness limit."""
    orders = headers.filter(col("currency") == "EUR").withColumn(
        "date", to_date("order_ts")
    )
    valid_rates = rates.dropna().withColumns(
        {"currency": lit("EUR"), "valid_from": col("rate_date")}
    )
    order_days = orders.select("currency", "date").distinct()
    asof_rates = asof_join_daily_totals(
        order_days, valid_rates, "currency", "date", list(FX_RATES)
    )
    # Safe to broadcast: one row per order date, regardless of order volume.
    return orders.join(broadcast(asof_rates.drop("currency")), "date", "left").select(
        "order_id",
        "order_ts",
        "total_amount",
        "rate_date",
        "eur_usd",
        datediff("date", "rate_date").alias("rate_age_days"),
        to_usd(col("total_amount")).cast(USD).alias("total_amount_usd"),
    )
