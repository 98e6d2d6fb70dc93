"""Reconciliation of related records, such as headers against line items and events against orders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    struct,
    timestamp_diff,
    to_date,
    to_json,
    when,
    xxhash64,
)

from tillhouse.functions.funnel import PURCHASE, is_event
from tillhouse.functions.money import line_amount, sum_usd
from tillhouse.models.dimensions import CUSTOMER_SCD, with_customer_asof
from tillhouse.models.orders import CANCELLED, is_valid_sale
from tillhouse.operators.asof import with_nearest_neighbours
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.joins import union_all
from tillhouse.operators.sequence import with_next_row

LINE_FIELDS = ("sku", "quantity", "unit_price")


def reconcile_order_totals(opdb: DataFrame) -> DataFrame:
    """Return orders whose headers and line items do not reconcile, with the first failed check."""
    is_header = col("source_table") == "orders"
    is_item = col("source_table") == "order_items"
    header_total = when(is_header, col("total_amount"))
    item_amount = when(is_item, line_amount())
    orders = (
        opdb.filter((is_header | is_item) & col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count_if(is_header).alias("headers"),
            count_if(is_item).alias("item_count"),
            F.max(header_total).alias("header_total"),
            F.min(header_total).alias("least_total"),
            F.sum(item_amount).alias("line_total"),
            bool_or(header_total.isNull() & item_amount.isNull()).alias("has_gap"),
        )
    )
    finding = (
        when(col("headers") == 0, "no_header")
        .when(col("item_count") == 0, "no_items")
        .when(col("has_gap"), "null_amount")
        .when(col("header_total") != col("least_total"), "headers_disagree")
        .when(col("header_total") != col("line_total"), "mismatch")
    )
    return orders.select(
        "order_id",
        finding.alias("finding"),
        "headers",
        "item_count",
        "header_total",
        "line_total",
    ).filter(col("finding").isNotNull())


def match_purchases_to_orders(
    events: DataFrame, headers: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Match each purchase event to its customer's nearest order within `tolerance`, if any.

    Ties are broken by earliest order, then lowest id. Several events may match the same order.
    """
    purchases = events.filter(is_event(PURCHASE)).select(
        "event_id", "customer_id", "ts"
    )
    orders = (
        headers.filter(col("order_id").isNotNull())
        .groupBy("customer_id", "order_ts")
        .agg(F.min("order_id").alias("order_id"))
    )
    candidates = with_nearest_neighbours(
        purchases, orders, "customer_id", "ts", "order_ts", tolerance
    )

    ts = col("ts")
    later_is_nearer = col("after.order_ts") - ts < ts - col("before.order_ts")
    nearest = when(later_is_nearer, col("after")).otherwise(coalesce("before", "after"))
    return candidates.withColumn("nearest", nearest).select(
        *purchases.columns, "nearest.order_id", "nearest.order_ts"
    )


def find_double_submits(
    current_orders: DataFrame, items: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Find orders that duplicate, under a new id, an order placed at most `max_gap` earlier.

    A duplicate has the same customer, currency and total, and either the same set of line items
    or no line items. It is reported with the most recent earlier order that it matches.
    """
    line_hashes = items.select(
        "order_id", xxhash64(to_json(struct(*LINE_FIELDS))).alias("line")
    )
    basket_hashes = (
        line_hashes.distinct().groupBy("order_id").agg(bit_xor("line").alias("basket"))
    )
    match_key = struct("customer_id", "currency", "total_amount").alias("content")
    sort_columns = ["order_ts", "order_id"]
    orders = (
        current_orders.dropna(subset=["customer_id", "order_ts", "total_amount"])
        .join(basket_hashes, "order_id", "left")
        .select(match_key, *sort_columns, "basket")
    )

    # Put each order in the partition for its basket hash, to match later duplicates with the same
    # line items, and in the null-basket partition, to match later duplicates without line items.
    basket_keys = explode(array_distinct(array("basket", lit(None)))).alias("follower")
    keyed_orders = orders.select("*", basket_keys).withColumn(
        "chain", struct("content", "follower")
    )
    is_within_gap = col("next.order_ts") <= col("order_ts") + max_gap
    order_pairs = with_next_row(
        keyed_orders.select("chain", *sort_columns, "basket"),
        "chain",
        sort_columns,
        ["basket"],
    )
    is_duplicate = col("next.basket").eqNullSafe(col("chain.follower"))
    return order_pairs.filter(is_within_gap & is_duplicate).select(
        "next.order_id",
        "next.order_ts",
        "chain.content.*",
        col("order_id").alias("repeats_order_id"),
        timestamp_diff("SECOND", "order_ts", "next.order_ts").alias("seconds_later"),
    )


def reconcile_gross_to_net(
    all_orders: DataFrame, current_orders: DataFrame
) -> DataFrame:
    """Break down the business mart's gross revenue into deductions and net revenue per order date.

    Both inputs are order headers with USD totals. Superseded revenue comes from headers that
    were re-sent or have no order id.
    """
    usd = col("total_amount_usd")
    status = col("status")
    is_current = col("is_current")
    combined = union_all(
        all_orders.withColumn("is_current", lit(False)),
        current_orders.withColumn("is_current", lit(True)),
    )
    grouped_by_date = combined.dropna(subset=["order_ts"]).groupBy(
        to_date("order_ts").alias("date")
    )
    return grouped_by_date.agg(
        sum_usd(when(~is_current, usd)).alias("gross_usd"),
        sum_usd(when(is_current, -usd).otherwise(usd)).alias("superseded_usd"),
        sum_usd(when(is_current & (status == CANCELLED), usd)).alias("cancelled_usd"),
        sum_usd(when(is_current & status.isNull(), usd)).alias("no_status_usd"),
        sum_usd(when(is_current & is_valid_sale(), usd)).alias("net_usd"),
    )


def count_late_dimension_orders(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Count, per order date, the orders that arrived before their effective customer version.

    Enriching such an order at ingestion would have joined an older version or none. The maximum
    delay indicates how far back enriched orders must be reprocessed.
    """
    renamed_changes = changes.withColumnsRenamed(
        {"op_ts": "valid_from", "file_day": "known_since"}
    )
    versions = deduplicate_by_min(
        renamed_changes,
        ["customer_id", "valid_from"],
        [*CUSTOMER_SCD.attributes, "known_since"],
    )
    orders = headers.select("customer_id", "order_ts", "file_day").dropna(
        subset=["order_ts"]
    )
    delay_days = datediff("known_since", "file_day")
    return (
        with_customer_asof(orders, versions, "order_ts", ["known_since"])
        .groupBy(to_date("order_ts").alias("date"))
        .agg(
            count("*").alias("orders"),
            count_if(delay_days.isNull()).alias("without_version"),
            count_if(delay_days > 0).alias("version_came_later"),
            F.max(when(delay_days > 0, delay_days)).alias("longest_wait_days"),
        )
    )
