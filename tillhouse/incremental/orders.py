"""Incremental order table updates. Items may arrive before or long after their order header."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.models import orders
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.schemas import MONEY_TYPE, USD
from tillhouse.sources.days import Day, collect_days, get_distinct_days, is_on_days
from tillhouse.sources.tables import DailyTable, add_partition_tombstones
from tillhouse.sources.warehouse import Warehouse

ITEM_COUNTS_SCHEMA = {"order_id": "bigint", "item_count": "bigint"}
CURRENT_ORDERS_SCHEMA = {
    "order_id": "bigint",
    "customer_id": "string",
    "order_ts": "timestamp",
    "status": "string",
    "currency": "string",
    "total_amount_usd": USD,
    "item_count": "bigint",
    "deliveries": "bigint",
}


def rebuild_order_partitions(
    fact: DailyTable, opdb: DataFrame, rates: DataFrame, days: Collection[Day]
) -> None:
    """Rebuild the given day partitions of the order fact table from the full operational feed."""
    if days:
        headers = orders.order_fact_without_item_count(opdb, rates).filter(
            is_on_days("order_ts", days)
        )
        counts = orders.item_counts(orders.filter_by_order_ids(opdb, headers))
        fact.replace_days(orders.with_item_count(headers, counts), days)


class IncrementalOrderFact:
    """Updates `fact_orders` one batch at a time, producing the same rows as a full rebuild.

    Each batch's item counts are stored in a state table to support late-arriving headers.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.fact_orders
        self.item_counts = warehouse.append_table(
            "state/order_item_counts", ITEM_COUNTS_SCHEMA
        )

    def start(self, opdb: DataFrame, rates: DataFrame) -> None:
        """Bootstrap the fact table from historical data. If not called, the table starts empty."""
        if not self.item_counts.read_other_batches("history").isEmpty():
            raise RuntimeError("The order fact has already taken deliveries.")
        self.item_counts.append(orders.item_counts(opdb), "history")
        self.table.replace(orders.order_fact(opdb, rates))

    def adopt(self, opdb: DataFrame) -> None:
        """Initialize state for a fact table fully built from `opdb`, unless already initialized."""
        if (
            not self.item_counts.has_batch("history")
            and self.item_counts.read().isEmpty()
        ):
            counts = orders.item_counts(opdb)
            self.item_counts.append(
                counts if self.table.exists() else counts.limit(0), "history"
            )

    def add(self, opdb: DataFrame, rates: DataFrame, batch: str) -> set[Day]:
        """Append a batch's order headers, update item counts and return the affected days.

        Only partitions where an existing order gains items are rewritten; others are appended to.
        """
        if self.table.exists() and not self.item_counts.exists():
            raise RuntimeError(
                "The order fact was built without item counts; call start() first."
            )
        self.item_counts.append(orders.item_counts(opdb), batch)
        new_items = self.item_counts.read_batch(batch).withColumnRenamed(
            "item_count", "added"
        )

        headers = orders.order_fact_without_item_count(opdb, rates)
        counts = orders.filter_by_order_ids(self.item_counts.read(), headers)
        totals = counts.groupBy("order_id").agg(F.sum("item_count").alias("item_count"))

        orders_with_new_items = orders.filter_by_order_ids(self.table.read(), new_items)
        days = get_distinct_days(orders_with_new_items, "order_ts")
        updated_orders = lookup_join(
            self.table.read_days(days), new_items, ["order_id"]
        ).withColumn("item_count", col("item_count") + coalesce("added", lit(0)))
        new_orders = orders.with_item_count(headers, totals)
        return self.table.revise_days(updated_orders, days, batch, new_orders)


class CurrentOrders:
    """One row per order id, from its latest header, with running counts of headers and items.

    Items whose header has not arrived are stored as a placeholder row with zero `deliveries`,
    which `read` filters out. Keeping them in the same table lets one merge apply a whole batch.
    """

    def __init__(self, warehouse: Warehouse):
        schema = CURRENT_ORDERS_SCHEMA | {
            "total_amount": MONEY_TYPE,
            "file_day": "date",
        }
        self.table = warehouse.daily_table("silver/current_orders", schema, "order_ts")

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col("deliveries") > 0)
            .select(*CURRENT_ORDERS_SCHEMA)
        )

    def upsert(self, opdb: DataFrame, rates: DataFrame, batch: str) -> set[Day]:
        """Merge a batch of the operational feed and return the rewritten day partitions."""
        headers = orders.order_headers(opdb).filter(col("order_id").isNotNull())
        incoming = union_all(
            headers.withColumn("deliveries", lit(1)), orders.item_counts(opdb)
        )
        existing = orders.filter_by_order_ids(self.table.read(), incoming)
        current = deduplicate_by_max(
            union_all(existing.withColumn("stored", lit(True)), incoming),
            ["order_id"],
            orders.HEADER_DEDUP_ORDER,
            item_count=F.sum("item_count"),
            deliveries=F.sum("deliveries"),
            stored_days=collect_days(col("order_ts"), where=col("stored")),
        ).fillna(0, ["item_count", "deliveries"])
        converted = orders.with_usd_total(current, rates)
        changes = add_partition_tombstones(converted, "order_ts", col("stored_days"))
        return self.table.merge(changes, ["order_id"], batch)
