"""Write-audit-publish for orders, so readers only see rows with non-null, unique keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from tillhouse.operators.dedup import find_duplicate_keys
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.schemas import FACT_ORDERS
from tillhouse.sources.warehouse import Warehouse

PUBLISHED = "published"


def with_audit_outcome(orders: DataFrame) -> DataFrame:
    """Add each order's audit `outcome`. All duplicates fail, as none is known to be correct."""
    has_null_key = col("order_id").isNull() | col("order_ts").isNull()
    outcome = when(has_null_key, "null_key").when(col("copies") > 1, "repeated_key")
    with_counts = lookup_join(
        orders, find_duplicate_keys(orders, ["order_id"]), ["order_id"]
    )
    return with_counts.select(
        *orders.columns, outcome.otherwise(PUBLISHED).alias("outcome")
    )


class OrderPublisher:
    """Stages a rebuilt order fact and splits it into published and quarantine tables."""

    def __init__(self, warehouse: Warehouse):
        self.staged = warehouse.table("state/staged_orders", FACT_ORDERS)
        self.held_back = warehouse.table(
            "quarantine/orders", FACT_ORDERS | {"outcome": "string"}
        )
        self.published = warehouse.daily_table(
            "gold/published_orders", FACT_ORDERS, "order_ts"
        )

    def stage(self, orders: DataFrame) -> None:
        """Write the rebuilt fact to the staging table, leaving the published table unchanged."""
        self.staged.replace(orders)

    def publish(self) -> None:
        """Audit the staged fact, quarantine failing rows, and only then publish the rest."""
        audited = with_audit_outcome(self.staged.read())
        is_valid = col("outcome") == PUBLISHED
        self.held_back.replace(audited.filter(~is_valid))
        self.published.replace(audited.filter(is_valid))

    def tally(self) -> DataFrame:
        """Return order counts and USD totals by order date and outcome from the written tables."""
        published = self.published.read().withColumn("outcome", lit(PUBLISHED))
        return (
            union_all(published, self.held_back.read())
            .groupBy(to_date("order_ts").alias("date"), "outcome")
            .agg(count("*").alias("orders"), F.sum("total_amount_usd").alias("usd"))
        )
