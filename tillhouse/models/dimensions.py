"""Customer and product SCD Type 2 dimensions, with point-in-time lookups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    date_format,
    get,
    inline,
    lag,
    lead,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.asof import asof_join, asof_join_daily, asof_join_daily_totals
from tillhouse.operators.history import ScdType2
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import DIM_PRODUCT, MONEY_TYPE
from tillhouse.sources.feeds import select_records

CUSTOMER_SCD = ScdType2("customer_id", ("status", "country"))
PRODUCT_SCD = ScdType2("sku", ("title", "category", "unit_cost", "active_flag"))

UNKNOWN = "unknown"


def customer_versions(opdb: DataFrame) -> DataFrame:
    """Return one row per customer and change timestamp from the operational feed's change log."""
    return CUSTOMER_SCD.versions(select_records(opdb, "customers"), "op_ts")


def product_versions(catalog: DataFrame) -> DataFrame:
    """Return one row per SKU and snapshot date."""
    return PRODUCT_SCD.versions(catalog, "snapshot_date")


def product_versions_since(catalog: DataFrame, start_date: date) -> DataFrame:
    """Return only the product versions needed for as-of lookups on or after `start_date`."""
    is_on_or_before_start = col("snapshot_date") <= start_date
    initial_versions = PRODUCT_SCD.latest(
        catalog.filter(is_on_or_before_start), "snapshot_date"
    )
    return initial_versions.unionByName(
        product_versions(catalog.filter(~is_on_or_before_start))
    )


def customer_dimension(opdb: DataFrame) -> DataFrame:
    """Build the customer dimension, with each version valid until one second before the next."""
    return CUSTOMER_SCD.intervals(customer_versions(opdb))


def product_dimension(catalog: DataFrame) -> DataFrame:
    """Build the product dimension, with each SKU snapshot valid until the day before the next.

    A missing snapshot extends the previous version, and a SKU removed from the catalog stays current.
    """
    return PRODUCT_SCD.intervals(product_versions(catalog))


def with_valid_to_as_text(dimension: DataFrame) -> DataFrame:
    """Format `valid_to` as a string for export; pandas cannot hold a timestamp in the year 9999."""
    return dimension.withColumn(
        "valid_to", date_format("valid_to", "yyyy-MM-dd HH:mm:ss")
    )


def compact_product_versions(products: DataFrame) -> DataFrame:
    """Build the product dimension with one version per attribute change and its snapshot count."""
    intervals = PRODUCT_SCD.intervals(PRODUCT_SCD.compact(products))
    return intervals.select(*DIM_PRODUCT, "snapshots")


def diff_product_snapshots(products: DataFrame) -> DataFrame:
    """Return the SKUs added, removed or changed between consecutive catalog snapshots."""
    days = products.agg(sort_array(collect_set("valid_from")).alias("days"))
    catalog_days = days.select(
        "days", posexplode("days").alias("position", "valid_from")
    ).select(
        "valid_from",
        get("days", col("position") - 1).alias("previous_day"),
        get("days", col("position") + 1).alias("next_day"),
    )

    sku_window = Window.partitionBy("sku").orderBy("valid_from")
    prev_version = lag(struct("valid_from", *PRODUCT_SCD.attributes)).over(sku_window)
    # Safe to broadcast: one row per snapshot date, regardless of catalog size.
    compared = products.join(broadcast(catalog_days), "valid_from").withColumns(
        {
            "old": when(
                prev_version["valid_from"] == col("previous_day"), prev_version
            ),
            "stays": lead("valid_from").over(sku_window).eqNullSafe(col("next_day")),
        }
    )

    field_diffs = (
        when(~col(name).eqNullSafe(col(f"old.{name}")), name)
        for name in PRODUCT_SCD.attributes
    )
    changed_fields = nullif(concat_ws(",", *field_diffs), lit(""))
    is_added = col("previous_day").isNotNull() & col("old").isNull()
    upsert_record = _change_struct(
        "valid_from",
        when(is_added, "added").when(changed_fields.isNotNull(), "changed"),
        changed_fields=when(~is_added, changed_fields),
        old_cost=col("old.unit_cost"),
        new_cost=col("unit_cost"),
    )
    delete_record = _change_struct(
        "next_day",
        when(~col("stays"), "removed"),
        changed_fields=lit(None).cast("string"),
        old_cost=col("unit_cost"),
        new_cost=lit(None).cast(MONEY_TYPE),
    )
    changes = array(when(col("previous_day").isNotNull(), upsert_record), delete_record)
    return compared.select(inline(changes)).filter(col("change_type").isNotNull())


def coalesce_unknown(col_name: str) -> Column:
    """Replace nulls with 'unknown' for reporting, merging them with existing 'unknown' values."""
    return coalesce(col_name, lit(UNKNOWN)).alias(col_name)


def with_daily_category(
    totals: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add the reporting category as of `date` to rows aggregated by `sku` and `date`."""
    joined = asof_join_daily_totals(
        totals, products, "sku", "date", ["category", *extra_columns]
    )
    return joined.withColumn("category", coalesce_unknown("category"))


def with_product_asof(
    facts: DataFrame, products: DataFrame, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add product `columns` from the SKU's latest snapshot on or before the date of `time_col`."""
    return asof_join_daily(facts, products, "sku", time_col, columns)


def with_customer_asof(
    facts: DataFrame, customers: DataFrame, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add customer `columns` to each fact as of the timestamp in `time_col`.

    The dimension's `status` is exposed as `customer_status`. Each distinct customer and timestamp
    is resolved once and joined back, so heavily duplicated facts do not inflate the sort.
    """
    lookup_keys = facts.select("customer_id", time_col).dropna().distinct()
    versions = customers.withColumnRenamed("status", "customer_status")
    resolved = asof_join(lookup_keys, versions, "customer_id", time_col, columns)
    return lookup_join(facts, resolved, ["customer_id", time_col])


def _change_struct(
    date_col: str, change_type: Column, **extra_fields: Column
) -> Column:
    return struct(
        col(date_col).alias("snapshot_date"),
        "sku",
        change_type.alias("change_type"),
        *(value.alias(name) for name, value in extra_fields.items()),
    )
