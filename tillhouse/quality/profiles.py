"""Raw feed profiling: duplicate keys, orphan references, missing days and string statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.models.dimensions import CUSTOMER_SCD, PRODUCT_SCD
from tillhouse.models.events import EVENT_DEDUP_ORDER
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.dedup import split_unique_rows
from tillhouse.operators.joins import union_all
from tillhouse.quality.checks import FRESHNESS_THRESHOLD_DAYS
from tillhouse.sources.feeds import select_records

ORDER_PAYLOAD_COLUMNS = (
    "customer_id",
    "order_timestamp",
    "status",
    "currency",
    "total_amount",
)

# Maps each key column to its (referencing, referenced) pairs of record types.
FOREIGN_KEYS = {
    "order_id": [("item", "order"), ("order", "item")],
    "customer_id": [("order", "customer"), ("event", "customer")],
    "sku": [("item", "product"), ("event", "product")],
}


def profile_duplicate_keys(
    opdb: DataFrame, web_events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return all duplicate business keys. A single variant means the payloads are identical."""
    customers = select_records(opdb, "customers")
    return union_all(
        _profile_feed_duplicates(
            "orders",
            select_records(opdb, "orders"),
            ["order_id"],
            ORDER_PAYLOAD_COLUMNS,
        ),
        _profile_feed_duplicates(
            "customers", customers, ["customer_id", "op_ts"], CUSTOMER_SCD.attributes
        ),
        _profile_feed_duplicates(
            "web_events", web_events, ["event_id"], EVENT_DEDUP_ORDER
        ),
        _profile_feed_duplicates(
            "catalog", catalog, ["sku", "snapshot_date"], PRODUCT_SCD.attributes
        ),
    )


def find_orphan_keys(
    opdb: DataFrame, web_events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each orphan foreign key value with the number of rows that reference it."""
    records_by_type = {
        "order": select_records(opdb, "orders"),
        "item": select_records(opdb, "order_items"),
        "customer": select_records(opdb, "customers"),
        "event": web_events,
        "product": catalog,
    }
    return union_all(
        *(
            _find_orphans_for_key(records_by_type, key, relations)
            for key, relations in FOREIGN_KEYS.items()
        )
    )


def arrival_calendar(
    days_by_feed: dict[str, DataFrame], start_date: date, end_date: date
) -> DataFrame:
    """Return the row count and days since the last delivery for each feed and day.

    Each input DataFrame must contain only the date column of its feed.
    """
    arrivals = []
    for feed, days_df in days_by_feed.items():
        feed_rows = days_df.toDF("date").dropna().withColumn("row_count", lit(1))
        # A zero-count placeholder row keeps an empty feed in the calendar.
        placeholder = days_df.sparkSession.range(1).select(lit(start_date), lit(0))
        arrivals.append(feed_rows.union(placeholder).withColumn("feed", lit(feed)))
    daily_counts = (
        union_all(*arrivals)
        .groupBy("feed", "date")
        .agg(F.sum("row_count").alias("row_count"))
    )

    delivery_day = when(col("row_count") > 0, col("date"))
    running_window = Window.partitionBy("feed").orderBy("date")
    return (
        fill_missing_days(daily_counts, ["feed"], start_date, end_date)
        .withColumn("last_day", F.max(delivery_day).over(running_window))
        .filter(col("date").between(start_date, end_date))
        .withColumn("age_days", datediff("date", "last_day"))
        .withColumn(
            "is_stale",
            col("age_days").isNull() | (col("age_days") > FRESHNESS_THRESHOLD_DAYS),
        )
    )


def profile_text_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for all string columns with one scan and value count per table."""
    frequencies = union_all(
        *(_value_frequencies(name, df) for name, df in tables.items())
    )
    value, frequency = col("value"), col("rows")
    is_empty_or_untrimmed = (value == "") | value.startswith(" ") | value.endswith(" ")
    most_frequent = F.min(when(value.isNotNull(), struct(-frequency, value, frequency)))
    return frequencies.groupBy("table_name", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(when(is_empty_or_untrimmed, frequency).otherwise(0)).alias(
            "untidy_count"
        ),
        count(value).alias("distinct_count"),
        most_frequent["value"].alias("top_value"),
        coalesce(most_frequent["rows"], lit(0)).alias("top_count"),
    )


def _profile_feed_duplicates(
    feed: str, df: DataFrame, keys: Sequence[str], payload_columns: Sequence[str]
) -> DataFrame:
    """Count rows and variants per duplicate key, comparing payloads only if a key hash repeats."""
    _, duplicate_candidates = split_unique_rows(df.dropna(subset=keys), keys)
    variants = duplicate_candidates.groupBy(*keys, *payload_columns).count()
    counts = variants.groupBy(*keys).agg(
        F.sum("count").alias("copies"), count("*").alias("variants")
    )
    version = col(keys[1]) if len(keys) > 1 else lit(None)
    return counts.filter(col("copies") > 1).select(
        lit(feed).alias("feed"),
        col(keys[0]).cast("string").alias("key_value"),
        version.cast("timestamp").alias("version_ts"),
        "copies",
        "variants",
    )


def _find_orphans_for_key(
    records_by_type: dict[str, DataFrame], key: str, relations: list[tuple[str, str]]
) -> DataFrame:
    """Find orphans for all relations without a join by counting key values per record type."""
    record_types = sorted({kind for relation in relations for kind in relation})
    key_values = union_all(
        *(
            records_by_type[kind].select(key, lit(kind).alias("kind"))
            for kind in record_types
        )
    )
    counts = (
        key_values.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in record_types))
    )
    findings = (
        struct(
            lit(f"{source}_{target}").alias("relation"),
            col(key).cast("string").alias("missing_value"),
            when(col(target) == 0, col(source)).alias("row_count"),
        )
        for source, target in relations
    )
    return counts.select(inline(array(*findings))).filter(col("row_count") > 0)


def _value_frequencies(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    unpivoted = df.unpivot([], string_columns, "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("rows"))
    # Zero-count placeholder rows keep the columns of an empty table in the profile.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(string_columns)).alias("column_name"), lit(0).alias("rows")
    )
    return union_all(counts, placeholders).withColumn("table_name", lit(table_name))
