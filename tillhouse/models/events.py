"""Web event fact tables, deduplicated to one row per `event_id`.

The record with the earliest `ts` is kept even if it arrives last, so a late-arriving duplicate can
move an event to an earlier day. Late or incomplete records are not filtered out. All rows with a
null ID are treated as duplicates of a single event.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_diff

from tillhouse.functions.time import end_of_day, timestamp_lit
from tillhouse.models.dimensions import with_product_asof
from tillhouse.operators.asof import asof_join
from tillhouse.operators.dedup import deduplicate_by_min, split_unique_rows
from tillhouse.operators.joins import bloom_filter_by_keys, union_all
from tillhouse.sources.days import to_partition_day
from tillhouse.sources.tables import can_skip_shuffle

EVENT_DEDUP_ORDER = ("ts", "customer_id", "event", "sku", "device")
LATE_AFTER_HOURS = 6

# An inactivity gap of at least this length ends a customer's session.
SESSION_GAP = timedelta(minutes=30)


def deduplicate_events(
    copies: DataFrame, *tie_breakers: str, **aggregates: Column
) -> DataFrame:
    """Keep the first record per event by `EVENT_DEDUP_ORDER`, then `tie_breakers` (nulls last)."""
    order = [*EVENT_DEDUP_ORDER, *tie_breakers]
    return deduplicate_by_min(
        copies, ["event_id"], order, nulls_last=tie_breakers, **aggregates
    )


def filter_dedup_candidates(
    web_events: DataFrame, start: datetime | date, last_day: date | None = None
) -> DataFrame:
    """Return the records needed to deduplicate events from `start` through the end of `last_day`.

    Later records are never kept by deduplication, so they are not read. Earlier records and those
    with a null `ts` move their event out of the range. They are reduced to `event_id`, which still
    sorts first, and Bloom-filtered to the IDs likely to have a duplicate within the range.
    """
    ts = col("ts")
    in_range = web_events.filter(ts >= timestamp_lit(start))
    if last_day is not None:
        in_range = in_range.filter(ts < timestamp_lit(last_day) + timedelta(days=1))
    earlier_ids = web_events.filter(ts.isNull() | (ts < timestamp_lit(start))).select(
        "event_id"
    )
    return union_all(
        in_range, bloom_filter_by_keys(earlier_ids, in_range, ["event_id"])
    )


def event_fact(web_events: DataFrame) -> DataFrame:
    """Build the event fact from the earliest record of each event."""
    return deduplicate_events(web_events)


def event_fact_with_delay(web_events: DataFrame) -> DataFrame:
    """Build the same events as `event_fact`, adding each one's first arrival time and delay."""
    return with_delay(deduplicate_events(web_events, "load_day"))


def build_fact_with_selective_dedup(
    build_fact: Callable[[DataFrame], DataFrame], web_events: DataFrame
) -> DataFrame:
    """Build either event fact with `build_fact`, shuffling only events that may have duplicates.

    This scans the source three times but avoids most of the shuffle and sort.
    """
    unique_events, dedup_candidates = split_unique_events(web_events)
    deduplicated = build_fact(dedup_candidates)
    return deduplicated.union(unique_events.select(deduplicated.columns))


def split_fact_for_write(
    build_fact: Callable[[DataFrame], DataFrame],
    web_events: DataFrame,
    duplicate_hashes: DataFrame | None = None,
    is_aligned: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split an event fact into (rows to shuffle, partition-aligned rows) for `DailyTable.replace`.

    Together they equal the output of `build_fact_with_selective_dedup`. A unique event that arrived
    on its event date is written straight to that partition without a shuffle. The arrival date is
    the bronze table's `arrival` partition column, falling back to `load_day`.

    Facts built from the same source can share two scans: pass `find_duplicate_key_hashes` of the
    event IDs as `duplicate_hashes`, and the result of `is_partition_aligned` as `is_aligned`.
    """
    if "arrival" not in web_events.columns:
        web_events = web_events.withColumn("arrival", col("load_day"))
    if is_aligned is None:
        is_aligned = is_partition_aligned(web_events)
    unique_events, dedup_candidates = split_unique_events(web_events, duplicate_hashes)
    deduplicated = build_fact(dedup_candidates)
    unaligned, aligned = (
        unique_events.filter(cond).select(deduplicated.columns)
        for cond in (~is_aligned, is_aligned)
    )
    return deduplicated.union(unaligned), aligned


def split_unique_events(
    web_events: DataFrame, duplicate_hashes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split records into unique events (with their delay, if available) and possible duplicates."""
    unique_events, dedup_candidates = split_unique_rows(
        web_events, ["event_id"], duplicate_hashes
    )
    return (
        with_delay(unique_events)
        if "load_day" in unique_events.columns
        else unique_events
    ), dedup_candidates


def is_partition_aligned(copies: DataFrame) -> Column:
    """Return whether a record can be written to its `ts` date partition without a shuffle.

    True if that date matches its `arrival` date and `copies` is already clustered by `arrival`.
    """
    arrived_same_day = (
        col("arrival").try_cast("date").eqNullSafe(to_partition_day("ts"))
    )
    return arrived_same_day & lit(can_skip_shuffle(copies, ["arrival"]))


def with_delay(events: DataFrame) -> DataFrame:
    """Replace `load_day` with `load_ts` (end of that day) and `delay_h` (delay in whole hours)."""
    return (
        events.withColumn("load_ts", end_of_day("load_day"))
        .withColumn("delay_h", timestamp_diff("HOUR", "ts", "load_ts"))
        .drop("load_day")
    )


def is_late(threshold_h: int = LATE_AFTER_HOURS) -> Column:
    """Return whether the delay exceeds the threshold, or null (never counted) if it is unknown.

    Arrival time has daily granularity, so with a six-hour threshold any event before 17:00 is late.
    """
    return col("delay_h") > threshold_h


def filter_customer_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `customer_id` and `ts`."""
    return events.filter(col("customer_id").isNotNull() & col("ts").isNotNull())


def enrich_events(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add customer attributes as of the event time and product attributes as of the event date."""
    # Events are already unique, so as-of join them directly instead of resolving distinct keys first.
    versions = customers.withColumnRenamed("status", "customer_status")
    facts = events.select("event_id", "ts", "customer_id", "event", "sku")
    enriched = asof_join(
        facts, versions, "customer_id", "ts", ["customer_status", "country"]
    )
    return with_product_asof(enriched, products, "ts", ["category", "active_flag"])
