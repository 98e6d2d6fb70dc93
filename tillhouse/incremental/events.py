"""Incremental event fact updates. A late duplicate can move an event to an earlier partition."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.models.events import (
    filter_dedup_candidates,
    deduplicate_events,
    event_fact_with_delay,
    is_partition_aligned,
    with_delay,
)
from tillhouse.operators.dedup import find_duplicate_key_hashes, split_unique_rows
from tillhouse.operators.joins import union_all
from tillhouse.schemas import EVENT_FIELDS
from tillhouse.session import materialize, release_materialized
from tillhouse.sources.days import Day, collect_days, date_range
from tillhouse.sources.tables import DailyTable, add_partition_tombstones

EVENT_KEY_COLUMNS = ["event_id"]

# Below this row count, shuffling the batch is faster than scanning it several times.
MIN_SIFTED_COPIES = 100_000


def upsert_events(fact: DailyTable, web_events: DataFrame, batch: str) -> set[Day]:
    """Upsert incoming events into an event fact table, with or without delay columns.

    A duplicate counts as a change only if it takes precedence over the stored row. Returns the
    day partitions that changed events enter or leave; no other partition is written.
    """

    def build_changes(
        copies: DataFrame, key_locations: DataFrame | None = None
    ) -> DataFrame:
        return _resolve_event_conflicts(fact, copies, key_locations).filter(
            col("stored").isNull()
        )

    return _merge_changes(fact, web_events, build_changes, batch)


def upsert_counted_events(
    fact: DailyTable, web_events: DataFrame, batch: str
) -> set[Day]:
    """Like `upsert_events`, but the fact counts `deliveries`, so every incoming row is a change."""

    def build_changes(
        copies: DataFrame, key_locations: DataFrame | None = None
    ) -> DataFrame:
        return _resolve_event_conflicts(
            fact, copies, key_locations, deliveries=F.sum("deliveries")
        )

    return _merge_changes(
        fact, web_events.withColumn("deliveries", lit(1)), build_changes, batch
    )


def rebuild_event_partitions(
    fact: DailyTable, web_events: DataFrame, start_date: date, end_date: date
) -> None:
    """Rebuild the partitions from `start_date` to `end_date` using the full raw event history."""
    candidates = filter_dedup_candidates(web_events, start_date, end_date)
    fact.replace_days(
        event_fact_with_delay(candidates), date_range(start_date, end_date)
    )


def _merge_changes(
    fact: DailyTable,
    web_events: DataFrame,
    build_changes: Callable[..., DataFrame],
    batch: str,
) -> set[Day]:
    """Merge the change set that `build_changes` derives from the incoming events.

    A new event that occurs once in the batch needs no deduplication. In a large batch such events
    are identified by key hash, and the on-time ones are written directly to their partition.
    """
    if web_events.count() < MIN_SIFTED_COPIES:
        return fact.merge(
            build_changes(with_delay(web_events)), EVENT_KEY_COLUMNS, batch
        )

    incoming = with_delay(web_events.withColumn("arrival", col("load_day")))
    # This is the only step that scans the full history, so materialize its small result for reuse.
    key_locations = materialize(fact.locate(incoming, EVENT_KEY_COLUMNS))
    duplicate_hashes = materialize(
        find_duplicate_key_hashes(
            key_locations.select(EVENT_KEY_COLUMNS).union(
                incoming.select(EVENT_KEY_COLUMNS)
            ),
            EVENT_KEY_COLUMNS,
        )
    )
    unique_rows, dedup_candidates = split_unique_rows(
        incoming, EVENT_KEY_COLUMNS, duplicate_hashes
    )
    is_aligned = is_partition_aligned(incoming)
    unaligned_rows = unique_rows.filter(~is_aligned).select(
        *fact.schema, lit(False).alias("deleted")
    )
    changes = union_all(build_changes(dedup_candidates, key_locations), unaligned_rows)
    days = fact.merge(changes, EVENT_KEY_COLUMNS, batch, unique_rows.filter(is_aligned))
    release_materialized(key_locations, duplicate_hashes)
    return days


def _resolve_event_conflicts(
    fact: DailyTable,
    copies: DataFrame,
    key_locations: DataFrame | None,
    **aggregations: Column,
) -> DataFrame:
    """Deduplicate incoming events together with their stored rows and return the change set."""
    delay_columns = [
        name for name in fact.schema if name not in {*EVENT_FIELDS, *aggregations}
    ]
    incoming = copies.select(*fact.schema)
    existing = fact.read_keys_of(incoming, EVENT_KEY_COLUMNS, key_locations).withColumn(
        "stored", lit(True)
    )
    deduplicated = deduplicate_events(
        union_all(existing, incoming),
        *delay_columns,
        "stored",
        stored_days=collect_days(col("ts"), where=col("stored")),
        **aggregations,
    )
    return add_partition_tombstones(deduplicated, "ts", col("stored_days"))
