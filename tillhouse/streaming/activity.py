"""Streaming clickstream analytics: sliding-window funnel, sessions and abandoned carts.

These jobs only deduplicate exact duplicates; a redelivery with a different timestamp is counted
separately at that timestamp. No watermark is set, so late data always updates the stored results.
"""

from collections.abc import Collection, Iterator
from datetime import date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import funnel
from tillhouse.functions.funnel import ADD_TO_CART, PURCHASE, is_event
from tillhouse.functions.time import to_utc, timestamp_lit, time_bucket
from tillhouse.incremental.totals import increment_totals
from tillhouse.models.events import SESSION_GAP
from tillhouse.operators.asof import with_nearest_neighbours
from tillhouse.operators.joins import union_all, null_safe_semi_join
from tillhouse.operators.sequence import sessionize_spans
from tillhouse.sources.days import get_distinct_days
from tillhouse.sources.tables import DailyTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import deduplicate_stream, start_job

SLIDING_FUNNEL = (
    {"window_start": "timestamp"}
    | dict.fromkeys(funnel.FUNNEL_STAGES.values(), "bigint")
    | {"conversion_rate": "double"}
)
SESSIONS = {
    "customer_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "events": "bigint",
    "purchases": "bigint",
}
CART_ALERTS = {
    "event_id": "string",
    "customer_id": "string",
    "cart_ts": "timestamp",
    "deadline": "timestamp",
}
PURCHASE_TIMES = {"customer_id": "string", "ts": "timestamp"}

CART_ABANDONMENT_TIMEOUT = timedelta(hours=1)
ONE_DAY = timedelta(days=1)


def sliding_funnel_table(warehouse: Warehouse) -> DailyTable:
    return warehouse.daily_table("gold/sliding_funnel", SLIDING_FUNNEL, "window_start")


def session_table(warehouse: Warehouse) -> DailyTable:
    """Return the session table, partitioned by end date so a batch can prune earlier sessions."""
    return warehouse.daily_table("gold/live_sessions", SESSIONS, "session_end")


def cart_alert_table(warehouse: Warehouse) -> DailyTable:
    return warehouse.daily_table("gold/cart_alerts", CART_ALERTS, "cart_ts")


def maintain_sliding_funnel(
    web_events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain funnel stage counts over one-hour windows that slide every 15 minutes."""
    table = sliding_funnel_table(warehouse)
    keys = ["window_start"]

    def process_batch(events: DataFrame, batch_id: str) -> None:
        window_start = window("ts", "1 hour", "15 minutes")["start"].alias(
            "window_start"
        )
        deltas = (
            events.select(window_start, "event")
            .groupBy(*keys)
            .agg(*funnel.stage_counts())
        )
        existing = table.read_days(_with_previous_days(get_distinct_days(events, "ts")))
        updates = increment_totals(existing, deltas, keys).withColumns(
            funnel.funnel_rates()
        )
        table.merge(updates, keys, batch_id)

    valid_events = web_events.select("event_id", "ts", "event").dropna(
        subset=["event_id", "ts"]
    )
    new_events = deduplicate_stream(valid_events).drop("event_id")
    return start_job(
        new_events, warehouse, "sliding_funnel", process_batch, trigger_interval
    )


def maintain_sessions(
    web_events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per session, replacing sessions that new or late events extend or merge."""
    table = session_table(warehouse)

    def process_batch(events: DataFrame, batch_id: str) -> None:
        if days := get_distinct_days(events, "ts"):
            changes = _compute_session_changes(
                _read_candidate_sessions(table, days), events
            )
            table.merge(changes, ["customer_id", "session_start"], batch_id)

    new_events = deduplicate_stream(_drop_null_keys(web_events)).drop("event_id")
    return start_job(new_events, warehouse, "sessions", process_batch, trigger_interval)


def maintain_cart_alerts(
    web_events: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Maintain an alert for each add-to-cart event with no purchase in the following hour.

    Open carts are held in a state table and trigger an alert once `clock` (default: the current
    time) passes their deadline. The alert is retracted if a matching purchase arrives late.
    """
    carts = _open_cart_table(warehouse)
    purchases = warehouse.append_table("state/purchase_times", PURCHASE_TIMES)

    def process_batch(events: DataFrame, batch_id: str) -> None:
        changed_days = set()
        if days := get_distinct_days(events, "ts"):
            purchases.append(events.filter(is_event(PURCHASE)), batch_id)
            in_range = col("ts").between(
                timestamp_lit(min(days)), timestamp_lit(max(days)) + 2 * ONE_DAY
            )
            open_carts = carts.read_days(_with_previous_days(days))
            changes = _compute_alert_changes(
                open_carts, events, purchases.read().filter(in_range)
            )
            changed_days = carts.merge(
                changes, ["event_id", "customer_id", "cart_ts"], batch_id
            )
        emit_due_alerts(warehouse, clock, changed_days)

    # No batch runs if there are no new files, but deadlines may have passed since the last run.
    carts.finish_interrupted()
    emit_due_alerts(warehouse, clock)
    events = _drop_null_keys(web_events).filter(is_event(ADD_TO_CART, PURCHASE))
    return start_job(
        events, warehouse, "abandoned_carts", process_batch, trigger_interval
    )


def emit_due_alerts(
    warehouse: Warehouse,
    clock: datetime | None = None,
    changed_days: Collection[date] = (),
) -> None:
    """Refresh the alert table as of `clock` (default: now). Runs at the end of each micro-batch."""
    carts = _open_cart_table(warehouse)
    alerts = cart_alert_table(warehouse)
    # Carts expire in time order, so partitions before the latest alert have no pending carts.
    last_alert_day = max(alerts.days(), default=date.min)
    days = {*changed_days, *(day for day in carts.days() if day >= last_alert_day)}
    is_due = col("deadline") < timestamp_lit(to_utc(clock))
    alerts.replace_days(carts.read_days(days).filter(is_due), days)


def _open_cart_table(warehouse: Warehouse) -> DailyTable:
    return warehouse.daily_table("state/unbought_carts", CART_ALERTS, "cart_ts")


def _read_candidate_sessions(table: DailyTable, days: set[date]) -> DataFrame:
    """Read the existing sessions that an event on any of `days` could belong to.

    Predicate pushdown skips the days in between using file statistics, without reading their rows.
    """
    gap_interval = f"INTERVAL {SESSION_GAP.total_seconds():.0f} SECONDS"
    overlap_predicates = (
        f"session_end > TIMESTAMP '{first_day}' - {gap_interval}"
        f" AND session_start < TIMESTAMP '{last_day}' + INTERVAL 1 DAY + {gap_interval}"
        for first_day, last_day in _consecutive_day_ranges(days)
    )
    return table.read_since(min(_with_previous_days(days))).filter(
        " OR ".join(overlap_predicates)
    )


def _consecutive_day_ranges(days: set[date]) -> Iterator[tuple[date, date]]:
    """Yield the first and last day of each range of consecutive days."""
    for _, group in groupby(
        enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0]
    ):
        consecutive_days = [day for _, day in group]
        yield consecutive_days[0], consecutive_days[-1]


def _with_previous_days(days: set[date]) -> set[date]:
    """Return `days` plus the day before each, which an event just after midnight can affect."""
    return days | {day - ONE_DAY for day in days if day > date.min}


def _drop_null_keys(web_events: DataFrame) -> DataFrame:
    keys = ["event_id", "customer_id", "ts"]
    return web_events.dropna(subset=keys).select(*keys, "event")


def _compute_session_changes(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Return upserts for new or extended sessions and deletes for the sessions they replace."""
    new_spans = events.groupBy(
        "customer_id", time_bucket("ts", SESSION_GAP).alias("slot")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("events"),
        count_if(is_event(PURCHASE)).alias("purchases"),
    )
    renames = {"session_start": "first_ts", "session_end": "last_ts"}
    old_spans = null_safe_semi_join(
        existing, events, ["customer_id"]
    ).withColumnsRenamed(renames)

    def build_change(start_col: str, end_col: str, deleted: bool) -> Column:
        bounds = col(start_col).alias("session_start"), col(end_col).alias(
            "session_end"
        )
        return struct(*bounds, lit(deleted).alias("deleted"))

    # Existing sessions are at least SESSION_GAP apart, so the time range bounds this list's size.
    is_new = col("slot").isNotNull()
    deletes = collect_list(
        when(~is_new, build_change("first_ts", "last_ts", deleted=True))
    )
    changed_sessions = (
        sessionize_spans(union_all(old_spans, new_spans), "customer_id", SESSION_GAP)
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            bool_or(is_new).alias("has_changed"),
            deletes.alias("absorbed"),
        )
        .filter("has_changed")
    )
    changes = array_append(
        "absorbed", build_change("session_start", "session_end", deleted=False)
    )
    return changed_sessions.select(
        "customer_id", "events", "purchases", inline(changes)
    )


def _compute_alert_changes(
    open_carts: DataFrame, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return inserts for new carts with no purchase and deletes for open carts that now have one."""
    new_carts = events.filter(is_event(ADD_TO_CART)).withColumnRenamed("ts", "cart_ts")
    carts = (
        union_all(open_carts, new_carts)
        .groupBy("event_id", "customer_id", "cart_ts")
        .agg((count("deadline") > 0).alias("is_stored"))
    )
    joined = with_nearest_neighbours(
        carts,
        purchases.distinct(),
        "customer_id",
        "cart_ts",
        "ts",
        CART_ABANDONMENT_TIMEOUT,
    )
    is_purchased = col("after").isNotNull()
    return joined.filter(is_purchased == col("is_stored")).withColumns(
        {"deadline": col("cart_ts") + CART_ABANDONMENT_TIMEOUT, "deleted": is_purchased}
    )
