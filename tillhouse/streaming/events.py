"""Streaming updates to the event fact tables and daily marts.

Spark's streaming deduplication keeps the first record to arrive, but we need the one with the
earliest timestamp, however late it arrives. Tracking that in the state store would duplicate all
events and require per-key reads and writes. The fact table serves as the state instead: each
micro-batch is deduplicated against the existing rows for its events and upserted exactly once.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.incremental.events import upsert_counted_events, upsert_events
from tillhouse.incremental.marts import refresh_late_impact, refresh_metrics
from tillhouse.models.marts import DAILY_ORDER_TOTALS_SCHEMA, daily_order_totals
from tillhouse.models.orders import order_headers, with_usd_total
from tillhouse.operators.joins import union_all
from tillhouse.schemas import FACT_WEB_EVENTS_V2
from tillhouse.sources.days import get_distinct_days
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.tables import DailyTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_job


def live_event_table(warehouse: Warehouse) -> DailyTable:
    schema = FACT_WEB_EVENTS_V2 | {"deliveries": "bigint"}
    return warehouse.daily_table("silver/live_web_events", schema, "ts")


def maintain_event_fact(
    web_events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per event, with its arrival delay and delivery count."""
    process_batch = partial(upsert_counted_events, live_event_table(warehouse))
    return start_job(
        web_events, warehouse, "event_facts", process_batch, trigger_interval
    )


def maintain_late_impact(
    web_events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `fact_web_events_v2` and the late-impact mart.

    If an event's date changes, both the old and the new partition are refreshed.
    """

    def process_batch(events: DataFrame, batch_id: str) -> None:
        refresh_late_impact(
            warehouse, upsert_events(warehouse.fact_web_events_v2, events, batch_id)
        )

    return start_job(
        web_events, warehouse, "late_impact", process_batch, trigger_interval
    )


def maintain_daily_metrics(
    web_events: DataFrame,
    opdb: DataFrame,
    static_feeds: FeedReader,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `fact_web_events` and the daily metrics mart, using FX rates from `static_feeds`.

    Both streams run in one query, so the mart has a single writer. Streamed orders are added to
    a baseline taken from `fact_orders` when the stream first started.
    """
    subtotals = warehouse.append_table(
        "state/daily_order_subtotals", DAILY_ORDER_TOTALS_SCHEMA
    )
    if not subtotals.has_batch("history"):
        subtotals.append(daily_order_totals(warehouse.fact_orders.read()), "history")
    is_order = col("is_order")
    headers = order_headers(opdb).select(
        "order_ts", "status", "currency", "total_amount"
    )
    combined_stream = union_all(
        web_events.withColumn("is_order", lit(False)),
        headers.withColumn("is_order", lit(True)),
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        orders = with_usd_total(batch_df.filter(is_order), static_feeds.rates)
        subtotals.append(daily_order_totals(orders), batch_id)
        days = get_distinct_days(subtotals.read_batch(batch_id), "date")
        days |= upsert_events(
            warehouse.fact_web_events, batch_df.filter(~is_order), batch_id
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("orders", "gmv_usd"))
        refresh_metrics(
            warehouse, days, subtotals.read().groupBy("date").agg(*sum_exprs)
        )

    return start_job(
        combined_stream, warehouse, "daily_metrics", process_batch, trigger_interval
    )
