"""Streaming jobs that watch input directories and update tables in the warehouse at `target`.

With a trigger interval, such as `every="5 minutes"`, a job keeps running; without one, it
processes all available data and stops. Either way it resumes from its checkpoint. `stored_dir`
contains the FX rates and snapshots.
"""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import OPDB_FEED, WEB_EVENTS
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import activity, events, operations, routing
from tillhouse.streaming.runner import read_feed_stream


def stream_feed_ingest(
    spark: SparkSession, dumps_dir: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Route each record in the operational dump files to the table for its type, exactly once."""
    return routing.route_dump_files(dumps_dir, Warehouse(spark, target), every)


def stream_event_facts(
    spark: SparkSession, events_dir: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert events into the fact table, keeping the earliest-timestamped record for each event."""
    web_events = read_feed_stream(spark, events_dir, WEB_EVENTS)
    return events.maintain_event_fact(web_events, Warehouse(spark, target), every)


def stream_late_impact(
    spark: SparkSession, events_dir: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the late-impact mart, retracting counts when an event's date changes."""
    web_events = read_feed_stream(spark, events_dir, WEB_EVENTS)
    return events.maintain_late_impact(web_events, Warehouse(spark, target), every)


def stream_daily_metrics(
    spark: SparkSession,
    events_dir: str,
    opdb_dir: str,
    stored_dir: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the daily metrics mart from the event and order streams."""
    return events.maintain_daily_metrics(
        read_feed_stream(spark, events_dir, WEB_EVENTS),
        read_feed_stream(spark, opdb_dir, OPDB_FEED),
        FeedReader(spark, stored_dir),
        Warehouse(spark, target),
        every,
    )


def stream_dim_customer(
    spark: SparkSession, opdb_dir: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the customer dimension from change records that may arrive out of order."""
    opdb = read_feed_stream(spark, opdb_dir, OPDB_FEED)
    return operations.maintain_customer_dimension(opdb, Warehouse(spark, target), every)


def stream_fact_orders(
    spark: SparkSession,
    opdb_dir: str,
    stored_dir: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the order fact table, whether items arrive before or long after their header."""
    opdb = read_feed_stream(spark, opdb_dir, OPDB_FEED)
    static_feeds = FeedReader(spark, stored_dir)
    return operations.maintain_order_fact(
        opdb, static_feeds, Warehouse(spark, target), every
    )


def stream_category_gmv(
    spark: SparkSession,
    opdb_dir: str,
    stored_dir: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join streamed order headers and items to maintain daily GMV per category."""
    opdb = read_feed_stream(spark, opdb_dir, OPDB_FEED)
    static_feeds = FeedReader(spark, stored_dir)
    return operations.maintain_category_gmv(
        opdb, static_feeds, Warehouse(spark, target), every
    )


def stream_sliding_funnel(
    spark: SparkSession, events_dir: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Monitor the funnel in one-hour windows that slide every fifteen minutes."""
    web_events = read_feed_stream(spark, events_dir, WEB_EVENTS)
    return activity.maintain_sliding_funnel(web_events, Warehouse(spark, target), every)


def stream_sessions(
    spark: SparkSession, events_dir: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize customer events, merging sessions when a late event closes the inactivity gap."""
    web_events = read_feed_stream(spark, events_dir, WEB_EVENTS)
    return activity.maintain_sessions(web_events, Warehouse(spark, target), every)


def stream_abandoned_carts(
    spark: SparkSession,
    events_dir: str,
    target: str,
    every: str | None = None,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Emit abandoned cart alerts, retracting them if a matching purchase arrives late."""
    web_events = read_feed_stream(spark, events_dir, WEB_EVENTS)
    return activity.maintain_cart_alerts(
        web_events, Warehouse(spark, target), every, clock
    )
