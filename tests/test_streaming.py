"""Streaming jobs handle late-arriving rows and restart without data loss or duplicates.

Each replay scenario has two input batches. The job fails right after its first write for the
second batch, before Spark commits the batch to the checkpoint, and is then restarted.
"""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    parse_ts,
    make_customer_change,
    list_data_files,
    day,
    write_parquet_file,
    write_text_file,
    event,
    header,
    item,
    make_fx_rate,
    make_snapshot,
    write_feeds,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tillhouse.models import jobs as models
from tillhouse.schemas import OPDB_FEED, WEB_EVENTS
from tillhouse.sources.tables import AppendTable, DailyTable
from tillhouse.streaming import activity, events, jobs, operations, routing
from tillhouse.streaming.runner import LostCheckpointError, read_feed_stream

PARTITION_CHANGE_BATCHES = (
    [event("e1", "purchase", "03-04 20:00", "03-04")] * 2,
    [event("e1", "purchase", "03-03 08:00", "03-05")],
)
EARLY_AND_LATE_ITEM_BATCHES = (
    [
        header(1, "C1", "03-01", "paid", "EUR", "9"),
        item(1, "A", 1, "3"),
        item(2, "Z", 1, "7"),
    ],
    [header(2, "C1", "03-03", "paid", "USD", "7"), item(1, "A", 2, "3")],
)


@pytest.fixture
def stored_dir(tmp_path):
    rates = [make_fx_rate("03-01", "2")]
    catalog = [make_snapshot("A", "toys", "1", "03-01")]
    return write_feeds(tmp_path / "stored", fx_rates=rates, catalog_snapshots=catalog)


@pytest.fixture
def stop_and_resume(monkeypatch):
    def run(start_query, table_class=DailyTable, method_name="_complete"):
        original_write = getattr(table_class, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(table_class, method_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def replay(spark, tmp_path, warehouse, stop_and_resume):
    def run(job, schema, batches, *extra_dirs):
        feed_dir = tmp_path / "feed"

        def start_query():
            return job(spark, str(feed_dir), *extra_dirs, warehouse.root)

        write_parquet_file(feed_dir, schema, batches[0])
        start_query().awaitTermination()
        write_parquet_file(feed_dir, schema, batches[1])
        stop_and_resume(start_query)

    return run


def test_dump_records_are_routed_exactly_once(
    spark, tmp_path, warehouse, stop_and_resume
):
    record_kinds = ["customers", "customers", "order_items", "refunds"]
    # The last two lines simulate corrupt input.
    lines = [json.dumps({"table": kind, "quantity": 2}) for kind in record_kinds] + [
        " ",
        " {cut",
    ]
    write_text_file(tmp_path / "dumps" / "a.jsonl", lines)

    def start_query():
        return jobs.stream_feed_ingest(spark, str(tmp_path / "dumps"), warehouse.root)

    stop_and_resume(start_query, AppendTable, "append")
    counts = routing.count_routed_rows(warehouse).drop("file_name")
    assert_rows_equal(counts, [("customers", 2), ("order_items", 1), ("quarantine", 2)])
    rejected_df = (
        routing.routed_tables(warehouse)["quarantine"]
        .read()
        .select("raw_line", "reason")
    )
    assert_rows_equal(
        rejected_df, [(lines[3], "unknown_kind"), (" {cut", "not_object")]
    )


def test_duplicate_with_earlier_timestamp_replaces_stored_event(replay, warehouse):
    replay(jobs.stream_event_facts, WEB_EVENTS, PARTITION_CHANGE_BATCHES)
    fact = events.live_event_table(warehouse).read()
    assert_rows_equal(
        fact.select("ts", "delay_h", "deliveries"), [(parse_ts("03-03 08:00"), 63, 3)]
    )


def test_moved_event_is_retracted_from_old_late_impact_partition(replay, warehouse):
    replay(jobs.stream_late_impact, WEB_EVENTS, PARTITION_CHANGE_BATCHES)
    assert_rows_equal(
        warehouse.gold_daily_late_impact.read(), [(day("03-03"), 1, 1, 1, 1, 1.0, 1.0)]
    )


def test_duplicate_event_does_not_rewrite_files(spark, tmp_path, warehouse):
    files_per_run = []
    for _ in range(2):
        write_parquet_file(tmp_path / "feed", WEB_EVENTS, PARTITION_CHANGE_BATCHES[0])
        jobs.stream_late_impact(
            spark, str(tmp_path / "feed"), warehouse.root
        ).awaitTermination()
        files_per_run.append(list_data_files(warehouse.fact_web_events_v2))
    assert files_per_run[0] and files_per_run[0] == files_per_run[1]


def test_backlog_is_processed_in_micro_batches_with_shared_state(
    spark, tmp_path, warehouse
):
    for i in range(3):
        views = [
            event(event_id, "page_view", "03-01 10:00")
            for event_id in ("again", str(i))
        ]
        write_parquet_file(tmp_path / "feed", WEB_EVENTS, views)
    stream_df = read_feed_stream(
        spark, str(tmp_path / "feed"), WEB_EVENTS, max_batch_bytes=1
    )
    query = activity.maintain_sessions(stream_df, warehouse)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_rows_equal(activity.session_table(warehouse).read().select("events"), [(4,)])


def test_daily_metrics_include_orders_once_their_day_has_an_event(
    replay, warehouse, tmp_path, stored_dir
):
    write_parquet_file(tmp_path / "opdb", OPDB_FEED, EARLY_AND_LATE_ITEM_BATCHES[1])
    replay(
        jobs.stream_daily_metrics,
        WEB_EVENTS,
        PARTITION_CHANGE_BATCHES,
        str(tmp_path / "opdb"),
        stored_dir,
    )
    assert_rows_equal(
        warehouse.gold_daily_metrics.read(), [(day("03-03"), 1, 7, 7.0, None, None)]
    )


def test_backdated_version_does_not_become_current(replay, warehouse):
    batches = [
        [make_customer_change("C1", "active", "FR", f"03-0{day_num} 00:00")]
        for day_num in (5, 1)
    ]
    replay(jobs.stream_dim_customer, OPDB_FEED, batches)
    expired_df = warehouse.dim_customer.read().filter("NOT is_current")
    assert_rows_equal(
        expired_df.select("valid_from", "valid_to"),
        [(parse_ts("03-01"), parse_ts("03-04 23:59:59"))],
    )


def test_items_arriving_before_or_after_header_are_counted(
    replay, warehouse, stored_dir
):
    replay(jobs.stream_fact_orders, OPDB_FEED, EARLY_AND_LATE_ITEM_BATCHES, stored_dir)
    fact = warehouse.fact_orders.read().select(
        "order_id", "item_count", "total_amount_usd"
    )
    assert_rows_equal(fact, [(1, 2, 18), (2, 1, 7)])


def test_category_totals_count_each_line_item_once(replay, warehouse, stored_dir):
    replay(jobs.stream_category_gmv, OPDB_FEED, EARLY_AND_LATE_ITEM_BATCHES, stored_dir)
    totals = operations.category_gmv_table(warehouse).read()
    assert_rows_equal(
        totals, [(day("03-01"), "toys", 2, 18), (day("03-03"), "unknown", 1, 7)]
    )


def test_late_event_updates_old_windows_and_duplicate_is_ignored(replay, warehouse):
    view = event("e1", "page_view", "03-01 10:00")
    later_event = event("e2", "search", "04-20 10:00")
    batches = [[view, later_event], [view, event("e3", "purchase", "03-01 10:45")]]
    replay(jobs.stream_sliding_funnel, WEB_EVENTS, batches)
    windows = activity.sliding_funnel_table(warehouse).read()
    assert windows.count() == 11
    assert_rows_equal(
        windows.filter("conversion_rate > 0"),
        [(parse_ts("03-01 10:00"), 1, 0, 0, 1, 1.0)],
    )


def test_late_event_merges_two_sessions_across_midnight(replay, warehouse):
    times = ["03-01 23:40", "03-02 00:20", "03-02 00:50"]
    views = [event(time, "page_view", time) for time in times]
    batches = [views, [views[0], event("bridge", "purchase", "03-02 00:05")]]
    replay(jobs.stream_sessions, WEB_EVENTS, batches)
    expected = [
        ("C1", parse_ts(times[0]), parse_ts(times[1]), 3, 1),
        ("C1", parse_ts(times[2]), parse_ts(times[2]), 1, 0),
    ]
    assert_rows_equal(activity.session_table(warehouse).read(), expected)


def test_late_purchase_retracts_cart_alerts_from_preceding_hour(replay, warehouse):
    times = ["03-01 23:29:59", "03-01 23:30:00", "03-09 10:00:00"]
    cart_events = [event(time, "add_to_cart", time) for time in times]
    purchase = event("late", "purchase", "03-02 00:30")
    job = partial(jobs.stream_abandoned_carts, clock=parse_ts("03-09 11:00"))
    replay(job, WEB_EVENTS, [cart_events, [purchase]])
    alerts = activity.cart_alert_table(warehouse)
    assert_rows_equal(alerts.read().select("event_id"), [(times[0],)])
    activity.emit_due_alerts(warehouse, parse_ts("03-09 11:00:01"))
    assert alerts.read().count() == 2


def test_streaming_into_existing_warehouse_matches_full_rebuild(
    spark, tmp_path, warehouse
):
    old_events = [
        event(event_id, "page_view", "03-02 10:00", "03-02")
        for event_id in ("stays", "moves")
    ]
    new_events = [
        event("stays", "page_view", "03-03 10:00", "03-04"),
        event("moves", "page_view", "03-01 10:00", "03-04"),
        event("new", "purchase", "03-02 11:00", "03-04"),
    ]
    old_order, new_order = (
        header(n, "C1", "03-02", "paid", "USD", "100") for n in (1, 2)
    )
    history_dir = write_feeds(
        tmp_path / "history", web_events=old_events, opdb_feed=[old_order]
    )
    full_data_dir = write_feeds(
        tmp_path / "all",
        web_events=old_events + new_events,
        opdb_feed=[old_order, new_order],
    )
    events_dir = tmp_path / "events"
    opdb_dir = tmp_path / "opdb"
    root = warehouse.root
    write_parquet_file(events_dir, WEB_EVENTS, new_events)
    write_parquet_file(opdb_dir, OPDB_FEED, [new_order])

    models.gold_daily_metrics(spark, history_dir, root)
    models.gold_daily_late_impact(spark, history_dir, root)
    queries = [
        jobs.stream_daily_metrics(
            spark, str(events_dir), str(opdb_dir), history_dir, root
        ),
        jobs.stream_late_impact(spark, str(events_dir), root),
    ]
    for query, mart_name in zip(
        queries, ("gold_daily_metrics", "gold_daily_late_impact"), strict=True
    ):
        query.awaitTermination()
        rebuilt_df = getattr(models, mart_name)(spark, full_data_dir)
        assert_rows_equal(
            getattr(warehouse, mart_name).read(), collect_sorted_rows(rebuilt_df)
        )


def test_restart_with_lost_checkpoint_raises(spark, tmp_path, warehouse):
    write_parquet_file(
        tmp_path / "feed",
        OPDB_FEED,
        [make_customer_change("C1", "active", "FR", "03-01 00:00")],
    )
    jobs.stream_dim_customer(
        spark, str(tmp_path / "feed"), warehouse.root
    ).awaitTermination()
    Path(warehouse.path("streams")).rename(tmp_path / "mislaid")
    with pytest.raises(LostCheckpointError):
        jobs.stream_dim_customer(spark, str(tmp_path / "feed"), warehouse.root)


@pytest.mark.parametrize("job", ["event_facts", "late_impact", "daily_metrics"])
def test_events_are_not_duplicated_in_state_store(
    spark, tmp_path, warehouse, stored_dir, job
):
    write_parquet_file(tmp_path / "feed", WEB_EVENTS, PARTITION_CHANGE_BATCHES[0])
    write_parquet_file(tmp_path / "opdb", OPDB_FEED, [])
    extra_dirs = [str(tmp_path / "opdb"), stored_dir] if job == "daily_metrics" else []
    query = getattr(jobs, f"stream_{job}")(
        spark, str(tmp_path / "feed"), *extra_dirs, warehouse.root
    )
    query.awaitTermination()
    assert [
        (progress.numInputRows, progress.stateOperators)
        for progress in query.recentProgress
    ] == [(2, [])]
