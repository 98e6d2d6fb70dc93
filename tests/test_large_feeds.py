"""Check that deduplicating a large feed does not sort or shuffle events that have no duplicates."""

import json

from tests.building import day, event, write_feeds
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.large_feeds import FULL_SHUFFLE_BYTES, SINGLES
from tests.workload import workload
from tillhouse.incremental.events import upsert_counted_events
from tillhouse.models import events, marts
from tillhouse.models import jobs as models
from tillhouse.plans.build import load_bronze
from tillhouse.plans.changes import DayChangeTracker
from tillhouse.plans.update import update_warehouse
from tillhouse.quality.jobs import duplicate_key_report
from tillhouse.reports import jobs as reports
from tillhouse.schemas import OPDB_FEED, WEB_EVENTS
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.tables import DailyTable
from tillhouse.streaming import events as streams
from tillhouse.streaming.runner import read_feed_stream


def make_feed_stream(df, path, schema):
    df.write.parquet(str(path))
    return read_feed_stream(df.sparkSession, str(path), schema)


def test_metrics_stream_writes_new_events_without_full_shuffle(
    spark, large_feeds, warehouse, tmp_path
):
    events_stream = make_feed_stream(
        large_feeds.web_events, tmp_path / "events", WEB_EVENTS
    )
    opdb_stream = make_feed_stream(large_feeds.opdb, tmp_path / "opdb", OPDB_FEED)
    with workload(spark) as stats:
        streams.maintain_daily_metrics(
            events_stream, opdb_stream, large_feeds, warehouse
        ).awaitTermination()
    assert stats.shuffled_bytes < FULL_SHUFFLE_BYTES / 4
    fact_df = events.event_fact(large_feeds.web_events)
    metrics_df = marts.daily_metrics(
        fact_df, marts.daily_order_totals(warehouse.fact_orders.read())
    )
    assert_rows_equal(warehouse.fact_web_events.read(), collect_sorted_rows(fact_df))
    assert_rows_equal(
        warehouse.gold_daily_metrics.read(), collect_sorted_rows(metrics_df)
    )


def test_upsert_deduplicates_large_batch_against_stored_events(
    spark, large_feeds, warehouse, tmp_path
):
    next_batch = [
        event("moved", "purchase", "03-02 09:00", "03-02"),
        event("on_a_rewritten_day", "page_view", "03-03 09:00", "03-03"),
        event("on_a_new_day", "page_view", "03-09 09:00", "03-09"),
        event(None, "page_view", "03-08 09:00", "03-08"),
    ]
    next_batch = FeedReader(
        spark, write_feeds(tmp_path / "later", web_events=next_batch)
    ).web_events
    fact_table = streams.live_event_table(warehouse)
    upsert_counted_events(fact_table, large_feeds.web_events, "first")
    for _ in range(2):
        affected_days = upsert_counted_events(fact_table, next_batch, "second")
        assert affected_days == {day("03-02"), day("03-03"), day("03-09")}
    expected_df = events.event_fact_with_delay(large_feeds.web_events.union(next_batch))
    assert_rows_equal(
        fact_table.read().drop("deliveries"), collect_sorted_rows(expected_df)
    )
    assert_rows_equal(
        fact_table.read().groupBy("deliveries").count(), [(1, SINGLES + 4), (3, 2)]
    )


def test_update_writes_new_events_without_full_shuffle(
    spark, large_feeds, warehouse, tmp_path
):
    feed_dir = tmp_path / "landing" / "web_events"
    feed_dir.mkdir(parents=True)
    fields = {
        "ts": "2024-03-01T10:00:00Z",
        "event": "page_view",
        "load_day": "2024-03-01",
    }
    id_rows = large_feeds.web_events.select("event_id").dropna().collect()
    lines = (json.dumps(row.asDict() | fields) for row in id_rows)
    (feed_dir / "web_events_2024-03-01_000.jsonl").write_text("\n".join(lines))
    load_bronze(warehouse, str(feed_dir.parent))
    with workload(spark) as stats:
        update_warehouse(spark, str(feed_dir.parent), warehouse.root)
    assert stats.shuffled_bytes < FULL_SHUFFLE_BYTES / 2
    expected = collect_sorted_rows(
        events.event_fact_with_delay(warehouse.bronze.web_events)
    )
    assert_rows_equal(warehouse.fact_web_events_v2.read(), expected)
    assert warehouse.fact_web_events.read().count() == SINGLES + 3


def test_day_change_tracker_stores_one_row_per_day(spark, large_feeds, warehouse):
    fact_table = warehouse.fact_web_events
    fact_df = events.event_fact(large_feeds.web_events)
    fact_table.replace(fact_df)
    tracker = DayChangeTracker([fact_table])
    repaired_df = fact_df.dropna(subset="event_id").replace("purchase", "refund")
    fact_table.replace_days(repaired_df, [day("03-02"), day("03-03")])
    report_df = tracker.all_days()
    expected = [
        (fact_table.name, day("03-01"), SINGLES + 1, SINGLES + 1, False, None),
        (fact_table.name, day("03-02"), 1, 0, True, None),
        (fact_table.name, day("03-03"), 1, 1, True, None),
        (fact_table.name, None, 1, 1, False, None),
    ]
    assert_rows_equal(report_df, expected)
    snapshot_files = set(report_df.inputFiles()) - set(fact_table.read().inputFiles())
    assert spark.read.parquet(*snapshot_files).count() == len(expected)


def test_late_impact_stream_writes_new_events_without_full_shuffle(
    spark, large_feeds, warehouse, tmp_path
):
    events_stream = make_feed_stream(
        large_feeds.web_events, tmp_path / "events", WEB_EVENTS
    )
    with workload(spark) as stats:
        streams.maintain_late_impact(events_stream, warehouse).awaitTermination()
    assert stats.shuffled_bytes < FULL_SHUFFLE_BYTES / 4
    impact_df = marts.daily_late_impact(
        events.event_fact_with_delay(large_feeds.web_events)
    )
    assert_rows_equal(
        warehouse.gold_daily_late_impact.read(), collect_sorted_rows(impact_df)
    )


def test_micro_batch_scans_full_fact_table_once(
    spark, large_feeds, warehouse, tmp_path, monkeypatch
):
    fact_table = warehouse.fact_web_events_v2
    scanned_paths = []
    original_read = DailyTable.read
    fact_table.replace(events.event_fact_with_delay(large_feeds.web_events))
    warehouse.gold_daily_late_impact.replace(marts.daily_late_impact(fact_table.read()))
    next_batch = [event("moved", "purchase", "03-02 09:00", "03-06")]
    next_batch = FeedReader(
        spark, write_feeds(tmp_path / "later", web_events=next_batch)
    ).web_events

    def spy_read(table):
        scanned_paths.append(table.path)
        return original_read(table)

    monkeypatch.setattr(DailyTable, "read", spy_read)
    events_stream = make_feed_stream(next_batch, tmp_path / "events", WEB_EVENTS)
    streams.maintain_late_impact(events_stream, warehouse).awaitTermination()
    assert scanned_paths.count(fact_table.path) == 1
    expected_df = events.event_fact_with_delay(large_feeds.web_events.union(next_batch))
    assert_rows_equal(
        warehouse.gold_daily_late_impact.read(),
        collect_sorted_rows(marts.daily_late_impact(expected_df)),
    )


def test_duplicate_key_report_shuffles_payload_only_for_duplicates(spark, large_feeds):
    with workload(spark) as stats:
        report_df = duplicate_key_report(spark, large_feeds.folder)
        assert_rows_equal(report_df, [("web_events", "moved", None, 2, 2)])
    assert stats.shuffled_bytes < FULL_SHUFFLE_BYTES / 4


def test_enriched_events_are_shuffled_only_for_asof_join(spark, large_feeds):
    with workload(spark) as stats:
        enriched_rows = models.events_asof_dimensions(
            spark, large_feeds.folder
        ).collect()
    assert stats.shuffled_bytes < 1.5 * FULL_SHUFFLE_BYTES
    assert (
        len(enriched_rows)
        == len({row.event_id for row in enriched_rows})
        == SINGLES + 4
    )


def test_delay_percentiles_sort_only_duplicate_events(spark, large_feeds):
    with workload(spark) as stats:
        [week] = reports.approx_delay_percentiles(spark, large_feeds.folder).collect()
    assert stats.shuffled_bytes < FULL_SHUFFLE_BYTES / 4
    assert (week.events, week.p50_h, week.p99_h) == (SINGLES + 3, 13, 13)


def test_arrival_completeness_sorts_only_duplicate_events(spark, large_feeds):
    with workload(spark) as stats:
        lags_df = reports.arrival_completeness(spark, large_feeds.folder).select(
            "lag_days", "events"
        )
        assert_rows_equal(lags_df, [(0, SINGLES + 1), (2, 1), (3, 1)])
    assert stats.shuffled_bytes < FULL_SHUFFLE_BYTES / 4


def test_event_fact_with_delay_is_rebuilt_without_full_shuffle(
    spark, large_feeds, warehouse
):
    expected = collect_sorted_rows(events.event_fact_with_delay(large_feeds.web_events))
    for _ in range(2):
        with workload(spark) as stats:
            stored_df = models.fact_web_events_v2(
                spark, large_feeds.folder, warehouse.root
            )
        assert stats.shuffled_bytes < FULL_SHUFFLE_BYTES / 4
        assert_rows_equal(stored_df, expected)
