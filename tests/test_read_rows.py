"""Warehouse-wide jobs minimize scans of historical data without missing any rows."""

import json

import pytest

from tests.building import (
    make_customer_change,
    day,
    write_text_file,
    event,
    make_df,
    header,
    item,
    make_snapshot,
    write_feeds,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.workload import workload
from tillhouse.ingest.loader import get_bronze_tables
from tillhouse.models import dimensions, events, marts, orders
from tillhouse.plans import build, jobs, repair
from tillhouse.plans.changes import RowChangeTracker, DayChangeTracker
from tillhouse.quality.checks import check_not_null
from tillhouse.schemas import OPDB_FEED
from tillhouse.sources import tables

UNCHANGED_ROW_COUNT = 5000

# Synthetic data: one large daily partition that no repair touches, plus a few rows per edge case.
HISTORY_FEEDS = {
    "web_events": [
        *(
            event(f"e{i}", "page_view", "03-01 10:00", "03-01")
            for i in range(UNCHANGED_ROW_COUNT)
        ),
        *[event("moved", "purchase", "03-04 20:00", "03-04")] * 2,
        *[event("moved", "purchase", "03-03 08:00", "03-06", customer="GONE")] * 2,
        event("timeless", "page_view", None, "03-06", customer="GONE"),
        event("timeless", "page_view", "03-07 10:00", None, customer=None),
        event(None, "page_view", "03-02 10:00", "03-06", customer="GONE"),
        event(None, "page_view", "03-05 10:00", "03-05"),
        event("undelivered", "page_view", "03-05 11:00", None, customer="GONE"),
        event("beside_orders", "page_view", "03-08 10:00", "03-08"),
        event("beside_lost_order", "page_view", "03-09 10:00", "03-09"),
    ],
    "opdb_feed": [
        make_customer_change("GONE", "active", "DE", "03-02 00:00"),
        make_customer_change(None, "active", "DE", "03-02 00:00"),
        *[header(1, "C1", "03-08 10:00", "paid", "USD", "10")] * 2,
        header(1, "GONE", "03-09 10:00", "paid", "USD", "5", file_day="03-06"),
        header(2, "GONE", None, "paid", "USD", "7", file_day="03-06"),
        header(3, "GONE", "03-08 10:00", "paid", "USD", "2"),
        header(3, None, "03-08 10:00", "paid", "USD", "2"),
        header(None, "GONE", "03-08 11:00", "paid", "USD", "3", file_day="03-06"),
        header(None, None, "03-08 12:00", "paid", "USD", "4"),
        *(item(order_id, "A") for order_id in (1, 2, 2, 3, None)),
        item(1, "B") | {"file_day": day("03-06")},
    ],
    "catalog_snapshots": [
        make_snapshot("A", "toys", "1", "03-02"),
        make_snapshot("A", "home", "1", "03-06"),
    ],
}


@pytest.fixture
def built(tmp_path, warehouse):
    build.load_bronze(
        warehouse, "unused", write_feeds(tmp_path / "history", **HISTORY_FEEDS)
    )
    build.rebuild_silver(warehouse)
    build.rebuild_gold(warehouse)
    return warehouse


def assert_models_match_bronze(warehouse):
    bronze = warehouse.bronze
    order_fact = orders.order_fact(bronze.opdb, bronze.rates)
    event_fact = events.event_fact_with_delay(bronze.web_events)
    expected_dfs = [
        dimensions.customer_dimension(bronze.opdb),
        dimensions.product_dimension(bronze.catalog),
        order_fact,
        event_fact,
        event_fact,
        marts.daily_metrics(event_fact, marts.daily_order_totals(order_fact)),
        marts.daily_late_impact(event_fact),
    ]
    for table, expected_df in zip(warehouse.core_models, expected_dfs, strict=True):
        string_casts = [f"string({name})" for name in table.schema]
        assert_rows_equal(
            table.read().selectExpr(string_casts),
            collect_sorted_rows(expected_df.selectExpr(string_casts)),
        )


def apply_mixed_writes(fact):
    """Append a duplicate to 03-04, clear 03-05, update the null day and rewrite 03-07 unchanged."""
    fact.revise_days(
        fact.read_days([]), [], "added", fact.read_days([day("03-04")]).limit(1)
    )
    fact.replace_days(fact.read_days([]), [day("03-05")])
    fact.revise_days(fact.read_days([None]).replace("mobile", None), [None], "altered")
    fact.revise_days(fact.read_days([day("03-07")]), [day("03-07")], "alike")


def test_row_change_tracker_rescans_only_partitions_with_changed_files(
    spark, warehouse
):
    fact = warehouse.fact_web_events
    fact.replace(make_df(spark, fact.schema, HISTORY_FEEDS["web_events"]))
    tracker = RowChangeTracker([fact, warehouse.fact_orders])
    assert tracker.changed_days().isEmpty()
    apply_mixed_writes(fact)
    with workload(spark) as metrics:
        changed_days = tracker.changed_days().drop("name", "total")
        assert_rows_equal(
            changed_days,
            [(day("03-04"), 0, 1, 3), (day("03-05"), 2, 0, 0), (None, 1, 1, 1)],
        )
    # Only the stored row hashes may be scanned in full.
    assert metrics.read_rows < 1.1 * UNCHANGED_ROW_COUNT


def test_retraction_scans_bronze_events_once(spark, built):
    with workload(spark) as metrics:
        repair.remove_rows(built, repair.build_arrival_day_markers(day("03-06")))
    # One scan of bronze and one of each of the two fact tables.
    assert metrics.read_rows < 3.5 * UNCHANGED_ROW_COUNT
    assert built.bronze.web_events.count() == UNCHANGED_ROW_COUNT + 7
    assert_models_match_bronze(built)


def test_bronze_load_parses_each_input_line_once(spark, tmp_path, warehouse):
    lines = [json.dumps({"event_id": f"e{i}"}) for i in range(UNCHANGED_ROW_COUNT)]
    # Synthetic edge cases: a duplicate field, an empty object, a blank line and truncated JSON.
    lines += ['{"event_id": "a", "event_id": "b"}', "{}", "", '{"event_id":']
    write_text_file(tmp_path / "landing" / "web_events" / "events.jsonl", lines)
    # Spark computes a plan's cache key eagerly only if another plan is already cached.
    cached_df = spark.range(1).persist()
    with workload(spark) as metrics:
        build.load_bronze(warehouse, str(tmp_path / "landing"))
    cached_df.unpersist()
    assert metrics.read_rows < 1.1 * UNCHANGED_ROW_COUNT
    assert warehouse.bronze.web_events.count() == UNCHANGED_ROW_COUNT + 2
    assert spark.read.parquet(warehouse.path("quarantine/web_events")).count() == 1


def test_event_tables_share_preliminary_scans(spark, tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MIN_GROUPED_ROWS", 1)
    with workload(spark) as load_metrics:
        build.load_bronze(
            warehouse, "unused", write_feeds(tmp_path / "history", **HISTORY_FEEDS)
        )
    with workload(spark) as rebuild_metrics:
        build.rebuild_silver(warehouse)
    # One scan to profile the data layout, plus one per table.
    assert load_metrics.read_rows < 3.5 * UNCHANGED_ROW_COUNT
    # One scan to profile the data layout, one to find duplicate IDs, plus three per fact table.
    assert rebuild_metrics.read_rows < 8.5 * UNCHANGED_ROW_COUNT
    assert rebuild_metrics.shuffled_rows < 1.1 * UNCHANGED_ROW_COUNT
    build.rebuild_gold(warehouse)
    assert_models_match_bronze(warehouse)


def test_interrupted_removal_leaves_no_orphan_events_in_base_table(built, monkeypatch):
    original_remove_rows = tables.AppendTable.remove_rows

    def fail_on_base_table(table, *args):
        if table.name == "web_events_base":
            raise InterruptedError
        original_remove_rows(table, *args)

    monkeypatch.setattr(tables.AppendTable, "remove_rows", fail_on_base_table)
    with pytest.raises(InterruptedError):
        repair.remove_rows(built, repair.build_arrival_day_markers(day("03-04")))
    base_ids = get_bronze_tables(built)["web_events_base"].read().select("event_id")
    assert base_ids.exceptAll(built.bronze.web_events.select("event_id")).isEmpty()


def test_not_null_check_skips_files_without_nulls(spark, warehouse):
    fact = warehouse.fact_web_events
    columns = ["event_id", "ts"]
    assert_rows_equal(
        check_not_null("filled", fact.read(), columns), [("filled", 0, 0)]
    )
    fact.replace(make_df(spark, fact.schema, HISTORY_FEEDS["web_events"]))
    result = check_not_null("filled", fact.read(), columns)
    with workload(spark) as metrics:
        assert_rows_equal(result.drop("row_count"), [("filled", 3)])
    assert metrics.read_rows < 100
    assert_rows_equal(result, [("filled", 3, len(HISTORY_FEEDS["web_events"]))])


def test_day_change_tracker_rescans_only_partitions_with_changed_files(
    spark, warehouse
):
    fact = warehouse.fact_web_events
    fact.replace(make_df(spark, fact.schema, HISTORY_FEEDS["web_events"]))
    tracker = DayChangeTracker([fact, warehouse.fact_orders])
    apply_mixed_writes(fact)
    with workload(spark) as metrics:
        stats_by_day = {
            date: tuple(stats)
            for _, date, *stats in tracker.all_days().drop("total").collect()
        }
    assert metrics.read_rows < 100
    assert stats_by_day[day("03-01")] == (
        UNCHANGED_ROW_COUNT,
        UNCHANGED_ROW_COUNT,
        False,
    )
    assert stats_by_day[day("03-04")] == (2, 3, True)
    assert stats_by_day[day("03-05")] == (2, 0, True)
    assert stats_by_day[day("03-07")] == (1, 1, False)
    assert stats_by_day[None] == (1, 1, True)


@pytest.mark.parametrize(
    "customer, items, others", [("GONE", [(2,), (2,)], 5), (None, [], 0)]
)
def test_customer_markers_do_not_recompute_order_lookup(spark, customer, items, others):
    opdb = make_df(spark, OPDB_FEED, HISTORY_FEEDS["opdb_feed"])
    removed_df = repair.build_customer_markers(opdb, customer)["opdb_feed"](
        opdb
    ).filter("is_removed")
    with workload(spark) as metrics:
        assert_rows_equal(
            removed_df.filter("source_table = 'order_items'").select("order_id"), items
        )
    assert "Aggregate" not in metrics.plans
    assert removed_df.count() == len(items) + others


def test_erasure_skips_files_without_the_customer(spark, built):
    with workload(spark) as metrics:
        report = jobs.erase_customer(spark, built.root, "GONE").collect()
    # Bronze and both fact tables are scanned twice: for the report and for keys with deleted rows.
    assert metrics.read_rows < 6.5 * UNCHANGED_ROW_COUNT
    partition_stats = {(name, date): tuple(stats) for name, date, *stats in report}
    assert partition_stats["web_events", None] == (2, 1, True, None)
    assert partition_stats["web_events", day("03-06")] == (4, 0, True, None)
    assert partition_stats["opdb_feed", day("03-06")] == (4, 1, True, None)
    assert partition_stats["fact_orders", None] == (1, 0, True, None)
    assert partition_stats["fact_orders", day("03-08")] == (6, 4, True, 26)
    assert partition_stats["fact_web_events_v2", day("03-01")] == (
        UNCHANGED_ROW_COUNT,
        UNCHANGED_ROW_COUNT,
        False,
        13 * UNCHANGED_ROW_COUNT,
    )
    assert_models_match_bronze(built)
