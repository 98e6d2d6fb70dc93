"""Check that jobs on large inputs shuffle only the necessary rows and return the same results."""

import pytest

from tests.building import day, event, write_feeds
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.workload import workload
from tillhouse.ingest.loader import WEB_EVENTS_FORMAT, BronzeLoader
from tillhouse.models import events
from tillhouse.plans import build, repair
from tillhouse.plans.changes import RowChangeTracker
from tillhouse.quality.checks import check_unique
from tillhouse.sources import tables
from tillhouse.sources.feeds import FeedReader

UNIQUE_EVENT_COUNT = 6000


@pytest.fixture
def feeds(spark, tmp_path):
    """Return feeds of mostly unique, on-time events, plus a few late, duplicate and null cases."""
    raw_events = [
        event(f"e{i}", "page_view", "03-01 10:00", "03-01")
        for i in range(UNIQUE_EVENT_COUNT)
    ]
    raw_events += [
        event("late", "page_view", "03-01 10:00", "03-04"),
        event("moved", "purchase", "03-04 20:00", "03-04", customer="C2"),
        event("moved", "purchase", "03-03 08:00", "03-05", customer="C2"),
        event("timeless", "page_view", None),
        event(None, "page_view", "03-02 10:00", "03-02"),
        event(None, "page_view", "03-04 10:00", "03-04"),
    ]
    return FeedReader(spark, write_feeds(tmp_path / "feeds", web_events=raw_events))


@pytest.fixture
def loaded(warehouse, feeds):
    BronzeLoader(warehouse, WEB_EVENTS_FORMAT, "unused").adopt(feeds)
    return warehouse


def test_rebuild_does_not_shuffle_unique_on_time_events(
    spark, feeds, loaded, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_GROUPED_ROWS", 1)
    with workload(spark) as stats:
        build.rebuild_silver(loaded)
    # Each of the two fact tables shuffles one hash per event.
    assert stats.shuffled_rows < 2.1 * UNIQUE_EVENT_COUNT
    assert_rows_equal(
        loaded.fact_web_events.read(),
        collect_sorted_rows(events.event_fact(feeds.web_events)),
    )
    expected = collect_sorted_rows(events.event_fact_with_delay(feeds.web_events))
    assert_rows_equal(loaded.fact_web_events_v2.read(), expected)


def test_row_change_tracker_compares_only_changed_partitions(spark, feeds, warehouse):
    fact_table = warehouse.fact_web_events
    fact_df = events.event_fact(feeds.web_events)
    fact_table.replace(fact_df)
    tracker = RowChangeTracker([fact_table])
    fact_table.replace_days(fact_df.replace("purchase", "refund"), [day("03-03")])
    with workload(spark) as stats:
        assert_rows_equal(
            tracker.changed_days(), [(fact_table.name, day("03-03"), 1, 1, 1, None)]
        )
    assert stats.shuffled_rows < 100


def test_retraction_shuffles_only_affected_events(spark, loaded, override):
    override({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    build.rebuild_silver(loaded)
    with workload(spark) as stats:
        repair.remove_rows(loaded, repair.build_arrival_day_markers(day("03-05")))
    assert stats.shuffled_rows < UNIQUE_EVENT_COUNT / 10
    moved_df = loaded.fact_web_events.read().filter("event_id = 'moved'")
    assert_rows_equal(moved_df.selectExpr("date(ts)"), [(day("03-04"),)])


def test_uniqueness_check_shuffles_full_keys_only_for_candidate_duplicates(spark):
    key_expr = "if(id < 2, NULL, sha2(string(greatest(id, 4)), 512)) AS key"
    keys_df = spark.range(UNIQUE_EVENT_COUNT).selectExpr(key_expr)
    with workload(spark) as stats:
        [result] = check_unique("keys", keys_df, ["key"]).collect()
    assert tuple(result) == ("keys", 2, UNIQUE_EVENT_COUNT)
    assert stats.shuffled_bytes < 32 * UNIQUE_EVENT_COUNT


@pytest.mark.parametrize("fact", [events.event_fact, events.event_fact_with_delay])
def test_selective_dedup_matches_full_dedup(spark, awkward_dir, fact):
    raw_events_df = FeedReader(spark, awkward_dir).web_events
    assert (
        events.build_fact_with_selective_dedup(fact, raw_events_df).dtypes
        == fact(raw_events_df).dtypes
    )
    assert_rows_equal(
        events.build_fact_with_selective_dedup(fact, raw_events_df),
        collect_sorted_rows(fact(raw_events_df)),
    )
