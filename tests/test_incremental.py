"""Tests that incremental jobs are idempotent and write only the affected date partitions."""

import pytest

from tests.building import (
    parse_ts,
    make_customer_change,
    list_data_files,
    day,
    event,
    make_df,
    header,
    item,
    make_fx_rate,
)
from tests.comparison import assert_rows_equal
from tillhouse.incremental.events import rebuild_event_partitions, upsert_events
from tillhouse.incremental.marts import apply_incremental_batch
from tillhouse.incremental.orders import CurrentOrders, IncrementalOrderFact
from tillhouse.incremental.rates import FxRateStore
from tillhouse.models.orders import order_fact
from tillhouse.schemas import CATALOG_SNAPSHOTS, FX_RATES, OPDB_FEED, WEB_EVENTS

ON_TIME_EVENTS = [
    event("stays", "page_view", "03-01 09:00", "03-01"),
    event("moves", "page_view", "03-04 09:00", "03-04"),
]
EARLIER_DUPLICATE = event("moves", "page_view", "03-02 21:00", "03-06")


@pytest.fixture
def rates(spark):
    return make_df(
        spark, FX_RATES, [make_fx_rate("03-01", "2"), make_fx_rate("03-02", "2")]
    )


def test_upsert_moves_event_to_earlier_partition_and_is_idempotent(spark, warehouse):
    fact = warehouse.fact_web_events_v2
    upsert_events(fact, make_df(spark, WEB_EVENTS, ON_TIME_EVENTS), "first")
    late_events_df = make_df(spark, WEB_EVENTS, [EARLIER_DUPLICATE, ON_TIME_EVENTS[0]])
    assert upsert_events(fact, late_events_df, "second") == {day("03-02"), day("03-04")}
    assert upsert_events(fact, late_events_df, "second-again") == set()
    assert_rows_equal(
        fact.read().select("event_id", "delay_h"), [("stays", 14), ("moves", 98)]
    )


def test_rebuild_clears_partition_with_no_remaining_events(spark, warehouse):
    fact = warehouse.fact_web_events
    fact.replace(make_df(spark, WEB_EVENTS, ON_TIME_EVENTS))
    all_events_df = make_df(spark, WEB_EVENTS, [*ON_TIME_EVENTS, EARLIER_DUPLICATE])
    rebuild_event_partitions(fact, all_events_df, day("03-03"), day("03-05"))
    assert_rows_equal(fact.read().select("event_id"), [("stays",)])


def test_items_are_buffered_until_header_arrives_and_counted_once(
    spark, warehouse, rates
):
    current_orders = CurrentOrders(warehouse)
    current_orders.upsert(
        make_df(spark, OPDB_FEED, [item(1, "A"), item(1, "B")]), rates, "first"
    )
    assert_rows_equal(current_orders.read(), [])
    batch_rows = [header(1, "C1", "03-01 10:00", "new", "EUR", "5"), item(1, "C")]
    for _ in range(2):
        current_orders.upsert(make_df(spark, OPDB_FEED, batch_rows), rates, "second")
    assert_rows_equal(
        current_orders.table.read().select("item_count", "deliveries"), [(3, 1)]
    )


def test_appends_new_orders_and_rewrites_only_partitions_with_changed_item_counts(
    spark, warehouse, rates
):
    def make_orders(*ids_and_days):
        return [
            header(order_id, "C1", f"03-0{day_num} 10:00", "new", "USD", "5")
            for order_id, day_num in ids_and_days
        ]

    fact = IncrementalOrderFact(warehouse)
    fact.start(make_df(spark, OPDB_FEED, make_orders((1, 1), (2, 2))), rates)
    initial_files = list_data_files(fact.table)
    batch_df = make_df(
        spark, OPDB_FEED, [*make_orders((3, 1), (4, 2)), item(2, "A"), item(3, "A")]
    )
    for _ in range(2):
        assert fact.add(batch_df, rates, "next") == {day("03-01"), day("03-02")}
    assert initial_files & list_data_files(fact.table) == {
        name for name in initial_files if "03-01" in name
    }
    item_counts_df = fact.table.read().select("order_id", "item_count")
    assert_rows_equal(item_counts_df, [(1, 0), (2, 1), (3, 1), (4, 0)])


def test_adding_to_order_fact_without_item_counts_raises(spark, warehouse, rates):
    batch_df = make_df(
        spark, OPDB_FEED, [header(1, "C1", "03-01 10:00", "new", "USD", "5")]
    )
    warehouse.fact_orders.replace(order_fact(batch_df, rates))
    with pytest.raises(RuntimeError, match="item counts"):
        IncrementalOrderFact(warehouse).add(batch_df, rates, "next")


def test_fx_rate_correction_restates_only_affected_partition(spark, warehouse, rates):
    orders = [
        header(day_num, "C1", f"03-0{day_num} 10:00", "paid", "EUR", "10")
        for day_num in (1, 2)
    ]
    rate_store = FxRateStore(warehouse)
    rate_store.rates.replace(rates)
    rate_store.orders.replace(order_fact(make_df(spark, OPDB_FEED, orders), rates))
    first_day_files = {
        name for name in list_data_files(rate_store.orders) if "03-01" in name
    }

    corrections_df = make_df(
        spark, FX_RATES, [make_fx_rate("03-01", "2"), make_fx_rate("03-02", "3")]
    )
    assert_rows_equal(
        rate_store.correct(corrections_df, "first"), [(day("03-02"), 2, 3, 1, 20, 30)]
    )
    files_after_correction = list_data_files(rate_store.orders)
    assert_rows_equal(rate_store.correct(corrections_df, "first-again"), [])
    assert (
        first_day_files < files_after_correction == list_data_files(rate_store.orders)
    )
    assert_rows_equal(
        rate_store.orders.read().select("order_id", "total_amount_usd"),
        [(1, 20), (2, 30)],
    )
    assert_rows_equal(rate_store.rates.read(), [(day("03-01"), 2), (day("03-02"), 3)])


def test_mart_row_is_deleted_when_date_has_no_remaining_events(spark, warehouse, rates):
    orders_df = make_df(
        spark, OPDB_FEED, [header(1, "C1", "03-02 10:00", "paid", "EUR", "10")]
    )
    apply_incremental_batch(
        warehouse, make_df(spark, WEB_EVENTS, ON_TIME_EVENTS), orders_df, rates, "first"
    )
    late_events_df = make_df(spark, WEB_EVENTS, [EARLIER_DUPLICATE])
    for _ in range(2):
        affected_days = apply_incremental_batch(
            warehouse, late_events_df, orders_df, rates, "second"
        )
        assert affected_days == {day("03-02"), day("03-04")}
    mart_df = warehouse.gold_daily_metrics.read().select("date", "gmv_usd")
    assert_rows_equal(mart_df, [(day("03-01"), None), (day("03-02"), 40)])
