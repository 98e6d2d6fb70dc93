"""Hand-computed cases for reconciliations and for timestamp and numeric edge cases in the feeds."""

from tests.building import (
    make_customer_change,
    day,
    header,
    item,
    make_inbox_lines,
    make_fx_rate,
    write_feeds,
)
from tests.comparison import assert_rows_equal
from tillhouse.ingest.jobs import infer_feed_schemas
from tillhouse.plans.jobs import publish_checked_orders
from tillhouse.quality import jobs


def test_double_submit_is_detected_across_intervening_orders(spark, tmp_path):
    sku_by_order = {1: "A", 2: "B", 3: "A", 4: None, 5: "A", 30: "A"}
    feed = [
        header(n, "C1", f"03-01 10:{n:02d}", "paid", "USD", "5") for n in sku_by_order
    ]
    feed += [item(n, sku) for n, sku in sku_by_order.items() if sku]
    duplicates_df = jobs.double_submitted_orders(
        spark, write_feeds(tmp_path, opdb_feed=feed)
    )
    expected = [(3, 1, 120), (4, 3, 60), (5, 3, 120)]
    assert_rows_equal(
        duplicates_df.select("order_id", "repeats_order_id", "seconds_later"), expected
    )


def test_revenue_bridge_reconciles_gross_to_net(spark, tmp_path):
    feed = [
        header(1, "C1", "03-01 10:00", "new", "EUR", "10"),
        header(1, "C1", "03-01 10:00", "paid", "EUR", "10", file_day="03-02"),
        header(2, "C1", "03-01 11:00", "cancelled", "USD", "7"),
        header(3, "C1", "03-01 12:00", None, "USD", "3"),
        header(None, "C1", "03-01 13:00", "paid", "USD", "1"),
    ]
    data_dir = write_feeds(
        tmp_path, opdb_feed=feed, fx_rates=[make_fx_rate("03-01", "2")]
    )
    assert_rows_equal(
        jobs.revenue_bridge(spark, data_dir), [(day("03-01"), 51, 21, 7, 3, 20)]
    )


def test_late_dimension_impact_uses_version_effective_at_order_time(spark, tmp_path):
    feed = [
        make_customer_change("C1", "active", "FR", "03-01 00:00"),
        make_customer_change("C1", "blocked", "FR", "03-01 12:00")
        | {"file_day": day("03-05")},
        header(1, "C1", "03-01 11:00", "paid", "USD", "1"),
        header(2, "C1", "03-01 13:00", "paid", "USD", "1"),
    ]
    impact = jobs.late_dimension_impact(spark, write_feeds(tmp_path, opdb_feed=feed))
    assert_rows_equal(impact, [(day("03-01"), 2, 0, 1, 4)])


def test_order_timestamp_in_milliseconds_is_not_treated_as_null(spark, tmp_path):
    order = header(1, "C1", "03-01", "paid", "USD", "5")
    timestamps = (1_714_521_600_000, 2**63 - 1, -(2**63))
    feed = [
        order | {"order_id": n, "order_timestamp": ts}
        for n, ts in enumerate(timestamps)
    ]
    data_dir = write_feeds(tmp_path / "data", opdb_feed=feed)
    target = str(tmp_path / "warehouse")
    for _ in range(2):
        assert_rows_equal(
            jobs.quality_checks(spark, data_dir, target=target).filter("failures > 0"),
            [],
        )
    outcomes = publish_checked_orders(spark, data_dir).select("outcome")
    assert_rows_equal(outcomes, [("published",)] * 3)


def test_numeric_type_is_inferred_from_literal_format(spark, tmp_path):
    line = f'{{"long": {"9" * 40}, "round": 1{"0" * 20}.0, "short": 1e2, "day": "2024-05-01"}}'
    data_dir = write_feeds(
        tmp_path, inbox_opdb=make_inbox_lines("a.jsonl", "05-01", [line])
    )
    expected = [
        ("long", "integer"),
        ("round", "float"),
        ("short", "float"),
        ("day", "date"),
    ]
    assert_rows_equal(
        infer_feed_schemas(spark, data_dir).select("field", "data_type"), expected
    )
