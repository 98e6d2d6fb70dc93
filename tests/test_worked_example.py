"""End-to-end tests on a five-day shop dataset with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import (
    parse_ts,
    make_customer_change,
    day,
    event,
    header,
    item,
    make_fx_rate,
    make_snapshot,
    write_feeds,
)
from tests.comparison import assert_rows_equal
from tillhouse.models import jobs as models
from tillhouse.models.dimensions import PRODUCT_SCD
from tillhouse.quality.jobs import quality_checks
from tillhouse.reports import jobs as reports

AS_OF = parse_ts("03-05 00:00")

OPDB_ROWS = [
    *[make_customer_change("C1", "active", "DE", "03-01 00:00")] * 2,
    make_customer_change("C1", "blocked", "DE", "03-02 12:00"),
    make_customer_change("C2", "active", "US", "03-01 00:00"),
    make_customer_change("C2", "active", "US", "03-03 00:00"),
    make_customer_change("C3", "active", "GB", None),
    header(1, "C1", "03-01 10:00", "paid", "USD", "100"),
    header(2, "C2", "03-01 11:00", "cancelled", "EUR", "50"),
    header(3, "C1", "03-02 15:00", "new", "EUR", "20.05"),
    header(4, "C3", "03-03 09:00", "paid", "EUR", "10"),
    header(5, "C2", "03-04 08:00", "shipped", "GBP", "70"),
    header(6, "C2", "03-01 12:00", None, "USD", "5"),
    item(1, "A", 2, "30"),
    item(1, "B", 1, "40"),
    item(2, "A", 1, "50"),
    item(3, "A", 1, "20.05"),
    item(4, "A", 1, "10"),
    item(5, "Z", 7, "10"),
]
CATALOG_ROWS = [
    *[make_snapshot("A", "books", "5", "03-01")] * 2,
    make_snapshot("A", "toys", "6", "03-03"),
    make_snapshot("B", "home", "2", "03-01", active=False),
    make_snapshot("B", "home", "2", "03-03", active=False),
]
EVENT_ROWS = [
    *[event("e1", "page_view", "03-01 17:00:00", "03-01")] * 2,
    event("e2", "page_view", "03-01 16:59:59", "03-01"),
    event("e3", "add_to_cart", "03-01 20:00", "03-01"),
    event("e4", "purchase", "03-03 10:00", "03-03"),
    event("e4", "purchase", "03-01 22:00", "03-03"),
    event("e5", "purchase", "03-02 23:00", "03-02"),
    event("e6", "purchase", "03-02 18:00", None),
    event("e7", "page_view", "03-03 01:00", "03-03"),
    event("e8", "page_view", "02-29 23:30", "02-29"),
]
RATE_ROWS = [
    make_fx_rate("03-01", "1.1"),
    make_fx_rate("03-02", "1.0801"),
    make_fx_rate("03-04", "1.2"),
]
ROWS_BY_FEED = {
    "opdb_feed": OPDB_ROWS,
    "catalog_snapshots": CATALOG_ROWS,
    "web_events": EVENT_ROWS,
    "fx_rates": RATE_ROWS,
}

ORDER_3_USD = Decimal("21.656005")


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("shop"), **ROWS_BY_FEED)


def test_customer_version_ends_one_second_before_next_version(spark, shop, warehouse):
    open_valid_to = "9999-12-31 00:00:00"
    expected = [
        ("C1", "active", "DE", parse_ts("03-01 00:00"), "2024-03-02 11:59:59", False),
        ("C1", "blocked", "DE", parse_ts("03-02 12:00"), open_valid_to, True),
        ("C2", "active", "US", parse_ts("03-01 00:00"), "2024-03-02 23:59:59", False),
        ("C2", "active", "US", parse_ts("03-03 00:00"), open_valid_to, True),
    ]
    for _ in range(2):
        assert_rows_equal(models.dim_customer(spark, shop, warehouse.root), expected)
    stored_df = warehouse.dim_customer.read().filter("is_current").select("valid_to")
    assert stored_df.dtypes == [("valid_to", "timestamp")]
    assert_rows_equal(stored_df.selectExpr("string(valid_to)"), [(open_valid_to,)] * 2)


def test_missing_snapshot_extends_previous_version(spark, shop):
    periods = [(day("03-01"), day("03-02"), False), (day("03-03"), date.max, True)]
    dim_df = models.dim_product(spark, shop).drop(*PRODUCT_SCD.attributes)
    assert_rows_equal(dim_df, [(sku, *period) for sku in "AB" for period in periods])


def test_converts_only_eur_using_order_date_rate(spark, shop):
    fact_df = models.fact_orders(spark, shop).select(
        "order_id", "item_count", "total_amount_usd"
    )
    expected = [
        (1, 2, 100),
        (2, 1, 55),
        (3, 1, ORDER_3_USD),
        (4, 1, None),
        (5, 1, 70),
        (6, 0, 5),
    ]
    assert_rows_equal(fact_df, expected)


def test_orders_join_customer_version_as_of_order_time(spark, shop):
    statuses = ["active", "active", "blocked", None, "active", "active"]
    orders = models.orders_asof_customer(spark, shop).select(
        "order_id", "customer_status"
    )
    assert_rows_equal(orders, list(enumerate(statuses, start=1)))


def test_event_delay_is_whole_hours_from_earliest_duplicate(spark, shop):
    delays = [6, 7, 3, 49, 0, None, 22, 0]
    fact_df = models.fact_web_events_v2(spark, shop).select("event_id", "delay_h")
    assert_rows_equal(
        fact_df, [(f"e{i}", delay) for i, delay in enumerate(delays, start=1)]
    )


def test_daily_metrics_include_only_days_with_events(spark, shop):
    expected = [
        (day("02-29"), None, None, None, 0.0, 0.0),
        (day("03-01"), 1, 160, 160.0, 0.5, 0.5),
        (day("03-02"), 1, ORDER_3_USD, 21.656005, None, None),
        (day("03-03"), 1, None, None, 0.0, 0.0),
    ]
    assert_rows_equal(models.gold_daily_metrics(spark, shop), expected)


def test_daily_late_impact_matches_expected_values(spark, shop):
    expected = [
        (day("02-29"), 1, 0, 0, 0, 0.0, None),
        (day("03-01"), 4, 2, 1, 1, 0.5, 1.0),
        (day("03-02"), 2, 0, 2, 0, 0.0, 0.0),
        (day("03-03"), 1, 1, 0, 0, 1.0, None),
    ]
    assert_rows_equal(models.gold_daily_late_impact(spark, shop), expected)


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (
            7,
            [
                ("books", 115 + ORDER_3_USD),
                ("unknown", 70),
                ("home", 40),
                ("toys", None),
            ],
        ),
        (3, [("unknown", 70), ("books", ORDER_3_USD), ("toys", None)]),
    ],
)
def test_top_categories_are_sorted_by_gmv(spark, shop, days, expected):
    assert reports.top_categories_by_gmv(spark, shop, AS_OF, days).collect() == expected


def test_missing_funnel_stage_is_null(spark, shop):
    assert_rows_equal(
        reports.conversion_funnel(spark, shop, AS_OF), [(4, 1, None, 3, 0.25, 0.75)]
    )


def test_late_purchase_rate_is_unweighted_mean_of_daily_rates(spark, shop):
    assert_rows_equal(reports.late_events_impact(spark, shop), [(0.375, 0.5)])


def test_clean_data_fails_only_freshness_check(spark, shop):
    failures = [
        row.failures for row in quality_checks(spark, shop, AS_OF.date()).collect()
    ]
    assert failures == [0, 0, 0, 0, 3]


def test_quality_checks_detect_duplicate_fx_rate_and_null_keys(spark, tmp_path):
    dirty_feeds = {
        "fx_rates": RATE_ROWS + RATE_ROWS[:1],
        "opdb_feed": [*OPDB_ROWS, header(7, "C1", None, "new", "USD", "1")],
        "web_events": EVENT_ROWS
        + [event(None, "page_view", f"03-01 0{hour}:00") for hour in (1, 2)],
    }
    checks = quality_checks(
        spark, write_feeds(tmp_path, **(ROWS_BY_FEED | dirty_feeds)), AS_OF.date()
    )
    assert [row.failures for row in checks.collect()] == [3, 0, 1, 1, 3]


def test_results_are_independent_of_initial_session_time_zone(spark, shop, override):
    override({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_rows_equal(reports.late_events_impact(spark, shop), [(0.375, 0.5)])
