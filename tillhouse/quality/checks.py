"""Data quality checks. Each returns one `(test, failures, row_count)` row instead of raising."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillhouse.models.marts import daily_late_impact, daily_metrics, daily_order_totals
from tillhouse.operators.dedup import find_duplicate_keys, split_unique_rows
from tillhouse.operators.joins import find_differing_rows, union_all
from tillhouse.sources.warehouse import Warehouse

FRESHNESS_THRESHOLD_DAYS = 2


def check_unique(check_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the keys that occur more than once, with one failure per key rather than per row."""
    _, candidates = split_unique_rows(df.select(*keys), keys)
    row_count = df.agg(count("*")).scalar()
    return _build_check_result(
        check_name, find_duplicate_keys(candidates, keys), count("*"), row_count
    )


def check_one_current_version(
    check_name: str, dimension: DataFrame, key: str
) -> DataFrame:
    """Count the keys without exactly one current version."""
    return _count_failing_keys(
        check_name, dimension, [key], count_if("is_current") != 1
    )


def check_not_null(check_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows with a null in any of the columns."""
    return _count_failing_rows(
        check_name, df, reduce(or_, (col(name).isNull() for name in columns))
    )


def check_freshness(
    check_name: str, df: DataFrame, date_col: str, today: date, max_age_days: int
) -> DataFrame:
    """Count the rows dated more than `max_age_days` days before `today`."""
    return _count_failing_rows(
        check_name, df, col(date_col) < today - timedelta(days=max_age_days)
    )


def check_in_sync(check_name: str, mart: DataFrame, expected: DataFrame) -> DataFrame:
    """Count the dates whose mart row is missing, extra or different from the expected row."""
    mismatched_dates = find_differing_rows(mart, expected).select("date").distinct()
    return _build_check_result(
        check_name, mismatched_dates, count("*"), mart.agg(count("*")).scalar()
    )


def run_standard_checks(warehouse: Warehouse, today: date) -> DataFrame:
    """Run the five standard checks on the two facts and the daily mart.

    `gold_freshness` counts old mart rows, including valid history, so monitor its trend rather
    than expecting zero. Use the feed calendar to tell whether data has stopped arriving.
    """
    orders = warehouse.fact_orders.read()
    events = warehouse.fact_web_events.read()
    mart = warehouse.gold_daily_metrics.read()
    return union_all(
        check_unique("fact_orders_pk_unique", orders, ["order_id"]),
        check_unique("fact_web_events_pk_unique", events, ["event_id"]),
        check_not_null("orders_not_null", orders, ["order_id", "order_ts"]),
        check_not_null("events_not_null", events, ["event_id", "ts"]),
        check_freshness(
            "gold_freshness", mart, "date", today, FRESHNESS_THRESHOLD_DAYS
        ),
    )


def run_consistency_checks(warehouse: Warehouse) -> DataFrame:
    """Check that dimensions have one current version per key and that marts match their facts."""
    order_totals = daily_order_totals(warehouse.fact_orders.read())
    metrics = daily_metrics(warehouse.fact_web_events.read(), order_totals)
    late_impact = daily_late_impact(warehouse.fact_web_events_v2.read())
    marts = (warehouse.gold_daily_metrics, metrics), (
        warehouse.gold_daily_late_impact,
        late_impact,
    )
    return union_all(
        check_one_current_version(
            "dim_customer_one_current", warehouse.dim_customer.read(), "customer_id"
        ),
        check_one_current_version(
            "dim_product_one_current", warehouse.dim_product.read(), "sku"
        ),
        *(
            check_in_sync(f"{mart.name}_in_sync", mart.read(), expected)
            for mart, expected in marts
        ),
    )


def _count_failing_keys(
    check_name: str, df: DataFrame, keys: Sequence[str], is_failure: Column
) -> DataFrame:
    groups = df.groupBy(*keys).agg(is_failure.alias("fails"), count("*").alias("rows"))
    return _build_check_result(
        check_name, groups, count_if("fails"), coalesce(F.sum("rows"), lit(0))
    )


def _count_failing_rows(
    check_name: str, df: DataFrame, is_failure: Column
) -> DataFrame:
    # Using a filter allows predicate pushdown to skip files whose statistics rule out a failure.
    return _build_check_result(
        check_name, df.filter(is_failure), count("*"), df.agg(count("*")).scalar()
    )


def _build_check_result(
    check_name: str, df: DataFrame, failures: Column, row_count: Column
) -> DataFrame:
    return df.agg(lit(check_name), failures, row_count).toDF(
        "test", "failures", "row_count"
    )
