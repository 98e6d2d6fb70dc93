"""Compare sketch-based estimates with exact results computed by brute force."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, timestamp_seconds, when

from tests.comparison import run_query, collect_sorted_rows
from tillhouse.models.sql import SILVER_CTES
from tillhouse.reports import jobs, sketches


def assert_within_tolerance(estimate, exact, scale):
    assert abs(estimate - exact) <= max(2, 0.05 * scale)


def assert_percentiles(result, exact_rows):
    assert {row[:2] for row in result} == {row[:2] for row in exact_rows}
    values_by_group = {row[:2]: row[2] for row in exact_rows}
    for *group, count, p50, p90, p99 in result:
        values = values_by_group[tuple(group)]
        assert count == len(values) and p50 <= p90 <= p99
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert estimate in map(float, values)
            assert (
                sum(float(value) < estimate for value in values)
                <= (quantile + 0.005) * count
            )
            assert (
                sum(float(value) <= estimate for value in values)
                >= (quantile - 0.005) * count
            )


def test_unique_visitors(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        f"""WITH {SILVER_CTES}
        SELECT grain, date_trunc(grain, ts)::DATE, count(*), count(DISTINCT customer_id),
            count(DISTINCT event_id)
        FROM copies, unnest(['day', 'week', 'month']) g(grain) WHERE ts IS NOT NULL GROUP BY ALL""",
    )
    result = collect_sorted_rows(jobs.approx_unique_visitors(spark, data_dir))
    for actual, expected in zip(sorted(result), sorted(exact_rows), strict=True):
        assert actual[:3] == expected[:3]
        assert_within_tolerance(actual[3], expected[3], expected[3])
        assert_within_tolerance(actual[4], expected[4], expected[4])


def test_saturated_sketches_are_bounded_and_ignore_duplicates_and_row_order(spark):
    ids = col("id").cast("string")
    ts = timestamp_seconds(col("id") % 2 * 86400)
    events = spark.range(150_000).select(
        ids.alias("event_id"), ids.alias("customer_id"), ts.alias("ts")
    )
    baseline = sketches.daily_visitor_sketches(events)
    duplicated = sketches.daily_visitor_sketches(events.union(events).repartition(7))
    estimates = [
        collect_sorted_rows(sketches.estimate_unique_visitors(df).drop("row_count"))
        for df in (baseline, duplicated)
    ]
    assert estimates[0] == estimates[1]
    assert_within_tolerance(estimates[0][-1][-1], 150_000, 150_000)
    assert max(len(row.events) for row in baseline.collect()) < 140_000


def test_delay_percentiles(spark, data_dir):
    delays = run_query(
        data_dir,
        f"""WITH {SILVER_CTES} SELECT date_trunc('week', ts)::DATE, device, list(delay_h)
        FROM tracked WHERE delay_h IS NOT NULL GROUP BY ALL""",
    )
    assert_percentiles(
        collect_sorted_rows(jobs.approx_delay_percentiles(spark, data_dir)), delays
    )


def test_order_value_percentiles(spark, data_dir):
    order_values = run_query(
        data_dir,
        f"""WITH {SILVER_CTES} SELECT date_trunc('month', date)::DATE, currency, list(usd)
        FROM headers WHERE usd IS NOT NULL AND date IS NOT NULL GROUP BY ALL""",
    )
    assert_percentiles(
        collect_sorted_rows(jobs.approx_order_value_percentiles(spark, data_dir)),
        order_values,
    )


def test_heavy_hitters(spark, data_dir):
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.approx_heavy_hitters(spark, data_dir))
    }
    for column in ("customer_id", "sku"):
        query = f"SELECT {column}, count(*) FROM web_events WHERE {column} NOTNULL GROUP BY 1"
        counts = dict(run_query(data_dir, query))
        total = sum(counts.values())
        for value, count in counts.items():
            if (column, value) in reported:
                estimate, total_rows = reported.pop((column, value))
                assert count >= 0.004 * total and total_rows == total
                assert abs(estimate - count) <= 0.001 * total
            else:
                assert count < 0.005 * total
    assert not reported


def test_heavy_hitters_are_found_when_cardinality_exceeds_counters(spark):
    row_id = col("id")
    value = (
        when(row_id % 200 == 0, "heavy")
        .when(row_id % 260 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(400_000).select(value.alias("key"))
    [(_, key, estimate, _)] = collect_sorted_rows(
        sketches.find_heavy_hitters(df, ["key"], 0.005)
    )
    assert key == "heavy" and estimate == pytest.approx(2_000, abs=400)


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for category, customer in run_query(
        data_dir,
        f"""WITH {SILVER_CTES} SELECT coalesce(category, 'unknown'), customer_id
        FROM copies e LEFT JOIN product_periods p ON p.sku = e.sku
            AND ts::DATE >= valid_from AND ts::DATE < coalesce(superseded, 'infinity')
        WHERE customer_id IS NOT NULL AND ts IS NOT NULL""",
    ):
        audiences[category].add(customer)

    result = sorted(collect_sorted_rows(jobs.approx_audience_overlap(spark, data_dir)))
    assert [row[:2] for row in result] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, intersection_estimate in result:
        exact_union = len(audiences[a] | audiences[b])
        assert_within_tolerance(union_estimate, exact_union, exact_union)
        assert_within_tolerance(
            intersection_estimate, len(audiences[a] & audiences[b]), exact_union
        )
        assert 0 <= intersection_estimate <= union_estimate
