"""Test the generic operators against plain Python on small inputs with nulls, ties and a hot key."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, floor, lit, sort_array

from tests.building import make_df
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tillhouse.operators import itemsets, linear
from tillhouse.operators.asof import (
    asof_join,
    asof_join_daily,
    asof_join_daily_totals,
    with_nearest_neighbours,
)
from tillhouse.operators.communities import find_communities
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.itemsets import FrequentItemsets
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.sequence import (
    with_next_row,
    with_session_start,
    with_trailing_sum,
)

POINTS_SCHEMA = {"key": "string", "ts": "timestamp", "n": "bigint"}
VERSIONS_SCHEMA = {"key": "string", "valid_from": "timestamp", "value": "bigint"}
LINKS_SCHEMA = {"a": "bigint", "b": "bigint", "weight": "bigint"}
NODES_SCHEMA = {"node": "bigint", "base": "double"}
EDGES_SCHEMA = {"source": "bigint", "target": "bigint", "weight": "double"}
BASKET_ITEMS_SCHEMA = {"basket": "bigint", "item": "bigint"}


def generate_points(seed: int, count: int) -> list[tuple]:
    """Generate distinct (key, ts, n) rows on a grid that hits bucket boundaries and the epoch."""
    rng = random.Random(seed)
    points = {
        (
            rng.choice(["hot"] * 3 + ["a", "b", ""]),
            datetime(1970, 1, 1)
            + timedelta(
                minutes=5 * rng.randint(-60, 60), microseconds=rng.choice([0, 0, -1])
            ),
        )
        for _ in range(count)
    }
    return [(*point, index) for index, point in enumerate(sorted(points))]


def test_deduplicate_by_min_respects_null_ordering(spark):
    schema = {"key": "string", "x": "bigint", "y": "bigint"}
    df = make_df(
        spark,
        schema,
        [(None, 1, 1), (None, None, None), (None, None, 9), ("k", 2, None)],
    )
    deduped_df = deduplicate_by_min(
        df, ["key"], ["x", "y"], nulls_last=["y"], copies=F.count("*")
    )
    assert_rows_equal(deduped_df, [(None, None, 9, 3), ("k", 2, None, 1)])


def test_asof_join_picks_latest_version_at_or_before_timestamp(spark):
    versions = [(key, ts, n or None) for key, ts, n in generate_points(1, 60)] + [
        (None, datetime.min, 1)
    ]
    rows = (
        generate_points(2, 200)
        + [(None, datetime(1970, 1, 1), -1), ("hot", None, -2)] * 2
    )

    def get_value_asof(key, ts):
        candidates = [
            v for v in versions if None not in (key, ts) and v[0] == key and v[1] <= ts
        ]
        return candidates[-1][2] if candidates else None

    joined_df = asof_join(
        make_df(spark, POINTS_SCHEMA, rows),
        make_df(spark, VERSIONS_SCHEMA, versions),
        "key",
        "ts",
        ["value"],
    )
    assert_rows_equal(
        joined_df, [(key, ts, n, get_value_asof(key, ts)) for key, ts, n in rows]
    )


@pytest.mark.parametrize("join", [asof_join_daily, asof_join_daily_totals])
def test_daily_asof_joins_forward_fill_gaps_of_any_length(spark, join):
    start = date(1969, 11, 1)
    changes = {0: 1, 1: 1, 2: None, 3: 1, 19: 2, 35: 3, 52: 3, 90: 1}
    versions = [
        ("a", start + timedelta(days=offset), value)
        for offset, value in changes.items()
    ]
    rows = [
        (k, start + timedelta(days=n), n)
        for k in ("a", "b", None)
        for n in range(-3, 130)
    ]

    def get_value_asof(key, n):
        return (
            changes[max(k for k in changes if k <= n)]
            if key == "a" and n >= 0
            else None
        )

    rows += [("a", None, -1), ("a", date.max, 999)]
    daily_df = make_df(spark, POINTS_SCHEMA | {"ts": "date"}, rows)
    history_df = make_df(spark, VERSIONS_SCHEMA | {"valid_from": "date"}, versions)
    expected = [(key, row_date, n, get_value_asof(key, n)) for key, row_date, n in rows]
    assert_rows_equal(join(daily_df, history_df, "key", "ts", ["value"]), expected)


@pytest.mark.parametrize("minutes", [5, 60])
def test_nearest_neighbours_are_found_across_bucket_boundaries(spark, minutes):
    tolerance = timedelta(minutes=minutes)
    left_rows = generate_points(3, 150)
    right_rows = generate_points(4, 100)

    def find_nearest(key, start, end, agg_fn):
        return agg_fn(
            (n for k, ts, n in right_rows if k == key and start <= ts <= end),
            default=None,
        )

    neighbours_df = with_nearest_neighbours(
        make_df(spark, POINTS_SCHEMA, left_rows),
        make_df(spark, VERSIONS_SCHEMA, right_rows),
        "key",
        "ts",
        "valid_from",
        tolerance,
    )
    assert_rows_equal(
        neighbours_df.select("n", "before.value", "after.value"),
        [
            (
                n,
                find_nearest(k, t - tolerance, t, max),
                find_nearest(k, t, t + tolerance, min),
            )
            for k, t, n in left_rows
        ],
    )


def test_next_row_handles_empty_buckets_and_ties(spark):
    rows = sorted(
        generate_points(5, 200)
        + [(key, ts, n + 1000) for key, ts, n in generate_points(5, 40)]
    )
    expected = [
        (row[2], next_row[2] if next_row and next_row[0] == row[0] else None)
        for row, next_row in zip(rows, [*rows[1:], None], strict=True)
    ]
    result_df = with_next_row(make_df(spark, POINTS_SCHEMA, rows), "key", ["ts", "n"])
    assert_rows_equal(result_df.select("n", "next.n"), expected)


def test_new_session_starts_at_exactly_the_gap_threshold(spark):
    rows = generate_points(6, 150)
    gap = timedelta(minutes=30)
    expected = []
    for previous, (key, ts, n) in zip([None, *rows], rows, strict=False):
        same_session = previous and previous[0] == key and ts - previous[1] < gap
        expected.append((n, expected[-1][1] if same_session else ts))
    sessionized_df = with_session_start(
        make_df(spark, POINTS_SCHEMA, rows), "key", "ts", gap
    )
    assert_rows_equal(sessionized_df.select("n", "session_start"), expected)


@pytest.mark.parametrize("minutes", [5, 40])
def test_trailing_sum_excludes_window_start(spark, minutes):
    rows = generate_points(7, 250)
    window_size = timedelta(minutes=minutes)
    expected = [
        (
            key,
            ts,
            n,
            sum(m for k, t, m in rows if k == key and ts - window_size < t <= ts),
        )
        for key, ts, n in rows
    ]
    result_df = with_trailing_sum(
        make_df(spark, POINTS_SCHEMA, rows), "key", "ts", "n", window_size, "total"
    )
    assert_rows_equal(result_df, expected)


def test_running_totals_continue_across_range_partitions(spark, override):
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals_df = with_running_totals(
        spark.range(100), [desc("id")], rank=lit(1), sum=col("id")
    )
    expected = [(n, 100 - n, sum(range(n, 100)), 4950) for n in range(100)]
    assert_rows_equal(totals_df.select("id", "rank", "sum", "sum_total"), expected)


@pytest.mark.parametrize(
    ("tile_items", "least"), [(1, 3), (4, 3), (100, 3), (4, 1), (4, 5)]
)
def test_frequent_itemsets_are_exact_for_any_tile_size(
    spark, monkeypatch, tile_items, least
):
    monkeypatch.setattr(itemsets, "TILE_ITEMS", tile_items)
    rng = random.Random(8)
    sizes = [1, 2, 3, 3, 4] * 6 + [6, 7, 9, 9, 12, 12, 14, 20]
    baskets = [sorted(rng.sample(range(20), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    frequent_itemsets = FrequentItemsets(
        make_df(spark, BASKET_ITEMS_SCHEMA, rows * 2 + [(None, 1), (1, None)]), least
    )
    pairs_df = frequent_itemsets.pairs()
    for result_df, item_cols in (
        (pairs_df, "ab"),
        (frequent_itemsets.triples(pairs_df), "abc"),
    ):
        counts = Counter(
            c for basket in baskets for c in combinations(basket, len(item_cols))
        )
        sorted_items = sort_array(array(*(f"{name}.item" for name in item_cols)))
        expected = [
            (list(items), count) for items, count in counts.items() if count >= least
        ]
        assert_rows_equal(result_df.select(sorted_items, "baskets"), expected)


@pytest.mark.parametrize("size", [300_000, 2_000])
def test_large_baskets_are_counted_without_enumerating_all_pairs(spark, size):
    items_df = spark.range(300_000).toDF("item")
    large_baskets_df = items_df.withColumn("basket", -1 - floor(col("item") / size))
    two_item_baskets_df = items_df.withColumn("basket", floor(col("item") / 2))
    assert (
        FrequentItemsets(large_baskets_df.union(two_item_baskets_df), 2).pairs().count()
        == 150_000
    )


def test_connected_components_of_long_chains_and_a_star(spark):
    shuffled_nodes = random.Random(9).sample(range(100, 140), 40)
    edges = [(n, n + 1, 1) for n in range(40)] + [(299, n, 1) for n in range(200, 230)]
    edges += [
        (a, b, 1) for a, b in zip(shuffled_nodes, shuffled_nodes[1:], strict=False)
    ] + [(500, 500, 1)]
    nodes = {node for a, b, _ in edges for node in (a, b) if node % 100}
    components_df = connected_components(make_df(spark, LINKS_SCHEMA, edges))
    assert_rows_equal(components_df, [(node, node // 100 * 100) for node in nodes])


def test_communities_match_cliques_regardless_of_partitioning(spark):
    cliques = [range(start, start + 5) for start in (0, 10, 20, 30)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges = make_df(spark, LINKS_SCHEMA, edges + [(0, 10, 1), (11, 20, 1)])
    communities_df = find_communities(edges)
    members_df = communities_df.groupBy("community").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert_rows_equal(
        members_df.select("nodes"), [(list(clique),) for clique in cliques]
    )
    assert_rows_equal(
        find_communities(edges.repartition(3)), collect_sorted_rows(communities_df)
    )


@pytest.mark.parametrize("hub_edges", [0, linear.HUB_EDGES])
def test_fixed_point_converges_on_weakly_damped_cycle(spark, monkeypatch, hub_edges):
    monkeypatch.setattr(linear, "HUB_EDGES", hub_edges)
    nodes_df = make_df(spark, NODES_SCHEMA, [(0, 0.0001), (1, 0.0), (2, 0.0), (3, 0.0)])
    edges_df = make_df(spark, EDGES_SCHEMA, [(0, 1, 1.0), (1, 2, 1.0), (2, 0, 0.9999)])
    values = dict(linear.solve_fixed_point(nodes_df, edges_df, max_steps=60).collect())
    assert (
        values == pytest.approx({0: 1, 1: 1, 2: 1, 3: 0}, abs=1e-5) and values[3] == 0
    )


def test_fixed_point_raises_when_not_converged(spark):
    nodes_df = make_df(spark, NODES_SCHEMA, [(0, 1.0)])
    edges_df = make_df(spark, EDGES_SCHEMA, [(0, 0, 1.0)])
    with pytest.raises(linear.NotConvergedError):
        linear.solve_fixed_point(nodes_df, edges_df, max_steps=8)
