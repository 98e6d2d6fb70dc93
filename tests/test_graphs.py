"""Tests for the graph jobs against dense linear algebra and pure Python references."""

from collections import Counter

import numpy as np
import pytest

from tests.comparison import run_query, collect_sorted_rows
from tests.workload import workload
from tillhouse.graphs import jobs
from tillhouse.models.sql import SILVER_CTES
from tillhouse.operators.communities import find_communities
from tillhouse.operators.linear import solve_fixed_point


def query_session_transitions(data_dir, stages):
    """Return (state, next state) for each event. The next state is None at the end of a session."""
    return run_query(
        data_dir,
        f"""WITH {SILVER_CTES}
        SELECT (event, sku), if(lead(ts) OVER w < ts + INTERVAL 30 MINUTE,
            lead((event, sku)) OVER w, NULL)
        FROM timeline WHERE sku IS NOT NULL AND event IN {stages}
        WINDOW w AS (PARTITION BY customer_id ORDER BY ts, event_id NULLS FIRST)""",
    )


def build_transition_matrix(transitions):
    states = sorted({state for state, _ in transitions})
    index = {state: position for position, state in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for state, next_state in transitions:
        if next_state is not None:
            counts[index[state], index[next_state]] += 1
    return states, counts


def query_co_purchases(data_dir):
    return run_query(
        data_dir,
        f"""WITH {SILVER_CTES}
        SELECT a.sku, b.sku, count(DISTINCT order_id) AS n
        FROM items a JOIN items b USING (order_id)
        WHERE a.sku < b.sku GROUP BY ALL HAVING n >= 2""",
    )


def max_modularity_gain(edges, supernode_of, community_of):
    """Return the largest integer-scaled modularity gain from moving one supernode between communities."""
    weights_to_community = Counter()
    strengths = Counter()
    volumes = Counter()
    for a, b, weight in (*edges, *((b, a, weight) for a, b, weight in edges)):
        strengths[supernode_of[a]] += weight
        volumes[community_of[a]] += weight
        weights_to_community[supernode_of[a], community_of[b]] += weight * (
            supernode_of[a] != supernode_of[b]
        )
    gains = (
        (target_weight - weights_to_community[supernode, community_of[supernode]])
        * volumes.total()
        - strengths[supernode]
        * (volumes[target] - volumes[community_of[supernode]] + strengths[supernode])
        for (supernode, target), target_weight in weights_to_community.items()
    )
    return max(gains, default=0)


def compute_modularity(edges, community_of):
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes[community_of[a]] += weight
        volumes[community_of[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community_of[a] == community_of[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_pagerank_matches_dense_linear_solve(spark, data_dir):
    states, counts = build_transition_matrix(
        query_session_transitions(data_dir, ["page_view"])
    )
    np.fill_diagonal(counts, 0)
    n = len(states)
    out_weights = counts.sum(axis=1, keepdims=True)
    transition_probs = np.where(
        out_weights > 0, counts / np.maximum(out_weights, 1), np.ones((n, n)) / n
    )
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_probs.T, np.full(n, 0.15) / n
    )

    result = sorted(collect_sorted_rows(jobs.product_pagerank(spark, data_dir)))
    assert [row[0] for row in result] == [sku for _, sku in states]
    assert [row[1] for row in result] == list(out_weights.ravel())
    assert [row[2] for row in result] == pytest.approx(list(scores), rel=1e-8)


def test_conversion_chain_matches_dense_linear_solve(spark, data_dir):
    transitions = query_session_transitions(
        data_dir, ["page_view", "add_to_cart", "checkout_start", "purchase"]
    )
    states, counts = build_transition_matrix(transitions)
    visit_counts = Counter(state for state, _ in transitions)
    is_transient = np.array([name != "purchase" for name, _ in states], dtype=bool)
    transition_probs = (
        counts
        * (is_transient / np.array([visit_counts[state] for state in states]))[:, None]
    )
    conversion_probs = np.linalg.solve(
        np.eye(len(states)) - transition_probs, (~is_transient).astype(float)
    )

    result = sorted(collect_sorted_rows(jobs.conversion_chain(spark, data_dir)))
    assert [row[:3] for row in result] == [
        (*s, visit_counts[s]) for s in states if s[0] != "purchase"
    ]
    assert [row[3] for row in result] == pytest.approx(
        list(conversion_probs[is_transient]), abs=1e-8
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir", "large_dir"])
def test_communities_cover_all_nodes_and_locally_maximize_modularity(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    edges = query_co_purchases(data_dir)
    strengths = Counter()
    for a, b, weight in edges:
        strengths.update({a: weight, b: weight})

    result = collect_sorted_rows(jobs.product_communities(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(strengths.items())
    community_of = {sku: label for sku, _, label, _ in result}
    sizes = Counter(community_of.values())
    for sku, _, label, size in result:
        assert community_of[label] == label <= sku and size == sizes[label]
    assert (
        max_modularity_gain(edges, {sku: sku for sku in community_of}, community_of)
        <= 0
    )
    assert max_modularity_gain(edges, community_of, community_of) <= 0
    if folder == "large_dir":
        assert compute_modularity(edges, community_of) >= 0.4


def test_community_detection_does_not_broadcast_nodes(spark):
    edges_df = spark.sql("VALUES ('a', 'b', 5), ('c', 'd', 5), ('b', 'c', 1)").toDF(
        "a", "b", "weight"
    )
    with workload(spark) as metrics:
        community_of = dict(find_communities(edges_df).collect())
    assert (
        community_of["a"] == community_of["b"] != community_of["c"] == community_of["d"]
    )
    assert "Broadcast" not in metrics.plans


def test_fixed_point_iterations_shuffle_edges_once(spark, override):
    override({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    nodes_df = spark.range(10).selectExpr("id AS node", "0D AS base")
    edges_df = spark.range(10_000).selectExpr(
        "id % 10 AS source", "id % 7 AS target", "1e-4 weight"
    )
    with workload(spark) as metrics:
        assert solve_fixed_point(nodes_df, edges_df).count() == 10
    assert metrics.shuffled_rows < 11_000
