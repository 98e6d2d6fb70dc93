import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_rows_equal
from tillhouse.llm import jobs, permutation_index
from tillhouse.llm.corpus import read_table
from tillhouse.llm.permutation_index import (
    PermutationIndex,
    _footrule_distances,
    find_exact_neighbours,
    compute_recall,
)


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["pivot", "score", "row", "permutation"], lit("x"))
    )


def brute_force_neighbours(rows, query_ids):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:5]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return neighbours


def test_footrule_distance_sums_pivot_rank_differences():
    permutations = np.array([[0, 1], [1, 0], [3, 2]])
    assert _footrule_distances(
        np.array([[0, 1, 2]]), permutations, pivot_count=4
    ).tolist() == [[0, 2, 3 + 1]]


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_recall_against_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_neighbours(
        rows, [row.vec_id for row in rows if row.vec_id % 50 == 0]
    )
    actual = jobs.nearest_neighbours(spark, data_dir).collect()
    scores = {(row.query_id, row.vec_id): row.score for row in actual}
    hits = [row for row in expected if (row[0], row[2]) in scores]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        scores[row[0], row[2]] == pytest.approx(row[3], abs=1e-14) for row in hits
    )


def test_skewed_posting_lists_are_split_and_ties_break_by_lowest_id(spark):
    points = np.random.default_rng(1).normal(size=(200, 8)).tolist()
    rows = list(enumerate(points + [points[0]] * 100))
    vectors_df = make_vectors_df(spark, rows)
    index = PermutationIndex.build(vectors_df, pivots=8, postings=2)
    assert index.entries.count() == len(rows)
    result_df = index.search(vectors_df, rerank_share=1, block_rows=64)
    assert_rows_equal(result_df, brute_force_neighbours(rows, range(len(rows))))


def test_recall_is_measured_against_blocked_exact_search(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(400, 16)).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = find_exact_neighbours(vectors_df, queries_df)
    assert_rows_equal(exact_df, brute_force_neighbours(rows, range(0, 400, 20)))
    index = PermutationIndex.build(vectors_df)
    assert compute_recall(
        index.search(queries_df, probes=1), exact_df
    ) < compute_recall(index.search(queries_df), exact_df)


def test_probe_count_adapts_to_vector_distribution(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "MIN_PROBES", 1)
    scattered = np.random.default_rng(3).normal(size=(2000, 32))
    clustered = np.repeat(scattered[:100], 20, axis=0) + 0.1 * scattered
    probe_counts = []
    for points in (clustered, scattered):
        rows = list(enumerate(points.tolist()))
        vectors_df = make_vectors_df(spark, rows)
        index = PermutationIndex.build(vectors_df)
        result_df = index.search(vectors_df.filter("vec_id % 20 = 0")).select(
            "query_id", "vec_id"
        )
        exact_pairs = {
            (row[0], row[2]) for row in brute_force_neighbours(rows, range(0, 2000, 20))
        }
        assert len(exact_pairs & set(result_df.collect())) >= 0.9 * len(exact_pairs)
        probe_counts.append(index.probes)
    assert 4 * probe_counts[0] < probe_counts[1] < len(index.pivots) / 2


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1e200, 0.0]),
        (2, [3e-200, 4e-200]),
        (2, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(3, [-1.0, 0.0])] * 2 + list(enumerate(invalid_vectors, 10))
    vectors_df = make_vectors_df(spark, rows)
    assert_rows_equal(
        PermutationIndex.build(vectors_df).search(vectors_df),
        [
            (1, 1, 2, 0.6),
            (1, 2, 3, -1.0),
            (2, 1, 1, 0.6),
            (2, 2, 3, 0.0),
            (3, 1, 2, 0.0),
            (3, 2, 1, -1.0),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_is_empty_with_fewer_than_two_vectors(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert PermutationIndex.build(vectors_df).search(vectors_df).isEmpty()
