"""Tests for LSH nearest-neighbour search over product vectors, against a NumPy reference."""

import numpy as np
import pytest

from tests.workload import workload
from tillhouse.learning import embeddings
from tillhouse.session import materialize

PRODUCTS, WANTED, PLANES, BANDS = 256, 4, 5, 17
SKUS = [f"{i:03d}" for i in range(PRODUCTS)]


@pytest.fixture
def vectors(monkeypatch):
    """Return unit vectors duplicated to create cosine ties; shrink buckets to force many bands."""
    monkeypatch.setattr(embeddings, "BUCKET_PRODUCTS", PRODUCTS // 2**PLANES)
    matrix = np.tile(np.random.default_rng(1).normal(size=(PRODUCTS // 2, 8)), (2, 1))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_products_df(spark, vectors, bonus):
    rows = list(zip(SKUS, vectors.tolist(), bonus.tolist(), strict=True))
    schema = "sku string, vector array<double>, bonus double"
    return materialize(spark.createDataFrame(rows, schema))


def reference_search(vectors, bonus):
    hyperplanes = np.random.default_rng(0).normal(
        size=(vectors.shape[1], BANDS * PLANES)
    )
    signatures = (vectors @ hyperplanes > 0).reshape(-1, BANDS, PLANES)
    for query_idx, similarities in enumerate((vectors @ vectors.T).round(6)):
        ranked_indices = np.argsort(-similarities, kind="stable")
        band_matches = (
            (signatures[ranked_indices] == signatures[query_idx]).all(axis=2).T
        )
        candidates = {
            idx for mask in band_matches for idx in ranked_indices[mask][:WANTED]
        }
        top_k = sorted((-similarities[idx] - bonus[idx], idx) for idx in candidates)[
            :WANTED
        ]
        yield from ((SKUS[query_idx], SKUS[idx], similarities[idx]) for _, idx in top_k)


def test_search_selects_top_k_across_bands_without_shuffling_candidates(spark, vectors):
    bonus = 2 / np.arange(1, PRODUCTS + 1)
    products = make_products_df(spark, vectors, bonus)
    queries = products.selectExpr("sku AS seeker", "vector", f"{WANTED} AS wanted")
    with workload(spark) as metrics:
        results = embeddings.find_nearest_products(queries, products).collect()
    assert sorted(row[:3] for row in results) == sorted(
        reference_search(vectors, bonus)
    )
    assert metrics.shuffled_rows < 3 * PRODUCTS


def test_substitutes_are_independent_of_block_and_tile_size(
    spark, vectors, monkeypatch
):
    for name, size in {
        "BLOCK_SEEKERS": 100,
        "BLOCK_PRODUCTS": 128,
        "TILE_ROWS": 6,
    }.items():
        monkeypatch.setattr(embeddings, name, size)
    bonus = np.zeros(PRODUCTS)
    products = make_products_df(spark, vectors, bonus).drop("bonus")
    co_views = materialize(
        spark.sql("SELECT '000' AS sku, '128' AS other, 1L AS moves")
    )
    with workload(spark) as metrics:
        results = embeddings.find_closest_substitutes(
            co_views, products, WANTED - 1
        ).collect()
    expected = [pair for pair in reference_search(vectors, bonus) if pair[0] != pair[1]]
    actual = [(row.sku, row.substitute_sku, row.similarity) for row in results]
    assert sorted(actual) == sorted(expected)
    assert (
        metrics.shuffled_rows < 2 * BANDS * PRODUCTS
        and "Broadcast" not in metrics.plans
    )
