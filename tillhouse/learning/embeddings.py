"""Product embeddings learned from consecutive page views, and substitute product search."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from tillhouse.operators.joins import lookup_join, hint_shuffle_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.session import materialize, release_materialized

PRODUCT_VECTORS_SCHEMA = {"sku": "string", "vector": "array<double>"}
NUM_PASSES = 3

# The target number of products per LSH bucket, which sets the hyperplanes per band, and the tile
# size. A bucket with more products or queries than fit in one tile is split into several tiles.
BUCKET_PRODUCTS, TILE_ROWS = 256, 2048

# Approximate maximum sizes of the query block and the product block that one task holds.
BLOCK_SEEKERS, BLOCK_PRODUCTS = 2**16, 2**18

# A candidate pair: the indices of the query (`row`) and product (`column`) within their blocks.
PAIR_DTYPE = np.dtype([("row", np.int64), ("column", np.int64), ("cosine", np.float64)])

# The probability that two vectors with cosine 0.7 fall on the same side of a random hyperplane,
# and the maximum probability that they share no bucket, which sets the number of bands.
SAME_SIDE_CHANCE, MISS_CHANCE = 0.75, 0.01


def learn_vectors(co_views: DataFrame, dimensions: int) -> DataFrame:
    """Learn a unit vector for each SKU in `co_views`, the output of `count_adjacent_skus`.

    Vectors are initialized from hashes of the SKU. Each pass moves them towards their neighbors'
    vectors, so products viewed in similar contexts converge (iterated random projection; Chen et
    al., 2019). Unlike Word2Vec, this keeps all vectors on the executors.
    """
    # Upweight repeated transitions and downweight transitions to very popular pages.
    traffic_df = co_views.groupBy("other").agg(F.sum("moves").alias("traffic"))
    edge_weight = (col("moves") ** 2 / col("traffic")).alias("pull")
    edges_df = materialize(
        lookup_join(co_views, traffic_df, ["other"]).select("sku", "other", edge_weight)
    )

    axes = sequence(lit(1), lit(dimensions))
    initial_vector = transform(axes, lambda axis: xxhash64("sku", axis).cast("double"))
    skus_df = edges_df.select("sku").distinct()
    vectors_df = materialize(
        _normalize_vectors(skus_df.withColumn("vector", initial_vector), "vector")
    )

    updated_vector = zip_with("vector", "company", lambda x, y: x + y).alias("vector")
    for _ in range(NUM_PASSES):
        neighbors_df = lookup_join(
            edges_df, vectors_df.toDF("other", "vector"), ["other"]
        )
        context_df = aggregate_vectors(neighbors_df, "sku", "pull", dimensions).toDF(
            "sku", "company"
        )
        updated_df = _normalize_vectors(
            vectors_df.join(context_df, "sku").select("sku", updated_vector), "vector"
        )
        previous_df = vectors_df
        vectors_df = materialize(updated_df)
        release_materialized(previous_df)
    release_materialized(edges_df)
    return vectors_df


def aggregate_vectors(
    df: DataFrame, key: str, weight: str, dimensions: int, **aggregates: Column
) -> DataFrame:
    """Return the L2-normalized weighted sum of `vector` per key, plus any extra `aggregates`."""
    weighted_sum = array(
        *(F.expr(f"sum({weight} * vector[{axis}])") for axis in range(dimensions))
    )
    agg_exprs = (
        expr.alias(name)
        for name, expr in ({"vector": weighted_sum} | aggregates).items()
    )
    return _normalize_vectors(df.groupBy(key).agg(*agg_exprs), "vector")


def find_closest_substitutes(
    co_views: DataFrame, vectors_df: DataFrame, k: int
) -> DataFrame:
    """Return the `k` most similar products for each SKU, with their co-view counts."""
    queries_df = vectors_df.withColumnRenamed("sku", "seeker").withColumn(
        "wanted", lit(k + 1)
    )
    pairs_df = find_nearest_products(
        queries_df, vectors_df.withColumn("bonus", lit(0.0))
    )
    pairs_df = pairs_df.drop("bonus").toDF("sku", "substitute_sku", "similarity")
    pairs_df = pairs_df.filter(col("sku") != col("substitute_sku"))
    ranked_df = top_k_per_group(
        pairs_df, ["sku"], [desc("similarity"), "substitute_sku"], k
    )
    counts_df = co_views.select("sku", "other", "moves").toDF(
        "sku", "substitute_sku", "co_views"
    )
    ranked_df = ranked_df.join(
        hint_shuffle_join(counts_df), ["sku", "substitute_sku"], "left"
    ).fillna({"co_views": 0})
    return ranked_df.select("sku", "rank", "substitute_sku", "similarity", "co_views")


def find_nearest_products(queries_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return approximate nearest-neighbor candidates as `seeker`, `sku`, `cosine` and `bonus`.

    Each query has an ID, `seeker`, and a number of results to return, `wanted`.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002): vectors are compared
    if they share a bucket in any band, and each tile of a bucket yields the nearest products for
    its queries. A task processes all bands for one query block and one product block, so vectors
    are not replicated per band. It emits only the top `wanted` candidates per query, ranked by
    cosine similarity plus the product's `bonus`.
    """
    num_queries = max(1, queries_df.count())
    num_products = max(1, products_df.count())
    num_planes = max(1, round(math.log2(num_products / BUCKET_PRODUCTS)))
    num_bands = math.ceil(
        math.log(MISS_CHANCE) / math.log1p(-(SAME_SIDE_CHANCE**num_planes))
    )
    parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
    query_block_size = min(
        BLOCK_SEEKERS, max(TILE_ROWS, math.ceil(num_queries / parallelism))
    )
    num_blocks = {
        "row": math.ceil(num_queries / query_block_size),
        "column": math.ceil(num_products / BLOCK_PRODUCTS),
    }

    def group_by_block(
        df: DataFrame, key: str, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        block_id = pmod(F.hash(key), lit(num_blocks[hash_axis])).alias(hash_axis)
        replica_id = explode(
            sequence(lit(0), lit(num_blocks[replicate_axis] - 1))
        ).alias(replicate_axis)
        return df.select("*", block_id, replica_id).groupBy("row", "column")

    def search_block(queries: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("sku")
        top_pairs = np.empty(0, PAIR_DTYPE)
        if len(queries) and len(products):
            candidates = _generate_candidates(queries, products, num_bands, num_planes)
            top_pairs = _top_k_candidates(
                candidates, queries["wanted"].to_numpy(), products["bonus"].to_numpy()
            )
        matches = products.select(["sku", "bonus"]).take(top_pairs["column"])
        arrays = [
            queries["seeker"].take(top_pairs["row"]),
            matches["sku"],
            top_pairs["cosine"],
            matches["bonus"],
        ]
        return pa.table(arrays, ["seeker", "sku", "cosine", "bonus"])

    products_df = products_df.select(
        "sku", "vector", "bonus", xxhash64("sku").alias("sku_hash")
    )
    # Rename `vector`: both sides may derive from one table, and cogroup drops a column they share.
    blocks = group_by_block(
        queries_df.withColumnRenamed("vector", "sought"), "seeker", "row", "column"
    )
    blocks = blocks.cogroup(group_by_block(products_df, "sku", "column", "row"))
    return blocks.applyInArrow(
        search_block, "seeker string, sku string, cosine double, bonus double"
    )


def _generate_candidates(
    queries: pa.Table, products: pa.Table, num_bands: int, num_planes: int
) -> Iterator[np.ndarray]:
    """Yield one array of pairs per band: each query's `wanted` nearest products in each tile."""
    query_vectors = _matrix(queries["sought"])
    product_vectors = _matrix(products["vector"])
    wanted = queries["wanted"].to_numpy()
    hashes = products["sku_hash"].to_numpy()
    normals = np.random.default_rng(0).normal(
        size=(query_vectors.shape[1], num_bands * num_planes)
    )
    for band in np.split(normals, num_bands, axis=1):
        band_pairs = [np.empty(0, PAIR_DTYPE)]
        for rows, columns in _iter_tiles(
            _group_by_lsh_bucket(query_vectors, band),
            _group_by_lsh_bucket(product_vectors, band),
            hashes,
        ):
            pairs = _top_k_in_tile(
                query_vectors[rows] @ product_vectors[columns].T, wanted[rows]
            )
            pairs["row"], pairs["column"] = rows[pairs["row"]], columns[pairs["column"]]
            band_pairs.append(pairs)
        yield np.concatenate(band_pairs)


def _group_by_lsh_bucket(
    vectors: np.ndarray, band: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each LSH bucket of a band to the indices of its vectors, in ascending order."""
    hash_codes = (vectors @ band > 0) @ (1 << np.arange(band.shape[1]))
    order = np.argsort(hash_codes, kind="stable")
    buckets, starts = np.unique(hash_codes[order], return_index=True)
    return dict(zip(buckets.tolist(), np.split(order, starts[1:]), strict=True))


def _iter_tiles(
    query_buckets: dict[int, np.ndarray],
    product_buckets: dict[int, np.ndarray],
    hashes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for bucket in sorted(query_buckets.keys() & product_buckets.keys()):
        rows = query_buckets[bucket]
        columns = product_buckets[bucket]
        tile_ids = hashes[columns] % math.ceil(len(columns) / TILE_ROWS)
        for tile_id in np.flatnonzero(np.bincount(tile_ids)):
            for start in range(0, len(rows), TILE_ROWS):
                yield rows[start : start + TILE_ROWS], columns[tile_ids == tile_id]


def _top_k_in_tile(cosines: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return each row's top `wanted` cosines to six decimals; ties go to the lowest column."""
    num_rows, num_columns = cosines.shape
    sort_keys = np.rint(cosines * 1e6)
    sort_keys -= np.arange(num_columns) / num_columns
    thresholds = np.sort(sort_keys, axis=1)[
        np.arange(num_rows), np.maximum(num_columns - wanted, 0)
    ]
    flat_indices = np.flatnonzero(sort_keys >= thresholds[:, None])
    pairs = np.empty(len(flat_indices), PAIR_DTYPE)
    pairs["row"], pairs["column"] = np.divmod(flat_indices, num_columns)
    pairs["cosine"] = cosines.ravel()[flat_indices].round(6)
    return pairs


def _top_k_candidates(
    candidates: Iterator[np.ndarray], wanted: np.ndarray, bonus: np.ndarray
) -> np.ndarray:
    """Return each row's top `wanted` distinct pairs, ranked by cosine plus `bonus`."""
    thresholds = np.full(len(wanted), -np.inf)

    def score_pairs(pairs: np.ndarray) -> np.ndarray:
        return (pairs["cosine"] + bonus[pairs["column"]]).round(12)

    def merge_top_k(batches: list[np.ndarray]) -> np.ndarray:
        pairs = np.concatenate(batches)
        pairs = pairs[
            np.unique(pairs["row"] * len(bonus) + pairs["column"], return_index=True)[1]
        ]
        pairs = pairs[np.lexsort((-score_pairs(pairs), pairs["row"]))]
        rows = pairs["row"].copy()
        remaining_slots = wanted[rows] - (
            np.arange(len(rows)) - np.searchsorted(rows, rows)
        )
        thresholds[rows[remaining_slots == 1]] = score_pairs(
            pairs[remaining_slots == 1]
        )
        return pairs[remaining_slots > 0]

    buffer = [np.empty(0, PAIR_DTYPE)]
    for pairs in candidates:
        buffer.append(pairs[score_pairs(pairs) >= thresholds[pairs["row"]]])
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            buffer = [merge_top_k(buffer)]
    return merge_top_k(buffer)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _normalize_vectors(df: DataFrame, vector: str) -> DataFrame:
    # Start the sum at a tiny epsilon to avoid division by zero; zero vectors stay unchanged.
    normalized = aggregate(
        vector,
        lit(1e-300),
        lambda acc, x: acc + x * x,
        lambda squared_norm: transform(vector, lambda x: x / sqrt(squared_norm)),
    )
    return df.withColumn(vector, normalized)
