"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots and added to the posting lists of
the top few. A query probes the posting lists of its own nearest pivots, ranks the postings by the
Spearman footrule distance between the two permutations, and reranks the closest candidates by
exact cosine similarity.

Postings include their vectors, so both steps run locally and only each block's top matches are
shuffled. Large posting lists, and large sets of queries probing one list, are split into blocks.

The number of probes a query needs depends on the number of vectors and on how they cluster, so it
is calibrated against brute-force search when the index is built.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.ranking import top_k_per_group
from tillhouse.session import configure_session, materialize

# Bounds on the number of pivots, which defaults to a sample of 4 * sqrt(n) of the n vectors.
MIN_PIVOTS, MAX_PIVOTS = 256, 16_384

# Lower bound on the calibrated number of posting lists probed per query.
MIN_PROBES = 160

# Number of extra vectors sampled as calibration queries, and neighbours evaluated for each.
TRIAL_QUERIES, TRIAL_NEIGHBOURS = 128, 5

# Rows per chunk when comparing vectors with the pivots, or queries with a block.
CHUNK_ROWS = 128

MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """An inverted index of vectors, keyed by their nearest `pivots`.

    `entries` has the columns `vec_id`, `embedding` and `permutation` (the nearest pivots, in order).
    Each entry appears in the posting lists of its first `postings` pivots, and `probes` is the
    default number of lists searched per query.
    """

    pivots: np.ndarray
    entries: DataFrame
    postings: int
    probes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int | None = None,
        depth: int = 64,
        postings: int = 4,
        target_recall: float = 0.98,
    ) -> "PermutationIndex":
        """Index all valid vectors of the most common dimension by their `depth` nearest pivots.

        `probes` is calibrated so that the probed lists contain a `target_recall` fraction of the
        trial queries' exact neighbours. See `filter_valid_vectors` for which vectors are valid.
        """
        vectors = filter_valid_vectors(vectors)
        dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
        dim, count = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        vectors = vectors.filter(size("embedding") == dim)

        # Take the distinct vectors with the smallest hashes so that the sample is deterministic.
        pivot_count = min(
            pivots or max(MIN_PIVOTS, round(4 * math.sqrt(count))), MAX_PIVOTS
        )
        sample = vectors.select("embedding").distinct().orderBy(xxhash64("embedding"))
        sample = _l2_normalize(
            sample.limit(pivot_count + TRIAL_QUERIES).toArrow()["embedding"], dim
        )
        pivot_vectors = sample[:pivot_count]
        trials = sample[pivot_count:]
        entries = materialize(
            _with_permutation(vectors, pivot_vectors, min(depth, len(pivot_vectors)))
        )

        probes = len(pivot_vectors)
        if probes > MIN_PROBES and len(trials):
            probes = max(
                MIN_PROBES,
                _estimate_probe_count(
                    target_recall, trials, pivot_vectors, entries, postings
                ),
            )
        return cls(pivot_vectors, entries, postings, probes)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        probes: int | None = None,
        rerank_share: float = 0.1,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and cosine `score`.

        Each query searches `probes` posting lists (by default, the calibrated number) and reranks
        the closest `rerank_share` of each block, but at least `8 * k` postings. Ties go to the
        smaller id. A query never matches its own id, and queries that are invalid or have the wrong
        dimension return no rows. Rows that share an id are deduplicated, keeping the best score.
        """
        queries = filter_valid_vectors(queries).filter(
            size("embedding") == self.pivots.shape[1]
        )
        probes = min(probes or self.probes, len(self.pivots))
        query_probes = _build_postings(
            materialize(_with_permutation(queries, self.pivots, probes)), probes
        )
        postings = _build_postings(self.entries, self.postings)

        # The grid is safe to broadcast: it has one row per pivot, so at most `MAX_PIVOTS` rows.
        block_count = ceil(F.count("*") / block_rows).cast("int")
        grid = postings.groupBy("pivot").agg(block_count.alias("rows"))
        grid = grid.join(
            query_probes.groupBy("pivot").agg(block_count.alias("columns")), "pivot"
        )
        grid = broadcast(materialize(grid))
        postings = _assign_grid_cells(
            postings.join(grid, "pivot"), own="row", every="column"
        )
        query_probes = _assign_grid_cells(
            query_probes.join(grid, "pivot"), own="column", every="row"
        )

        pivot_count = len(self.pivots)

        def search_cell(cell_queries: pa.Table, cell_postings: pa.Table) -> pa.Table:
            rerank_count = max(8 * k, math.ceil(rerank_share * len(cell_postings)))
            return _search_block(
                cell_queries, cell_postings, pivot_count, rerank_count, k
            )

        cell_keys = ["pivot", "row", "column"]
        cells = query_probes.groupBy(*cell_keys).cogroup(postings.groupBy(*cell_keys))
        matches = cells.applyInArrow(search_cell, MATCHES_SCHEMA)
        best_scores = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_k_per_group(
            best_scores, ["query_id"], [desc("score"), "vec_id"], k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector."""
    configure_session(vectors.sparkSession)
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Run a blocked brute-force search by fully reranking a single posting list of all vectors."""
    return PermutationIndex.build(vectors, pivots=1).search(queries, k, rerank_share=1)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `approximate`, or 1 if `exact` is empty."""
    hits = exact.join(
        approximate.withColumn("hit", lit(1)), ["query_id", "vec_id"], "left"
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _with_permutation(vectors: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("array<smallint>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalize(embeddings, pivots_bc.value.shape[1])
        cosines = (
            unit_vectors[rows] @ pivots_bc.value.T
            for rows in _chunk_slices(unit_vectors)
        )
        nearest = [_top_k_smallest_indices(-chunk, depth) for chunk in cosines]
        offsets = np.arange(len(unit_vectors) + 1, dtype=np.int32) * depth
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(nearest).astype(np.int16).ravel()
        )

    return vectors.withColumn("permutation", find_nearest_pivots("embedding"))


def _estimate_probe_count(
    share: float,
    trials: np.ndarray,
    pivots: np.ndarray,
    entries: DataFrame,
    postings: int,
) -> int:
    """Estimate the probes needed to cover a `share` of the trial queries' exact neighbours.

    Scans the entries once and shuffles only each batch's top matches.
    """
    probe_ranks = (
        np.argsort(np.argsort(-trials @ pivots.T, axis=1), axis=1).astype(np.int32) + 1
    )
    probe_ranks_bc = entries.sparkSession.sparkContext.broadcast(probe_ranks)
    # Fetch one extra neighbour because each trial query's top match is itself.
    k = TRIAL_NEIGHBOURS + 1

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = trials @ _l2_normalize(batch["embedding"], trials.shape[1]).T
            top_idx = _top_k_smallest_indices(-scores, k)
            trial_idx = np.repeat(np.arange(len(trials)), top_idx.shape[1])
            row_idx = top_idx.ravel()
            pivot_ids = _matrix(batch["permutation"])[row_idx, :postings]
            probes = probe_ranks_bc.value[trial_idx[:, None], pivot_ids].min(axis=1)
            yield pa.record_batch(
                {
                    "trial": trial_idx,
                    "score": scores[trial_idx, row_idx],
                    "probes": probes,
                }
            )

    matches = entries.mapInArrow(
        find_neighbours, "trial bigint, score double, probes int"
    )
    ranked = top_k_per_group(matches, ["trial"], [desc("score"), "probes"], k)
    return (
        ranked.filter(col("rank") > 1).agg(ceil(percentile("probes", share))).first()[0]
    )


def _build_postings(entries: DataFrame, list_count: int) -> DataFrame:
    return entries.withColumn("pivot", explode(F.slice("permutation", 1, list_count)))


def _assign_grid_cells(df: DataFrame, own: str, every: str) -> DataFrame:
    """Hash-partition each pivot's rows along the `own` axis and replicate them along `every`."""
    block = pmod(F.hash("vec_id", "embedding"), f"{own}s")
    all_blocks = explode(sequence(lit(0), col(f"{every}s") - 1))
    return df.select("*", block.alias(own), all_blocks.alias(every)).drop(
        "rows", "columns"
    )


def _search_block(
    queries: pa.Table, postings: pa.Table, pivot_count: int, rerank_count: int, k: int
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(postings):
        matches += _iter_top_matches(
            queries, postings.sort_by("vec_id"), pivot_count, rerank_count, k
        )
    columns = map(np.concatenate, zip(*matches, strict=True))
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _iter_top_matches(
    queries: pa.Table, postings: pa.Table, pivot_count: int, rerank_count: int, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of query ids, matched ids and scores. `postings` must be sorted by id."""
    dim = len(postings["embedding"][0])
    query_ids = queries["vec_id"].to_numpy()
    ids = postings["vec_id"].to_numpy()
    query_vectors, vectors = (
        _l2_normalize(table["embedding"], dim) for table in (queries, postings)
    )
    query_orders, orders = (
        _matrix(table["permutation"]) for table in (queries, postings)
    )
    # Over-fetch so that rows with duplicate ids cannot displace other ids.
    n_duplicates = len(ids) - len(np.unique(ids))

    for rows in _chunk_slices(query_vectors):
        distances = _footrule_distances(query_orders[rows], orders, pivot_count)
        candidates = _top_k_smallest_indices(
            distances * len(ids) + np.arange(len(ids)), rerank_count + n_duplicates
        )
        candidates.sort(axis=1)
        pairs = zip(candidates, query_vectors[rows], strict=True)
        scores = np.array(
            [(vectors[indices] * query).sum(axis=1) for indices, query in pairs]
        )
        scores[ids[candidates] == query_ids[rows, None]] = -np.inf
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + n_duplicates]
        scores, candidates = (
            np.take_along_axis(matrix, top_idx, 1) for matrix in (scores, candidates)
        )
        query_idx, rank = np.nonzero(scores > -np.inf)
        yield query_ids[rows][query_idx], ids[candidates[query_idx, rank]], scores[
            query_idx, rank
        ]


def _footrule_distances(
    query_orders: np.ndarray, orders: np.ndarray, pivot_count: int
) -> np.ndarray:
    """Compute the Spearman footrule distance for each query and posting, over the posting's pivots.
    A pivot missing from the query's permutation is ranked immediately after its last pivot.
    """
    query_count, depth = query_orders.shape
    query_ranks = np.full((pivot_count, query_count), depth, np.int32)
    query_ranks[query_orders, np.arange(query_count)[:, None]] = np.arange(depth)
    rank_diffs = (
        np.abs(query_ranks[pivots] - rank) for rank, pivots in enumerate(orders.T)
    )
    return sum(rank_diffs).T.astype(np.int64)


def _top_k_smallest_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the `k` smallest values in each row, smallest value first."""
    if k >= values.shape[1]:
        return np.argsort(values, axis=1, kind="stable")
    indices = np.argpartition(values, k, axis=1)[:, :k]
    order = np.argsort(np.take_along_axis(values, indices, 1), axis=1, kind="stable")
    return np.take_along_axis(indices, order, 1)


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return unit vectors in double precision. Vectors are first scaled by a power of two, which
    is exact and prevents overflow when squaring."""
    vectors = _matrix(embeddings, dim).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def _chunk_slices(matrix: np.ndarray) -> list[slice]:
    return [
        slice(start, start + CHUNK_ROWS) for start in range(0, len(matrix), CHUNK_ROWS)
    ]
