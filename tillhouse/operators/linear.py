"""Solve `x = base + A x` for a sparse matrix `A` stored as an edge table."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import materialize, release_materialized

# Values are materialized after each run of steps, together with those of the last few runs.
STEPS_PER_RUN = 6
EXTRAPOLATION_HISTORY_SIZE = 5

# A node with more outgoing edges than this is a hub, which would skew the join onto one task.
HUB_EDGES = 200_000

# Extrapolate only if the predicted residual is smaller than the latest one by this factor.
MIN_EXTRAPOLATION_GAIN = 4.0


class NotConvergedError(RuntimeError):
    """Raised when an iterative computation reaches its step limit without converging."""


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-9, max_steps: int = 2_000
) -> DataFrame:
    """Solve for each `node`'s `value`: its `base` plus the weighted sum of its sources' values.

    Edges run from `source` to `target` with a `weight`, and the powers of their matrix must tend
    to zero. Iteration stops when no value changes by more than `tolerance`, which is relative for
    magnitudes above 1 and absolute otherwise.

    Plain iteration converges slowly on a nearly closed cycle, such as a crawler stuck in a loop.
    Each run of steps therefore starts from the combination of previous results that minimizes the
    residual (Anderson acceleration). Only the residuals' inner products are sent to the driver.
    """
    edges = materialize(edges.select(col("source").alias("node"), "target", "weight"))
    has_hub = (
        not edges.groupBy("node").count().filter(col("count") > HUB_EDGES).isEmpty()
    )
    state = materialize(nodes.select("node", col("base").cast("double")))
    start = col("base")
    for run in range(max_steps // STEPS_PER_RUN):
        recent_runs = range(max(0, run + 1 - EXTRAPOLATION_HISTORY_SIZE), run + 1)
        values = [f"value_{i}" for i in recent_runs]
        residuals = [f"residual_{i}" for i in recent_runs]

        iterated = _run_iterations(
            state.withColumn("start", start), edges, has_hub
        ).withColumns(
            {values[-1]: col("value"), residuals[-1]: col("value") - col("start")}
        )
        next_state, max_delta, gram_matrix = _materialize_and_measure(
            iterated, values, residuals
        )
        release_materialized(state)
        state = next_state
        if max_delta <= tolerance:
            release_materialized(edges)
            return state.select("node", col(values[-1]).alias("value"))
        start = sum(
            col(name) * weight
            for name, weight in zip(
                values, _solve_mixing_weights(gram_matrix), strict=True
            )
        )
    raise NotConvergedError(f"The values were still moving after {max_steps} steps.")


def _run_iterations(state: DataFrame, edges: DataFrame, has_hub: bool) -> DataFrame:
    """Run `STEPS_PER_RUN` plain iterations from `start` and add the result as `value`."""
    base_state = state.withColumn("value", col("base"))
    current = state.withColumn("value", col("start"))
    message_cols = [
        col("target").alias("node"),
        (col("weight") * col("value")).alias("value"),
    ]
    # Spark infers this filter for all but the last step. Making it explicit lets every step reuse
    # the same shuffle of the edges.
    edges = edges.filter(col("target").isNotNull())
    for step in range(1, STEPS_PER_RUN + 1):
        # The values are already partitioned by node, so a step needs a single shuffle, unless
        # a hub's edges must be spread across several tasks.
        values = current.select("node", "value").hint("shuffle_hash")
        joined = (
            lookup_join(edges, values, ["node"], "inner")
            if has_hub
            else edges.join(values, "node")
        )
        # Carry the other state columns through the last aggregation to avoid joining them back.
        base_df = (
            base_state if step == STEPS_PER_RUN else base_state.select("node", "value")
        )
        sums = (F.sum(name).alias(name) for name in base_df.columns if name != "node")
        current = (
            union_all(base_df, joined.select(*message_cols)).groupBy("node").agg(*sums)
        )
    return current


def _materialize_and_measure(
    state: DataFrame, values: list[str], residuals: list[str]
) -> tuple[DataFrame, float, np.ndarray]:
    """Return the materialized state, the latest run's max delta and the residuals' Gram matrix."""
    index_pairs = list(combinations_with_replacement(range(len(residuals)), 2))
    observation = Observation()
    observed = state.select("node", "base", *values, *residuals).observe(
        observation,
        F.max(F.abs(residuals[-1]) / greatest(F.abs(values[-1]), lit(1.0))).alias(
            "movement"
        ),
        *(
            F.sum(col(residuals[i]) * col(residuals[j])).alias(f"{i}_{j}")
            for i, j in index_pairs
        ),
    )
    materialized = materialize(observed)
    metrics = observation.get
    gram_matrix = np.zeros((len(residuals), len(residuals)))
    for i, j in index_pairs:
        gram_matrix[i, j] = gram_matrix[j, i] = metrics[f"{i}_{j}"] or 0.0
    return materialized, metrics["movement"] or 0.0, gram_matrix


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the combined residual.

    Falls back to the latest run alone if the gain is below `MIN_EXTRAPOLATION_GAIN`.
    """
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    weights /= weights.sum()
    if weights @ gram_matrix @ weights > (norms[-1] / MIN_EXTRAPOLATION_GAIN) ** 2:
        weights = np.eye(len(norms))[-1]
    return weights.tolist()
