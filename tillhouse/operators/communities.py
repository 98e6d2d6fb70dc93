"""Community detection with a parallel version of the Louvain method (Blondel et al., 2008).

All joins are shuffle joins, as broadcasting would collect one row per node several times in
every iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    get,
    lit,
    posexplode,
    stack,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join, hint_shuffle_join, union_all
from tillhouse.session import materialize, release_materialized


def find_communities(input_edges: DataFrame) -> DataFrame:
    """Return the `community` of each `node`, given edges `a`-`b` with an integer `weight`.

    Alternates between moving single nodes and moving whole communities to the neighbouring
    community with the highest modularity gain, until neither improves modularity. Moves only
    follow edges and all decisions use exact arithmetic, so the result is deterministic.
    """
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    edges = materialize(input_edges.select(both_directions, "weight"))
    total_weight = edges.agg(F.sum("weight")).first()[0] or 0
    labels = _init_singleton_communities(edges)
    has_merged = True
    while has_merged:
        labels, _ = _run_local_moving(edges, labels, total_weight)
        coarse_edges = _relabel(_relabel(edges, "node", labels), "neighbour", labels)
        coarse_edges = coarse_edges.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        )
        coarse_edges = materialize(coarse_edges)
        coarse_labels, has_merged = _run_local_moving(
            coarse_edges, _init_singleton_communities(coarse_edges), total_weight
        )
        if has_merged:
            previous = labels
            labels = materialize(_relabel(labels, "community", coarse_labels))
            release_materialized(previous)
        release_materialized(coarse_edges, coarse_labels)
    release_materialized(edges)
    return labels.select("node", "community")


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    return materialize(strengths.withColumn("community", col("node")))


def _run_local_moving(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> tuple[DataFrame, bool]:
    """Move nodes until no move improves modularity. Return the labels and whether any moved."""
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    has_moved = False
    while True:
        observation = Observation()
        proposals = _find_best_moves(non_loop_edges, labels, total_weight).observe(
            observation, count("target").alias("n")
        )
        proposals = materialize(proposals)
        if not observation.get["n"]:
            release_materialized(proposals)
            return labels, has_moved
        release_materialized(labels)
        labels = materialize(_apply_safe_moves(proposals))
        has_moved = True
        release_materialized(proposals)


def _find_best_moves(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    """Add each node's best `target` community and its `gain`. `target` is null if no move gains."""
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    labels_with_volume = lookup_join(
        labels, hint_shuffle_join(volumes), ["community"], "inner"
    )
    neighbour_labels = labels_with_volume.select(
        col("node").alias("neighbour"), "community", "volume"
    )
    current_labels = labels_with_volume.select(
        "node", "community", "volume", lit(0).alias("weight")
    )
    candidates = union_all(
        current_labels,
        lookup_join(edges, hint_shuffle_join(neighbour_labels), ["neighbour"], "inner"),
    )
    candidates = candidates.groupBy("node", col("community").alias("option"), "volume")
    candidates = candidates.agg(F.sum("weight").cast("decimal(19,0)").alias("tie"))

    strength = col("strength")
    is_current = col("option") == col("community")
    volume_without_node = col("volume") - when(is_current, strength).otherwise(0)
    score = col("tie") * total_weight - strength * volume_without_node.cast(
        "decimal(19,0)"
    )
    best = F.max(struct(score.alias("worth"), "option"))
    gain = best["worth"] - F.max(when(is_current, score))
    per_node = lookup_join(candidates, hint_shuffle_join(labels), ["node"], "inner")
    per_node = per_node.groupBy("node", "strength", "community")
    return per_node.agg(
        gain.alias("gain"), when(gain > 0, best["option"]).alias("target")
    )


def _apply_safe_moves(proposals: DataFrame) -> DataFrame:
    """Return the labels after applying the moves that are guaranteed to raise modularity together.

    Each community either only loses or only gains nodes, in the direction of the best move that
    involves it. Nodes that enter or leave a community concurrently reduce each other's gain. A
    move's gain must exceed that whole penalty, unless it is the best move for both its source and
    its target, so the best move overall is always applied.
    """
    rank = struct("gain", "node")
    endpoints = posexplode(array("community", "target")).alias("side", "end")
    endpoints = proposals.dropna(subset=["target"]).select(
        "node", "strength", "gain", endpoints
    )
    strength_by_side = (
        F.sum(when(col("side") == side, col("strength"))) for side in (0, 1)
    )
    community_stats = endpoints.groupBy("end").agg(
        F.max(struct(rank.alias("rank"), "side")).alias("best"),
        array(*strength_by_side).alias("crowd"),
    )
    concurrent_strength = F.sum(get("crowd", "side") - col("strength")).cast(
        "decimal(19,0)"
    )
    exceeds_penalty = F.max("gain") > F.max("strength") * concurrent_strength
    is_best = bool_and(rank == col("best.rank"))
    is_accepted = bool_and(col("side") == col("best.side")) & (
        is_best | exceeds_penalty
    )
    decisions = lookup_join(
        endpoints, hint_shuffle_join(community_stats), ["end"], "inner"
    )
    decisions = decisions.groupBy("node").agg(is_accepted.alias("moves"))
    community = when(col("moves"), col("target")).otherwise(col("community"))
    joined = proposals.join(hint_shuffle_join(decisions), "node", "left")
    return joined.select("node", "strength", community.alias("community"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(col("node").alias(column), col("community").alias("_label"))
    labelled = lookup_join(df, hint_shuffle_join(mapping), [column])
    return labelled.drop(column).withColumnRenamed("_label", column)
