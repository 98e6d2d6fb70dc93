"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and no iteration increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, release_materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges `a`-`b`, map each non-root `node` to `root`, the minimum of its component."""
    oriented = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(oriented.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        previous = edges
        edges = materialize(_small_star(_large_star(edges)))
        release_materialized(previous)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    rewired = lookup_join(edges, min_neighbours, ["node"]).select(
        child.alias("node"), col("least").alias("root")
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    is_non_leaf_child = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_non_leaf_child.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )
