"""Market basket analysis. A basket is the set of distinct SKUs that share an order ID."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stack,
)

from tillhouse.operators.communities import find_communities
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import FrequentItemsets
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import materialize


def mine_association_rules(
    items: DataFrame, min_baskets: int, min_confidence: Fraction
) -> DataFrame:
    """Mine association rules with one or two antecedent SKUs and a single consequent SKU."""
    itemsets = _mine_frequent_itemsets(items, min_baskets)
    pairs = materialize(itemsets.pairs())

    pair_rules = pairs.select(
        "baskets", stack(lit(2), "a", "b", "b", "a").alias("given", "then")
    ).withColumns({"if_sku_1": col("given.item"), "if_baskets": col("given.support")})

    antecedent_cols = ["if_sku_1", "if_sku_2"]
    triple_splits = stack(lit(3), "a", "b", "c", "a", "c", "b", "b", "c", "a")
    triple_rules = lookup_join(
        itemsets.triples(pairs)
        .select("baskets", triple_splits.alias("a", "b", "then"))
        .select("baskets", "then", *_sorted_sku_pair(*antecedent_cols)),
        pairs.select(
            *_sorted_sku_pair(*antecedent_cols), col("baskets").alias("if_baskets")
        ),
        antecedent_cols,
    )

    confidence = col("baskets") / col("if_baskets")
    total_baskets = itemsets.baskets.agg(count("*")).scalar()
    rules = union_all(pair_rules, triple_rules)
    return rules.filter(
        _meets_min_ratio("baskets", min_confidence, col("if_baskets"))
    ).select(
        *antecedent_cols,
        col("then.item").alias("then_sku"),
        "baskets",
        confidence.alias("confidence"),
        (confidence * total_baskets / col("then.support")).alias("lift"),
    )


def find_connected_skus(
    items: DataFrame, min_baskets: int, min_overlap: Fraction
) -> DataFrame:
    """Assign every sold SKU to its connected component in the co-purchase graph.

    Two SKUs share an edge if they co-occur in at least `min_baskets` baskets and their Jaccard
    similarity is at least `min_overlap`. The group ID is the smallest SKU in the component.
    """
    itemsets = _mine_frequent_itemsets(items, min_baskets)
    union_size = col("a.support") + col("b.support") - col("baskets")
    edges = itemsets.pairs().filter(
        _meets_min_ratio("baskets", min_overlap, union_size)
    )
    components = connected_components(edges.select(*_sorted_sku_pair("a", "b")))

    skus = itemsets.items.select(col("item").alias("node")).join(
        components, "node", "left"
    )
    sku_groups = skus.select(
        col("node").alias("sku"), coalesce("root", "node").alias("group_id")
    )
    non_root_counts = components.groupBy(col("root").alias("group_id")).count()
    return lookup_join(sku_groups, non_root_counts, ["group_id"]).select(
        "sku", "group_id", (coalesce("count", lit(0)) + 1).alias("group_size")
    )


def detect_sku_communities(items: DataFrame, min_baskets: int) -> DataFrame:
    """Detect communities in the graph of SKUs that co-occur in at least `min_baskets` baskets."""
    pairs = _mine_frequent_itemsets(items, min_baskets).pairs()
    edges = materialize(
        pairs.select(*_sorted_sku_pair("a", "b"), col("baskets").alias("weight"))
    )
    memberships = find_communities(edges)

    endpoints = edges.select(explode(array("a", "b")).alias("node"), "weight")
    weighted_degrees = endpoints.groupBy("node").agg(F.sum("weight").alias("strength"))
    communities = memberships.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    return lookup_join(
        weighted_degrees.join(memberships, "node"), communities, ["community"]
    ).select(col("node").alias("sku"), "strength", "community_id", "community_size")


def _mine_frequent_itemsets(items: DataFrame, min_baskets: int) -> FrequentItemsets:
    return FrequentItemsets(
        items.select("order_id", "sku").toDF("basket", "item"), min_baskets
    )


def _sorted_sku_pair(min_alias: str, max_alias: str) -> list[Column]:
    sku_cols = ("a.item", "b.item")
    return [least(*sku_cols).alias(min_alias), greatest(*sku_cols).alias(max_alias)]


def _meets_min_ratio(count_col: str, min_ratio: Fraction, total: Column) -> Column:
    """Check the ratio using integer arithmetic, so a count exactly at the threshold passes."""
    return col(count_col) * min_ratio.denominator >= total * min_ratio.numerator
