"""Frequent itemset mining: exact counts of the item pairs and triples with a minimum support.

Pairing all items of a basket is quadratic in its size, so candidates are pruned first:

* Infrequent items are dropped, and a triple is only generated from two frequent pairs.
* For a minimum support of n, each item skips the n - 1 largest of its large baskets (prefix
  filtering; Chaudhuri et al., 2006). A frequent itemset is still generated by the smallest basket
  that contains it, but a huge basket generates nothing unless n - 1 larger ones share its items.
* The few baskets skipped by a candidate's items are then looked up to complete its count.

The remaining items of a large basket are split into tiles that are processed by different tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.session import materialize

# Target number of items per tile. Baskets with more items than this are considered large.
TILE_ITEMS = 32


class FrequentItemsets:
    """Find frequent itemsets in rows of `basket` and `item`. Duplicate rows count once.

    `items` lists every item with its `support`, the number of baskets that contain it. In the
    itemsets, columns `a`, `b` and `c` are structs with `item` and `support`, in ascending order
    of support.
    """

    def __init__(self, df: DataFrame, min_baskets: int):
        self.min_baskets = min_baskets
        distinct_rows = df.select("basket", "item").dropna().distinct()
        basket_sizes = distinct_rows.groupBy("basket").agg(count("*").alias("size"))
        large_baskets = basket_sizes.filter(col("size") > TILE_ITEMS)
        basket_items = materialize(
            lookup_join(distinct_rows, large_baskets, ["basket"])
        )
        self.baskets = basket_items.select("basket").distinct()
        self.items = basket_items.groupBy("item").agg(count("*").alias("support"))
        self._in_large_baskets = basket_items.filter(col("size").isNotNull())

        size_order = [desc("size"), "basket"]
        skipped_baskets = (
            top_k_per_group(
                self._in_large_baskets, ["item"], size_order, min_baskets - 1
            )
            .groupBy("item")
            .agg(sort_array(collect_list("basket")).alias("sat_out"))
        )
        frequent_items = (
            self.items.filter(col("support") >= min_baskets)
            .join(skipped_baskets, "item", "left")
            .withColumn("sat_out", coalesce("sat_out", array()))
        )
        candidate_items = lookup_join(basket_items, frequent_items, ["item"], "inner")
        self._proposers = candidate_items.filter(
            ~array_contains("sat_out", col("basket"))
        ).select(
            "basket",
            coalesce(ceil(col("size") / TILE_ITEMS), lit(1)).alias("tiles"),
            struct("support", "item", "sat_out").alias("member"),
        )

    def pairs(self) -> DataFrame:
        """Return the frequent pairs `a`, `b` with their number of `baskets`."""
        return self._frequent(self._proposed_pairs(), ["a", "b"])

    def triples(self, pairs: DataFrame) -> DataFrame:
        """Return the frequent triples `a`, `b`, `c` and their `baskets` count, given `pairs()`."""
        frequent_pairs = lookup_join(
            self._proposed_pairs(), pairs.select("a", "b"), ["a", "b"], "left_semi"
        )
        extensions = frequent_pairs.withColumnRenamed("b", "member")
        return self._frequent(
            _generate_pairs(extensions, ["basket", "a"], "b", "c"), ["a", "b", "c"]
        )

    def _proposed_pairs(self) -> DataFrame:
        return _generate_pairs(self._proposers, ["basket"], "a", "b")

    def _frequent(self, candidates: DataFrame, item_cols: Sequence[str]) -> DataFrame:
        """Count candidates, add skipped baskets containing the itemset, and filter by support."""
        skipped_baskets = array_distinct(
            concat(*(f"{item_col}.sat_out" for item_col in item_cols))
        )
        partial_counts = candidates.groupBy(*item_cols).agg(
            count("*").alias("proposed"), F.max(size(skipped_baskets)).alias("unseen")
        )
        viable = partial_counts.filter(
            col("proposed") + col("unseen") >= self.min_baskets
        )
        fully_counted = viable.filter(col("unseen") == 0).drop("unseen")
        checks = viable.withColumn("basket", explode(skipped_baskets))
        contains_all = lit(True)
        for item_col in item_cols:
            large_basket_items = self._in_large_baskets.withColumnRenamed(
                "size", f"holds_{item_col}"
            )
            probe_rows = checks.withColumn("item", col(f"{item_col}.item"))
            checks = lookup_join(probe_rows, large_basket_items, ["basket", "item"])
            contains_all &= col(f"holds_{item_col}").isNotNull()

        support = F.max("proposed") + count_if(contains_all)
        verified_counts = checks.groupBy(*item_cols).agg(support.alias("baskets"))
        return verified_counts.filter(col("baskets") >= self.min_baskets).union(
            fully_counted
        )


def _generate_pairs(
    members: DataFrame, group_keys: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Generate each sorted pair of members per group, using a self-join on bounded-size tiles."""
    own_tile = pmod(xxhash64("member.item"), "tiles")
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    left = members.select("*", own_tile.alias("row"), all_tiles.alias("column"))
    right = members.select(
        *group_keys, "member", all_tiles.alias("row"), own_tile.alias("column")
    )
    return (
        left.withColumnRenamed("member", left_col)
        .join(
            right.withColumnRenamed("member", right_col), [*group_keys, "row", "column"]
        )
        .filter(col(left_col) < col(right_col))
        .drop("row", "column")
    )
