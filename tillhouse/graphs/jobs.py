"""Product-graph jobs on the bronze feeds in `data_dir`."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.graphs import baskets, journeys
from tillhouse.models.events import event_fact, build_fact_with_selective_dedup
from tillhouse.models.orders import order_items
from tillhouse.sources.feeds import FeedReader


def basket_rules(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    min_confidence: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Mine association rules with one or two antecedent products from order baskets."""
    items = order_items(FeedReader(spark, data_dir).opdb)
    return baskets.mine_association_rules(items, min_baskets, min_confidence)


def product_groups(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    min_overlap: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.find_connected_skus(
        order_items(FeedReader(spark, data_dir).opdb), min_baskets, min_overlap
    )


def product_communities(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Detect densely connected product communities in the co-purchase graph."""
    return baskets.detect_sku_communities(
        order_items(FeedReader(spark, data_dir).opdb), min_baskets
    )


def product_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank over page-view transitions."""
    return journeys.compute_pagerank(
        event_fact(FeedReader(spark, data_dir).web_events), damping
    )


def conversion_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a purchase from each funnel stage and product."""
    return journeys.compute_purchase_probabilities(
        build_fact_with_selective_dedup(
            event_fact, FeedReader(spark, data_dir).web_events
        )
    )
