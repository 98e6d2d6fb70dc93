"""Recommendations of products that a customer has not yet added to a cart or bought.

Product embeddings are learned from all product-to-product transitions within sessions. A
customer's vector is the weighted sum of the vectors of the products they interacted with.
Candidates come from an approximate nearest-neighbor search, which avoids scoring every customer
against every product. Popular products are also candidates, and backfill the list when the search
returns too few. Every candidate is scored on both cosine similarity and popularity, regardless of
its source.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
)

from tillhouse.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_START,
    PURCHASE,
    FUNNEL_STAGES,
    is_event,
)
from tillhouse.graphs.journeys import count_adjacent_skus
from tillhouse.learning.embeddings import (
    learn_vectors,
    find_nearest_products,
    aggregate_vectors,
)
from tillhouse.models.events import filter_customer_events
from tillhouse.operators.joins import lookup_join, hint_shuffle_join, union_all
from tillhouse.operators.ranking import top_k_per_group, with_rank
from tillhouse.session import materialize

DIMENSIONS = 32

# The product at popularity rank n gets a score bonus of POPULARITY_WEIGHT / n.
POPULARITY_WEIGHT = 2.0
RANKS_PER_CHUNK = 1_000


def generate_recommendations(events: DataFrame, k: int) -> DataFrame:
    """Return `k` new products per customer with an interaction, or fewer if no more exist."""
    interactions_df = materialize(
        filter_customer_events(events)
        .filter(
            is_event(ADD_TO_CART, CHECKOUT_START, PURCHASE) & col("sku").isNotNull()
        )
        .groupBy("customer_id", "sku")
        .agg(log1p(count("*")).alias("interest"))
    )
    customer_counts_df = interactions_df.groupBy("sku").agg(
        count("*").alias("customers")
    )
    popularity_df = with_rank(
        customer_counts_df, [desc("customers"), "sku"], "popularity"
    )
    customer_vectors_df, product_vectors_df = _build_customer_and_product_vectors(
        interactions_df, events, k
    )
    bonus = (POPULARITY_WEIGHT / col("popularity")).alias("bonus")
    products_df = materialize(
        popularity_df.select("sku", "popularity", bonus).join(
            product_vectors_df, "sku", "left"
        )
    )

    candidates_df = union_all(
        _get_vector_candidates(customer_vectors_df, products_df),
        _with_cosine_similarity(
            _get_popularity_candidates(interactions_df, products_df, k),
            customer_vectors_df,
        ),
        interactions_df,
    )
    score = F.round(F.max(col("cosine") + col("bonus")), 12)
    scored_df = (
        candidates_df.groupBy("customer_id", "sku")
        .agg(count("interest").alias("owned"), score.alias("score"))
        .filter(col("owned") == 0)
    )
    ranked_df = top_k_per_group(scored_df, ["customer_id"], [desc("score"), "sku"], k)
    return ranked_df.select("customer_id", "rank", "sku", "score")


def _build_customer_and_product_vectors(
    interactions_df: DataFrame, events: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the customer vectors and the vectors of products with at least one interaction."""
    vectors_df = learn_vectors(
        materialize(count_adjacent_skus(events, list(FUNNEL_STAGES))), DIMENSIONS
    )
    product_vectors_df = materialize(
        vectors_df.join(interactions_df.select("sku").distinct(), "sku")
    )
    interaction_vectors_df = lookup_join(
        interactions_df, hint_shuffle_join(product_vectors_df), ["sku"], "inner"
    )
    customer_vectors_df = aggregate_vectors(
        interaction_vectors_df,
        "customer_id",
        "interest",
        DIMENSIONS,
        wanted=count("*") + k,
    )
    return materialize(customer_vectors_df), product_vectors_df


def _with_cosine_similarity(
    candidates_df: DataFrame, customer_vectors_df: DataFrame
) -> DataFrame:
    """Replace `vector` with its cosine similarity to the customer's, or 0 if either is missing."""
    customer_vectors_df = customer_vectors_df.select(
        "customer_id", col("vector").alias("taste")
    )
    cosine = sum(col("taste")[axis] * col("vector")[axis] for axis in range(DIMENSIONS))
    cosine = coalesce(F.round(cosine, 6), lit(0.0)).alias("cosine")
    return lookup_join(candidates_df, customer_vectors_df, ["customer_id"]).select(
        "customer_id", "sku", cosine, "bonus"
    )


def _get_vector_candidates(
    customer_vectors_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return nearest-neighbor candidates for the top n + k scores of a customer with n products."""
    queries_df = customer_vectors_df.withColumnRenamed("customer_id", "seeker")
    nearest_df = find_nearest_products(
        queries_df, products_df.dropna(subset=["vector"])
    )
    return nearest_df.withColumnRenamed("seeker", "customer_id")


def _get_popularity_candidates(
    interactions_df: DataFrame, products_df: DataFrame, k: int
) -> DataFrame:
    """Return the n + k most popular products for a customer with n, so that at least k are new."""
    max_ranks_df = interactions_df.groupBy("customer_id").agg(
        (count("*") + k).alias("depth")
    )
    # Generate ranks in chunks to avoid one huge array for a very active customer.
    chunk_starts = sequence(lit(1), "depth", lit(RANKS_PER_CHUNK))
    ranks = sequence("first", least(col("first") + (RANKS_PER_CHUNK - 1), "depth"))
    chunks_df = max_ranks_df.withColumn("first", explode(chunk_starts))
    customer_ranks_df = chunks_df.select(
        "customer_id", explode(ranks).alias("popularity")
    )
    return lookup_join(
        customer_ranks_df, hint_shuffle_join(products_df), ["popularity"], "inner"
    )
