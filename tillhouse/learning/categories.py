"""Predict a product's category from the words in its title."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    least,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from tillhouse.models.dimensions import PRODUCT_SCD, UNKNOWN
from tillhouse.operators.joins import lookup_join

WORD_PATTERN = r"[\p{L}\p{N}]+"


def get_latest_titles(catalog: DataFrame) -> DataFrame:
    """Return each SKU's latest `title` and `category`, mapping the 'unknown' category to null."""
    latest = PRODUCT_SCD.latest(catalog, "snapshot_date").dropna(subset=["title"])
    return latest.select(
        "sku", "title", nullif("category", lit(UNKNOWN)).alias("category")
    )


def predict_categories(titles: DataFrame) -> DataFrame:
    """Predict each SKU's category from its title, training on all other SKUs.

    Each word scores a category by the square of that category's share of the labelled titles
    containing the word, so one discriminative word outweighs many generic ones. The model is
    count-based, so subtracting a SKU's own label gives exact leave-one-out training.
    Titles with no scoring words fall back to the most common category.
    """
    words = array_distinct(regexp_extract_all(lower("title"), lit(WORD_PATTERN), 0))
    sku_words = titles.select("sku", "category", explode_outer(words).alias("word"))
    counts = (
        sku_words.dropna(subset=["category", "word"])
        .groupBy("word", col("category").alias("label"))
        .agg(count("*").alias("with_label"))
        .withColumn("with_word", F.sum("with_label").over(Window.partitionBy("word")))
    )

    word_label_count = col("with_label") - col("category").eqNullSafe(
        col("label")
    ).cast("int")
    word_count = col("with_word") - col("category").isNotNull().cast("int")
    # Decimal sums are exact, so ties do not depend on row order.
    word_score = F.pow(word_label_count / (word_count + 2), 2).cast("decimal(18,17)")
    label_scores = (
        lookup_join(sku_words, counts, ["word"])
        .groupBy("sku", "category", "label")
        .agg(F.sum(when(word_label_count > 0, word_score)).alias("votes"))
    )
    top_candidate = F.min(
        when(col("votes").isNotNull(), struct(-col("votes"), "label"))
    )
    predictions = label_scores.groupBy("sku", "category").agg(
        top_candidate["label"].alias("voted")
    )
    predicted_category = coalesce("voted", _leave_one_out_mode(titles))
    return predictions.select(
        "sku", "category", predicted_category.alias("predicted_category")
    )


def _leave_one_out_mode(titles: DataFrame) -> Column:
    """Return the most common category excluding a SKU's own label; only the top two can qualify."""
    by_category = titles.dropna(subset=["category"]).groupBy(
        col("category").alias("label")
    )
    top_categories = (
        by_category.agg((-count("*")).alias("place")).orderBy("place", "label").limit(2)
    )
    top_categories = top_categories.agg(
        sort_array(collect_list(struct("place", "label")))
    ).scalar()

    def exclude_own_label(candidate: Column) -> Column:
        negated_count = candidate["place"] + candidate["label"].eqNullSafe(
            col("category")
        ).cast("int")
        return when(
            negated_count < 0,
            struct(negated_count.alias("place"), candidate["label"].alias("label")),
        )

    return least(*(exclude_own_label(get(top_categories, index)) for index in (0, 1)))[
        "label"
    ]
