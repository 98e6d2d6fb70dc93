"""Approximate reports based on fixed-size sketches, built per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
)

from tillhouse.functions.time import truncate_to_month, truncate_to_week
from tillhouse.models.dimensions import coalesce_unknown, with_product_asof
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import with_rank

DAILY_VISITOR_SKETCHES_SCHEMA = {
    "date": "date",
    "row_count": "bigint",
    "customers": "binary",
    "events": "binary",
}

# A theta sketch retains the 2^14 smallest hashes (128 KiB). It is exact below that cardinality
# and has a standard error of 0.8% above it. Input order and duplicates do not affect it.
THETA_LOG_SIZE = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (50, 90, 99)

# This many counters keeps the frequency error below 0.03% of the row count.
FREQUENCY_COUNTERS = 10_000


def daily_visitor_sketches(web_events: DataFrame) -> DataFrame:
    """Compute the exact row count and theta sketches of customer and event IDs per day."""
    return (
        web_events.filter(col("ts").isNotNull())
        .groupBy(to_date("ts").alias("date"))
        .agg(
            count("*").alias("row_count"),
            _distinct_sketch("customer_id").alias("customers"),
            _distinct_sketch("event_id").alias("events"),
        )
    )


def estimate_unique_visitors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and events per day, week and month by merging daily sketches."""
    period_starts = {
        "day": col("date"),
        "week": truncate_to_week("date"),
        "month": truncate_to_month("date"),
    }
    period_map = map_from_arrays(
        lit(list(period_starts)), array(*period_starts.values())
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, THETA_LOG_SIZE)).alias(name)
        for name in ("customers", "events")
    )
    return (
        daily_sketches.select("*", explode(period_map).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def delay_percentiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay in hours, per week and device."""
    group_cols = [truncate_to_week("ts").alias("week"), col("device")]
    return _aggregate_percentiles(
        events, group_cols, col("delay_h"), counted="events", unit="h"
    )


def order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order value in USD, per month and currency."""
    group_cols = [truncate_to_month("order_ts").alias("month"), col("currency")]
    order_value = col("total_amount_usd").cast("double")
    orders_with_ts = orders.filter(col("order_ts").isNotNull())
    return _aggregate_percentiles(
        orders_with_ts, group_cols, order_value, counted="orders", unit="usd"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Estimate counts for values that make up at least `min_share` of a column's non-null rows.

    The threshold is set 10% below `min_share` so estimation error cannot cause false negatives.
    """
    if not 0.003 <= min_share <= 1:
        raise ValueError(
            "The share must be from 0.003 to 1 to stand out from the sketch's error."
        )
    return union_all(
        *(_find_column_heavy_hitters(df, column, 0.9 * min_share) for column in columns)
    )


def estimate_audience_overlap(web_events: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of categories."""
    visits = (
        web_events.dropna(subset=["customer_id", "ts"])
        .select("customer_id", "sku", to_date("ts").alias("date"))
        .distinct()
    )
    sketches = (
        with_product_asof(visits, products, "date", ["category"])
        .groupBy(coalesce_unknown("category"))
        .agg(_distinct_sketch("customer_id").alias("audience"))
    )
    ranked = with_rank(sketches, ["category"])
    left, right = (
        ranked.select(
            "rank",
            col("category").alias(f"category_{side}"),
            col("audience").alias(side),
        )
        for side in "ab"
    )
    preceding_ranks = explode(sequence(lit(0), col("rank") - 1))
    pairs = left.join(right.withColumn("rank", preceding_ranks), "rank")

    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_LOG_SIZE))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("in_either"),
        least(intersection_size, union_size).alias("in_both"),
    )


def _distinct_sketch(column: str) -> Column:
    # Theta sketches ignore empty strings, so add a prefix to count them like any other value.
    return theta_sketch_agg(concat(lit(":"), column), THETA_LOG_SIZE)


def _aggregate_percentiles(
    df: DataFrame, group_cols: Sequence[Column], value: Column, counted: str, unit: str
) -> DataFrame:
    quantiles = [percent / 100 for percent in PERCENTILES]
    estimates = percentile_approx(value, quantiles, PERCENTILE_ACCURACY)
    percentile_cols = (
        estimates[i].alias(f"p{percent}_{unit}")
        for i, percent in enumerate(PERCENTILES)
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias(counted), *percentile_cols)
    )


def _find_column_heavy_hitters(
    df: DataFrame, column: str, threshold: float
) -> DataFrame:
    # At most 1 / threshold values can qualify, so requesting twice as many misses none.
    top_k = call_function(
        "approx_top_k", col(column), lit(int(2 / threshold)), lit(FREQUENCY_COUNTERS)
    )
    non_null_df = df.filter(col(column).isNotNull())
    candidates = non_null_df.agg(
        top_k.alias("top"), count("*").alias("total_rows")
    ).select(
        lit(column).alias("dimension"),
        inline("top").alias("key_value", "estimated_rows"),
        "total_rows",
    )
    return candidates.filter(col("estimated_rows") >= col("total_rows") * threshold)
