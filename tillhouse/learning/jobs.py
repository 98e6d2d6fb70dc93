"""Machine learning jobs that read the bronze feeds in `data_dir` and save models to `target`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.dates import TODAY, TRAINING_END
from tillhouse.functions.funnel import PAGE_VIEW
from tillhouse.functions.time import timestamp_lit
from tillhouse.graphs.journeys import count_adjacent_skus
from tillhouse.learning import categories, demand, embeddings, propensity
from tillhouse.learning.outliers import score_orders
from tillhouse.learning.recommendations import generate_recommendations
from tillhouse.learning.segments import segment_buyers
from tillhouse.models import orders
from tillhouse.models.dimensions import customer_versions, product_versions
from tillhouse.models.events import event_fact, build_fact_with_selective_dedup
from tillhouse.reports.customers import buyer_profiles
from tillhouse.session import materialize
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.warehouse import Warehouse


def predict_cart_conversion(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_off: date = TRAINING_END,
) -> DataFrame:
    """Predict whether a customer's first add-to-cart of the day converts within an hour."""
    events_df = event_fact(FeedReader(spark, data_dir).web_events)
    model_dir = Warehouse(spark, target).path("models/cart_conversion")
    return propensity.cart_conversion(events_df, cut_off, model_dir)


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_off: date = TRAINING_END,
    days: int = 30,
) -> DataFrame:
    """Predict which past buyers will order again soon and which are likely to churn."""
    orders_df = orders.valid_customer_orders(FeedReader(spark, data_dir).opdb)
    model_dir = Warehouse(spark, target).path("models/repeat_purchase")
    return propensity.repeat_purchase(orders_df, cut_off, days, model_dir)


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_off: date = TRAINING_END,
) -> DataFrame:
    """Predict each order's probability of cancellation."""
    opdb = FeedReader(spark, data_dir).opdb
    return propensity.cancellation(
        orders.latest_headers(opdb),
        orders.item_counts(opdb),
        customer_versions(opdb),
        cut_off,
        Warehouse(spark, target).path("models/cancellation"),
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = TODAY,
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM)."""
    feeds = FeedReader(spark, data_dir)
    usd_orders_df = orders.with_usd_total(
        orders.valid_customer_orders(feeds.opdb), feeds.rates
    )
    model_dir = Warehouse(spark, target).path("models/customer_segments")
    return segment_buyers(buyer_profiles(usd_orders_df, today), segments, model_dir)


def recommend_products(
    spark: SparkSession, data_dir: str, cut_off: date = TRAINING_END, k: int = 10
) -> DataFrame:
    """Recommend new products to each customer, based on events before the cut-off."""
    events_df = build_fact_with_selective_dedup(
        event_fact, FeedReader(spark, data_dir).web_events
    )
    return generate_recommendations(
        events_df.filter(col("ts") < timestamp_lit(cut_off)), k
    )


def product_embeddings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dimensions: int = 32,
    k: int = 5,
) -> DataFrame:
    """Learn and save product embeddings from page views, and return the closest substitutes."""
    events_df = build_fact_with_selective_dedup(
        event_fact, FeedReader(spark, data_dir).web_events
    )
    co_views_df = materialize(count_adjacent_skus(events_df, [PAGE_VIEW]))
    vectors_table = Warehouse(spark, target).table(
        "models/product_vectors", embeddings.PRODUCT_VECTORS_SCHEMA
    )
    vectors_table.replace(embeddings.learn_vectors(co_views_df, dimensions))
    return embeddings.find_closest_substitutes(co_views_df, vectors_table.read(), k)


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2024, 4, 17),
    days: int = 14,
) -> DataFrame:
    """Forecast each product's daily units from the cut-off onward, alongside actual sales."""
    opdb = FeedReader(spark, data_dir).opdb
    valid_headers_df = orders.order_headers(opdb).filter(orders.is_valid_sale())
    return demand.forecast_demand(
        valid_headers_df, orders.order_items(opdb), cut_off, days
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    feeds = FeedReader(spark, data_dir)
    return demand.estimate_elasticities(
        orders.order_headers(feeds.opdb),
        orders.order_items(feeds.opdb),
        product_versions(feeds.catalog),
    )


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its title."""
    return categories.predict_categories(
        categories.get_latest_titles(FeedReader(spark, data_dir).catalog)
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order against its customer and product baselines."""
    feeds = FeedReader(spark, data_dir)
    return score_orders(
        orders.latest_headers(feeds.opdb),
        orders.order_items(feeds.opdb),
        feeds.rates,
        product_versions(feeds.catalog),
    )
