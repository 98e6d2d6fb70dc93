"""Propensity models for cart conversion, repeat purchase and order cancellation.

Each model is trained only on data before its cut-off date, saved, and then used to score records
from that date onward. The actual label is returned with the probability for monitoring.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    struct,
    to_date,
    when,
)

from tillhouse.functions.funnel import ADD_TO_CART, PAGE_VIEW, PURCHASE, is_event
from tillhouse.functions.time import timestamp_lit
from tillhouse.learning.classifier import Classifier, log_scale, time_of_day_indicators
from tillhouse.models.dimensions import with_customer_asof
from tillhouse.models.events import filter_customer_events
from tillhouse.models.orders import CANCELLED, with_item_count
from tillhouse.operators.asof import with_nearest_neighbours
from tillhouse.session import materialize

CART_WINDOW = timedelta(hours=1)
DEVICES = ("mobile", "desktop", "tablet")


def cart_conversion(events_df: DataFrame, cut_off: date, model_dir: str) -> DataFrame:
    """Predict whether a customer's first add-to-cart of the day converts within an hour."""
    cart_days = col("past_cart_days")
    buying_days = col("past_buying_days")
    features = [
        *(col("device") == device for device in DEVICES),
        *time_of_day_indicators("cart_ts"),
        col("first_view_ts") <= col("cart_ts"),
        log((buying_days + 1) / (cart_days - buying_days + 2)),
        log_scale(cart_days),
    ]
    classifier = Classifier(model_dir, features)
    carts_df = materialize(_build_cart_features(events_df))
    # Exclude carts whose conversion window reaches the cut-off, to avoid label leakage.
    classifier.train(
        carts_df.filter(col("cart_ts") + CART_WINDOW < timestamp_lit(cut_off)),
        "purchased",
    )
    scored_df = classifier.score(
        carts_df.filter(col("cart_ts") >= timestamp_lit(cut_off))
    )
    return scored_df.select("customer_id", "cart_ts", "purchased", "probability")


def repeat_purchase(
    orders_df: DataFrame, cut_off: date, horizon_days: int, model_dir: str
) -> DataFrame:
    """Predict whether a past buyer orders again within `horizon_days` days from the cut-off.

    The model is trained on the same features and label, computed as of `horizon_days` earlier.
    """
    past_orders = col("past_orders")
    tenure = col("tenure_days")
    features = [
        log_scale(past_orders),
        log_scale("recent_orders"),
        log_scale("idle_days"),
        log(past_orders / (tenure + horizon_days)),
    ]
    classifier = Classifier(model_dir, features)
    classifier.train(
        _build_buyer_features(
            orders_df, cut_off - timedelta(days=horizon_days), horizon_days
        ),
        "ordered_again",
    )
    scored_df = classifier.score(
        _build_buyer_features(orders_df, cut_off, horizon_days)
    )
    return scored_df.select(
        "customer_id", "past_orders", "ordered_again", "probability"
    )


def cancellation(
    current_orders_df: DataFrame,
    item_counts_df: DataFrame,
    customers_df: DataFrame,
    cut_off: date,
    model_dir: str,
) -> DataFrame:
    """Predict order cancellation from the amount, item count, time of day and customer status."""
    features = [
        log_scale("total_amount"),
        col("total_amount").isNull(),
        log_scale("item_count"),
        *time_of_day_indicators("order_ts"),
        col("customer_status") == "blocked",
        col("customer_status").isNull(),
    ]
    classifier = Classifier(model_dir, features)
    valid_orders_df = materialize(
        current_orders_df.dropna(subset=["order_ts", "status"])
    )
    enriched_df = with_customer_asof(
        valid_orders_df, customers_df, "order_ts", ["customer_status"]
    )
    labeled_df = enriched_df.withColumn("cancelled", col("status") == CANCELLED)
    orders_df = materialize(with_item_count(labeled_df, item_counts_df))
    is_before_cut_off = col("order_ts") < timestamp_lit(cut_off)
    classifier.train(orders_df.filter(is_before_cut_off), "cancelled")
    scored_df = classifier.score(orders_df.filter(~is_before_cut_off))
    return scored_df.select("order_id", "order_ts", "cancelled", "probability")


def _build_cart_features(events_df: DataFrame) -> DataFrame:
    """Return each customer's first add-to-cart per day, with its label and prior-day features."""
    ts = col("ts")
    daily_activity_df = (
        filter_customer_events(events_df)
        .groupBy("customer_id", to_date(ts).alias("day"))
        .agg(
            F.min(when(is_event(ADD_TO_CART), struct(ts, "device"))).alias("cart"),
            F.min(when(is_event(PAGE_VIEW), ts)).alias("first_view_ts"),
            count_if(is_event(PURCHASE)).alias("purchases"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    prior_days_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    carts_df = daily_activity_df.filter(col("cart").isNotNull()).select(
        "customer_id",
        col("cart.ts").alias("cart_ts"),
        "cart.device",
        "first_view_ts",
        count("*").over(prior_days_window).alias("past_cart_days"),
        count_if(col("purchases") > 0)
        .over(prior_days_window)
        .alias("past_buying_days"),
    )
    purchases_df = (
        events_df.filter(is_event(PURCHASE)).select("customer_id", "ts").distinct()
    )
    joined_df = with_nearest_neighbours(
        carts_df, purchases_df, "customer_id", "cart_ts", "ts", CART_WINDOW
    )
    return joined_df.select(
        *carts_df.columns, col("after").isNotNull().alias("purchased")
    )


def _build_buyer_features(
    orders_df: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Return buyer features from orders before `as_of_date`, with the `ordered_again` label."""
    age = datediff(lit(as_of_date), "order_ts")
    past_age = when(age > 0, age)
    buyers_df = orders_df.groupBy("customer_id").agg(
        count(past_age).alias("past_orders"),
        count_if(past_age <= horizon_days).alias("recent_orders"),
        F.min(past_age).alias("idle_days"),
        F.max(past_age).alias("tenure_days"),
        bool_or(age.between(1 - horizon_days, 0)).alias("ordered_again"),
    )
    return buyers_df.filter(col("past_orders") > 0)
