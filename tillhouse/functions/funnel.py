"""The four purchase funnel stages and their conversion rates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from tillhouse.functions.money import ratio

PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
CHECKOUT_START = "checkout_start"
PURCHASE = "purchase"

# Maps each stage's event name to its count column, in funnel order.
FUNNEL_STAGES = {
    PAGE_VIEW: "page_views",
    ADD_TO_CART: "add_to_cart",
    CHECKOUT_START: "checkout_start",
    PURCHASE: "purchase",
}


def is_event(*names: str) -> Column:
    """Return whether the `event` column exactly matches one of `names`."""
    return col("event").isin(*names)


def stage_counts() -> list[Column]:
    """Return aggregate expressions that count the events in each funnel stage."""
    return [
        count_if(is_event(name)).alias(column) for name, column in FUNNEL_STAGES.items()
    ]


def funnel_rates() -> dict[str, Column]:
    """Return add-to-cart and purchase rates per page view. Being event-based, they may exceed 1."""
    return {
        "add_to_cart_rate": ratio("add_to_cart", "page_views"),
        "conversion_rate": ratio("purchase", "page_views"),
    }
