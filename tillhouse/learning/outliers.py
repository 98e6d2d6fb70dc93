"""Order anomaly scoring, used to prioritize fraud reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.money import to_usd
from tillhouse.models.dimensions import with_product_asof
from tillhouse.models.orders import with_fx_rate, with_usd_total
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

# Per-key statistics are shrunk towards the global ones, which count as this many observations.
PRIOR_ROWS = 5
MIN_VARIANCE = 1e-4

SIGNALS = ("value", "size", "quantity", "markup")


def score_orders(
    current_orders_df: DataFrame,
    items_df: DataFrame,
    rates: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Return one row per order with four z-scores, their L2 norm `score`, and the strongest signal.

    Value and size are compared with the customer's other orders. Quantity and markup over cost
    are compared with the product's other order lines, and each order uses its most extreme line.
    """
    order_rates_df = with_fx_rate(
        current_orders_df.select("order_id", "order_ts", "currency"), rates, "order_ts"
    )
    lines_df = lookup_join(items_df, order_rates_df, ["order_id"], "inner")
    markup = try_divide(to_usd(col("unit_price")).cast("double"), "unit_cost")
    # asinh compresses long tails like a logarithm, but is also defined for zero and negatives.
    lines_df = with_product_asof(
        lines_df, products_df, "order_ts", ["unit_cost"]
    ).select(
        "order_id",
        "sku",
        asinh("quantity").alias("quantity"),
        asinh(markup).alias("markup"),
    )
    line_stats_df = (
        with_z_scores(lines_df, "sku", ["quantity", "markup"])
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            _signed_max_abs("quantity_z"),
            _signed_max_abs("markup_z"),
        )
    )

    orders_df = (
        with_usd_total(current_orders_df, rates)
        .join(line_stats_df, "order_id", "left")
        .fillna({"item_count": 0})
        .withColumns({"value": asinh("total_amount_usd"), "size": asinh("item_count")})
    )
    z_columns = [f"{signal}_z" for signal in SIGNALS]
    scored_df = with_z_scores(orders_df, "customer_id", ["value", "size"]).fillna(
        0.0, z_columns
    )
    signal_magnitudes = (
        struct(F.abs(f"{s}_z").alias("z"), lit(s).alias("name")) for s in SIGNALS
    )
    return scored_df.select(
        "order_id",
        "customer_id",
        "order_ts",
        "total_amount_usd",
        "item_count",
        *z_columns,
        F.round(sqrt(sum(col(name) ** 2 for name in z_columns)), 4).alias("score"),
        greatest(*signal_magnitudes)["name"].alias("main_signal"),
    )


def with_z_scores(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Add `<measure>_z`, the leave-one-out z-score of each measure within its key.

    Each row is excluded from its key's statistics so that an outlier cannot mask itself. For keys
    with few rows, the statistics are shrunk towards the global ones.
    """
    df = materialize(df)
    moments = {}
    for name in measures:
        moments |= {f"{name}_1": col(name), f"{name}_2": col(name) ** 2}
    global_moments = df.agg(
        *(avg(expr).alias(name) for name, expr in moments.items())
    ).first()
    key_stats_df = df.groupBy(key).agg(
        *(count(name).alias(f"{name}_0") for name in measures),
        *(F.sum(expr).alias(name) for name, expr in moments.items()),
    )

    z_scores = []
    for name in measures:
        effective_count = coalesce(col(f"{name}_0") - 1, lit(0)) + PRIOR_ROWS
        mean, mean_square = (
            (
                coalesce(col(m) - moments[m], lit(0))
                + PRIOR_ROWS * (global_moments[m] or 0)
            )
            / effective_count
            for m in (f"{name}_1", f"{name}_2")
        )
        stddev = sqrt(greatest(mean_square - mean**2, lit(MIN_VARIANCE)))
        z_scores.append(F.round((col(name) - mean) / stddev, 4).alias(f"{name}_z"))
    return lookup_join(df, key_stats_df, [key]).select(*df.columns, *z_scores)


def _signed_max_abs(col_name: str) -> Column:
    max_value = F.max(col_name)
    min_value = F.min(col_name)
    return when(max_value >= -min_value, max_value).otherwise(min_value).alias(col_name)
