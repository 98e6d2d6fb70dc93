"""Product demand forecasting and price elasticity estimation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from tillhouse.models.dimensions import coalesce_unknown, with_product_asof
from tillhouse.models.sales import count_headers, aggregate_items, join_line_totals
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

# Half-life of the exponential decay applied to past sales in the forecast.
HALF_LIFE_DAYS = 28


def forecast_demand(
    headers_df: DataFrame, items_df: DataFrame, cut_off: date, horizon_days: int
) -> DataFrame:
    """Return daily forecast and actual units per SKU for `horizon_days` days from the cut-off.

    Per-product sales are too sparse to estimate weekly seasonality, so it is estimated shop-wide.
    Each product's forecast is its recent share of the shop's expected units, which also cancels
    out the effect of promotions and outages.
    """
    lines_df = join_line_totals(
        count_headers(headers_df), aggregate_items(items_df.filter(col("quantity") > 0))
    )
    daily_sales_df = materialize(
        lines_df.dropna(subset=["sku", "date"])
        .groupBy("sku", datediff(lit(cut_off), "date").alias("age"))
        .agg(F.sum("units").alias("units"))
    )
    age, units = col("age"), col("units")
    total_units_by_age = dict(
        daily_sales_df.filter(age > 0).groupBy("age").sum("units").collect()
    )
    weekday_factors = _compute_weekday_factors(total_units_by_age)

    weighted_units = F.sum(when(age > 0, units * F.pow(0.5, age / HALF_LIFE_DAYS)))
    daily_forecasts = [
        struct(
            lit(cut_off + timedelta(days=day_offset)).alias("date"),
            F.sum(when(age == -day_offset, units).otherwise(0)).alias("actual_units"),
            (weighted_units * weekday_factors[-day_offset % 7]).alias("forecast_units"),
        )
        for day_offset in range(horizon_days)
    ]
    forecasts_df = daily_sales_df.groupBy("sku").agg(
        F.max(age).alias("oldest"), array(*daily_forecasts).alias("outlook")
    )
    return forecasts_df.filter(col("oldest") > 0).select("sku", inline("outlook"))


def estimate_elasticities(
    headers_df: DataFrame, items_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Regress log quantity on log price per category, with a fixed effect per (SKU, currency) cell.

    Centering prices on their cell's mean removes the fixed effects (the within estimator). This
    takes a second pass, but raw sums of squares would suffer catastrophic cancellation where
    prices barely vary.
    """
    valid_items_df = items_df.filter(
        col("sku").isNotNull() & (col("quantity") > 0) & (col("unit_price") > 0)
    )
    lines_df = join_line_totals(
        count_headers(headers_df),
        aggregate_items(valid_items_df, "unit_price", "quantity"),
    )
    enriched_df = with_product_asof(
        lines_df.dropna(subset=["date"]), products_df, "date", ["category"]
    )

    n = col("line_count")
    x = log("unit_price")
    sum_y = col("sum_y")
    cell_keys = ["category", "cell"]
    prices_df = materialize(
        enriched_df.groupBy(
            coalesce_unknown("category"),
            struct("sku", "currency").alias("cell"),
            "unit_price",
        ).agg(F.sum(n).alias("line_count"), F.sum(n * log("quantity")).alias("sum_y"))
    )
    cell_means_df = prices_df.groupBy(*cell_keys).agg(
        (F.sum(n * x) / F.sum(n)).alias("mean_x"),
        (F.sum(sum_y) / F.sum(n)).alias("mean_y"),
        F.min("unit_price").alias("least_price"),
        count("*").alias("prices"),
    )
    dx = when(col("prices") > 1, x - col("mean_x"))
    slope = try_divide(F.sum(dx * (sum_y - n * col("mean_y"))), F.sum(n * dx * dx))
    prices_with_means_df = lookup_join(prices_df, cell_means_df, cell_keys, "inner")
    return prices_with_means_df.groupBy("category").agg(
        F.sum(n).alias("line_count"),
        count_if(col("unit_price") == col("least_price")).alias("cells"),
        F.round(slope, 6).alias("elasticity"),
    )


def _compute_weekday_factors(units_by_age: dict[int, int]) -> list[float]:
    """Return expected daily units divided by total weighted past units, indexed by age modulo 7."""
    ages = range(1, max(units_by_age, default=0) + 1)
    weights = {age: 0.5 ** (age / HALF_LIFE_DAYS) for age in ages}
    weighted_units = {age: weights[age] * units_by_age.get(age, 0) for age in ages}
    total = sum(weighted_units.values())
    if not total:
        return [0.0] * 7

    factors = []
    for weekday in range(7):
        # With less than a week of history, an unseen weekday falls back to the overall average.
        weekday_ages = [age for age in ages if age % 7 == weekday] or ages
        expected_units = sum(weighted_units[age] for age in weekday_ages) / sum(
            weights[age] for age in weekday_ages
        )
        factors.append(expected_units / total)
    return factors
