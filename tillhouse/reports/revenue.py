"""Revenue reports by day, category and product.

`sales` is the output of `models.sales.daily_sales`, and `products` is the product dimension
or its versions. Each line item uses its product's category as of the order date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    to_date,
    unix_date,
    when,
)

from tillhouse.functions.money import ratio, sum_usd
from tillhouse.functions.time import truncate_to_month, truncate_to_week
from tillhouse.models.dimensions import (
    coalesce_unknown,
    with_customer_asof,
    with_daily_category,
    with_product_asof,
)
from tillhouse.models.orders import CANCELLED, is_valid_sale
from tillhouse.models.sales import (
    count_headers,
    aggregate_items,
    join_line_totals,
    with_gmv,
)
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.ranking import top_k_per_group, with_running_totals
from tillhouse.schemas import USD

# The bit each cube dimension sets in the `rolled_up` grouping ID when it is rolled up.
CUBE_DIMENSION_BITS = {"month": 4, "country": 2, "category": 1}


def top_categories(sales: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Return the top `k` categories by revenue, in descending order."""
    by_category = with_daily_category(sales, products).groupBy("category")
    totals = by_category.agg(F.sum("gmv_usd").alias("gmv_usd"))
    return totals.orderBy(desc_nulls_last("gmv_usd"), "category").limit(k)


def daily_category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum line counts and revenue by date and category; revenue is null if no line is priced."""
    return (
        with_daily_category(_drop_null_dates(sales), products)
        .groupBy("date", "category")
        .agg(F.sum("line_count").alias("line_count"), F.sum("gmv_usd").alias("gmv_usd"))
    )


def category_trend(
    sales: DataFrame, products: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily, 7-day and month-to-date revenue and the week-over-week ratio per category."""
    daily_revenue = daily_category_sales(sales, products).drop("line_count")
    date_window = Window.partitionBy("category").orderBy(unix_date("date"))
    mtd_window = Window.partitionBy("category", truncate_to_month("date")).orderBy(
        "date"
    )
    gmv_7d = F.sum("gmv_usd").over(date_window.rangeBetween(-6, 0))
    prev_gmv_7d = F.sum("gmv_usd").over(date_window.rangeBetween(-13, -7))
    trend = fill_missing_days(
        daily_revenue, ["category"], start_date, end_date
    ).withColumns(
        {
            "gmv_7d": gmv_7d,
            "gmv_mtd": F.sum("gmv_usd").over(mtd_window),
            "week_ratio": ratio(gmv_7d, prev_gmv_7d),
        }
    )
    return trend.filter(col("date").between(start_date, end_date))


def weekly_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gross margin per week and category, skipping lines without a price or a cost."""
    has_cost = col("unit_cost").isNotNull()
    total_cost = F.sum(col("priced_units") * col("unit_cost"))
    valid_line_count = when(has_cost, col("priced_lines")).otherwise(0)
    weekly_totals = (
        with_daily_category(_drop_null_dates(sales), products, "unit_cost")
        .groupBy(truncate_to_week("date").alias("week"), "category")
        .agg(
            sum_usd(when(has_cost, col("gmv_usd"))).alias("revenue_usd"),
            coalesce(total_cost, lit(0)).alias("cost_usd"),
            F.sum(col("line_count") - valid_line_count).alias("skipped_lines"),
        )
    )
    margin = col("revenue_usd").cast(USD) - col("cost_usd").cast(USD)
    return weekly_totals.withColumn("margin_rate", ratio(margin, "revenue_usd")).select(
        "week", "category", "revenue_usd", "cost_usd", "margin_rate", "skipped_lines"
    )


def top_selling_skus(sales: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Return the top `k` SKUs by revenue for each month and category."""
    monthly_sales = (
        with_daily_category(sales.dropna(subset=["sku", "date", "gmv_usd"]), products)
        .groupBy(truncate_to_month("date").alias("month"), "category", "sku")
        .agg(F.sum("gmv_usd").alias("gmv_usd"), F.sum("priced_units").alias("units"))
    )
    ranked = top_k_per_group(
        monthly_sales, ["month", "category"], [desc("gmv_usd"), "sku"], k
    )
    return ranked.select("month", "category", "rank", "sku", "gmv_usd", "units")


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs with positive revenue and classify each by the share of higher-ranked SKUs."""
    sku_revenue = (
        sales.dropna(subset=["sku"])
        .groupBy("sku")
        .agg(F.sum("gmv_usd").alias("gmv_usd"))
    )
    ranked = with_running_totals(
        sku_revenue.filter(col("gmv_usd") > 0),
        [desc("gmv_usd"), "sku"],
        rank=lit(1),
        cumulative=col("gmv_usd"),
    )
    preceding_gmv_x100 = (col("cumulative").cast(USD) - col("gmv_usd").cast(USD)) * 100
    total = col("cumulative_total").cast(USD)
    abc_class = when(preceding_gmv_x100 < total * a_percent, "A").when(
        preceding_gmv_x100 < total * b_percent, "B"
    )
    return ranked.select(
        "sku",
        "gmv_usd",
        "rank",
        ratio("cumulative", "cumulative_total").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def net_revenue(current_orders: DataFrame) -> DataFrame:
    """Compute daily revenue net of cancellations. Expects one priced header per order."""
    amount_usd = col("total_amount_usd")
    is_cancelled = col("status") == CANCELLED
    daily_totals = current_orders.groupBy(to_date("order_ts").alias("date")).agg(
        count_if(is_valid_sale()).alias("orders"),
        count_if(is_cancelled).alias("cancelled"),
        count_if(is_valid_sale() & amount_usd.isNull()).alias("unpriced"),
        sum_usd(when(is_valid_sale(), amount_usd)).alias("net_usd"),
        sum_usd(when(is_cancelled, amount_usd)).alias("cancelled_usd"),
    )
    priced_order_count = col("orders") - col("unpriced")
    return _drop_null_dates(daily_totals).withColumn(
        "net_aov_usd", ratio("net_usd", priced_order_count)
    )


def build_revenue_cube(
    headers: DataFrame,
    items: DataFrame,
    rates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Aggregate distinct orders and revenue by month, country and category, with all subtotals.

    Grouping sets are expanded after repartitioning by order ID, so orders are deduplicated within
    each partition. Using `cube` with a distinct count would shuffle eight rows per input row.
    """
    valid_headers = headers.select(
        "order_id", "customer_id", "order_ts", "currency"
    ).dropna(subset=["order_id", "order_ts"])
    headers_with_country = with_customer_asof(
        valid_headers, customers, "order_ts", ["country"]
    )
    lines = with_gmv(
        join_line_totals(
            count_headers(headers_with_country, "country"), aggregate_items(items)
        ),
        rates,
    )
    order_revenue = (
        with_product_asof(lines, products, "date", ["category"])
        .groupBy(
            "order_id",
            truncate_to_month("date").alias("month"),
            coalesce_unknown("country"),
            coalesce_unknown("category"),
        )
        .agg(F.sum("gmv_usd").alias("gmv_usd"))
    )
    group_cols = ["rolled_up", *CUBE_DIMENSION_BITS]
    return (
        order_revenue.repartition("order_id")
        .withColumn(
            "rolled_up", explode(lit(list(range(2 ** len(CUBE_DIMENSION_BITS)))))
        )
        .withColumns({name: _null_if_rolled_up(name) for name in CUBE_DIMENSION_BITS})
        .groupBy("order_id", *group_cols)
        .agg(F.sum("gmv_usd").alias("gmv_usd"))
        .groupBy(*group_cols)
        .agg(count("*").alias("orders"), F.sum("gmv_usd").alias("gmv_usd"))
    )


def _null_if_rolled_up(dimension: str) -> Column:
    in_grouping_set = col("rolled_up").bitwiseAND(CUBE_DIMENSION_BITS[dimension]) == 0
    return when(in_grouping_set, col(dimension))


def _drop_null_dates(df: DataFrame) -> DataFrame:
    return df.filter(col("date").isNotNull())
