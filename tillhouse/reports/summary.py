"""Combine the three business reports into one metrics table, using warehouse tables as input."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.time import to_utc, lookback_start
from tillhouse.models.events import LATE_AFTER_HOURS
from tillhouse.models.sales import daily_sales_since
from tillhouse.operators.joins import union_all
from tillhouse.reports import funnels, lateness, revenue
from tillhouse.schemas import USD_TOTAL_TYPE, conform_to_schema
from tillhouse.sources.warehouse import Warehouse

METRICS_SCHEMA = {
    "report": "string",
    "name": "string",
    "rank": "int",
    "n": "bigint",
    "usd": USD_TOTAL_TYPE,
    "ratio": "double",
}


def build_business_summary(
    warehouse: Warehouse,
    as_of: datetime | None,
    revenue_days: int,
    funnel_days: int,
    k: int,
) -> DataFrame:
    """Return one row per top category and one row per funnel or lateness metric."""
    as_of = to_utc(as_of)
    funnel_start = lookback_start(as_of, funnel_days)
    recent_events = warehouse.fact_web_events.read_since(funnel_start.date())
    late_metrics = lateness.impact_by_threshold(
        warehouse.fact_web_events_v2.read(), [LATE_AFTER_HOURS]
    )
    reports = {
        "top_categories_by_gmv": _top_categories(
            warehouse, lookback_start(as_of, revenue_days), k
        ),
        "conversion_funnel": _unpivot_metrics(
            funnels.funnel_since(recent_events, funnel_start)
        ),
        "late_events_impact": _unpivot_metrics(
            late_metrics.drop("threshold_h", "late_events")
        ),
    }
    labeled_reports = (
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    return conform_to_schema(union_all(*labeled_reports), METRICS_SCHEMA)


def _top_categories(warehouse: Warehouse, start: datetime, k: int) -> DataFrame:
    sales = daily_sales_since(warehouse.bronze.opdb, warehouse.bronze.rates, start)
    products = warehouse.dim_product.read().filter(col("valid_to") >= start.date())
    top_categories = revenue.top_categories(
        sales, products.select("sku", "valid_from", "category"), k
    )
    rank = row_number().over(Window.orderBy(desc_nulls_last("gmv_usd"), "category"))
    return top_categories.select("category", "gmv_usd", rank).toDF(
        "name", "usd", "rank"
    )


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    metric_structs = (
        struct(
            lit(name).alias("name"),
            when(lit(dtype == "bigint"), col(name)).cast("bigint").alias("n"),
            when(lit(dtype == "double"), col(name)).cast("double").alias("ratio"),
        )
        for name, dtype in metrics.dtypes
    )
    return metrics.select(inline(array(*metric_structs)))
