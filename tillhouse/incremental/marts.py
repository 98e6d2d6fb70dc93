"""Refresh individual day partitions of the gold marts from the stored fact tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.incremental.events import upsert_events
from tillhouse.incremental.orders import IncrementalOrderFact
from tillhouse.models.marts import daily_late_impact, daily_metrics, daily_order_totals
from tillhouse.sources.days import Day
from tillhouse.sources.tables import write_concurrently
from tillhouse.sources.warehouse import Warehouse


def apply_incremental_batch(
    warehouse: Warehouse,
    web_events: DataFrame,
    opdb: DataFrame,
    rates: DataFrame,
    batch: str,
) -> set[Day]:
    """Apply a batch to both fact tables and refresh the daily metrics for the affected days."""
    event_days, order_days = write_concurrently(
        warehouse.spark,
        lambda: upsert_events(warehouse.fact_web_events, web_events, batch),
        lambda: IncrementalOrderFact(warehouse).add(opdb, rates, batch),
    )
    days = event_days | order_days
    refresh_metrics(warehouse, days)
    return days


def refresh_metrics(
    warehouse: Warehouse, days: Collection[Day], order_totals: DataFrame | None = None
) -> None:
    """Recompute the given days of the daily metrics mart, removing days that have no events.

    If `order_totals` is not provided, it is computed from the stored order fact table.
    """
    if order_totals is None:
        order_totals = daily_order_totals(warehouse.fact_orders.read_days(days))
    metrics = daily_metrics(warehouse.fact_web_events.read_days(days), order_totals)
    warehouse.gold_daily_metrics.replace_days(metrics, days)


def refresh_late_impact(warehouse: Warehouse, days: Collection[Day]) -> None:
    """Recompute the given days of the late-event impact mart, removing days that have no events."""
    impact = daily_late_impact(warehouse.fact_web_events_v2.read_days(days))
    warehouse.gold_daily_late_impact.replace_days(impact, days)
