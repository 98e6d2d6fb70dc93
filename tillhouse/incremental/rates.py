"""Apply exchange rate corrections and restate the orders converted at the old rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.ingest.records import parse_rate_records
from tillhouse.models.orders import with_usd_total
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.schemas import FX_RATES, RATE_TYPE, USD_TOTAL_TYPE
from tillhouse.sources.days import get_distinct_days
from tillhouse.sources.warehouse import Warehouse

RESTATEMENTS_SCHEMA = {
    "rate_date": "date",
    "old_rate": RATE_TYPE,
    "new_rate": RATE_TYPE,
    "eur_orders": "bigint",
    "old_usd": USD_TOTAL_TYPE,
    "new_usd": USD_TOTAL_TYPE,
}


def get_latest_corrections(numbered_lines: DataFrame) -> DataFrame:
    """Return the latest rate per day from the rate files, ignoring invalid lines and null rates."""
    valid_rates = (
        parse_rate_records(numbered_lines)
        .filter(col("reason").isNull())
        .dropna(subset=["eur_usd"])
    )
    latest = deduplicate_by_max(
        valid_rates, ["rate_date"], ["file_day", "file_name", "line_no", "eur_usd"]
    )
    return latest.select(*FX_RATES)


class FxRateStore:
    """Stores one exchange rate per day and an audit log of each correction's revenue impact."""

    def __init__(self, warehouse: Warehouse):
        self.rates = warehouse.daily_table("silver/fx_rates", FX_RATES, "rate_date")
        self.restatements = warehouse.append_table(
            "gold/fx_restatements", RESTATEMENTS_SCHEMA
        )
        self.orders = warehouse.fact_orders

    def correct(self, corrections: DataFrame, batch: str) -> DataFrame:
        """Upsert rates, rewrite order partitions whose rate changed, and return the log entries.

        The log is written first and drives the other two writes, so the old rates are still
        available when an interrupted run is retried.
        """
        if not self.restatements.has_batch(batch):
            self.restatements.append(self._effects(corrections), batch)
        log_entries = self.restatements.read_batch(batch)

        days = get_distinct_days(log_entries, "rate_date")
        new_rates = log_entries.select("rate_date", col("new_rate").alias("eur_usd"))
        restated_orders = with_usd_total(
            self.orders.read_days(days), new_rates, "total_amount_source"
        )
        self.orders.revise_days(restated_orders, days, batch)
        self.rates.revise_days(new_rates, days, batch)
        return log_entries

    def _effects(self, corrections: DataFrame) -> DataFrame:
        rate_changes = (
            corrections.withColumnRenamed("eur_usd", "new_rate")
            .join(
                self.rates.read().withColumnRenamed("eur_usd", "old_rate"),
                "rate_date",
                "left",
            )
            .filter(~col("new_rate").eqNullSafe(col("old_rate")))
        )
        daily_eur_totals = (
            self.orders.read_days(get_distinct_days(corrections, "rate_date"))
            .filter(col("currency") == "EUR")
            .groupBy(to_date("order_ts").alias("rate_date"))
            .agg(
                count("*").alias("eur_orders"),
                F.sum("total_amount_source").cast(AMOUNT_TYPE).alias("euros"),
            )
        )
        usd_columns = {
            f"{prefix}_usd": col("euros") * col(f"{prefix}_rate")
            for prefix in ("old", "new")
        }
        impact = rate_changes.join(daily_eur_totals, "rate_date", "left").fillna(
            {"eur_orders": 0}
        )
        return impact.withColumns(usd_columns)
