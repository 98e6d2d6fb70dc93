"""Full warehouse build: bronze, silver and gold, followed by data quality checks."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, to_date

from tillhouse.functions.time import to_utc
from tillhouse.ingest.loader import FEED_FORMATS, BronzeLoader, FeedFormat
from tillhouse.models import dimensions, events, marts, orders
from tillhouse.operators.dedup import find_duplicate_key_hashes
from tillhouse.operators.joins import union_all
from tillhouse.quality.checks import run_standard_checks
from tillhouse.schemas import EVENT_FIELDS, USD_TOTAL_TYPE, WEB_EVENTS
from tillhouse.session import set_active_session, materialize, release_materialized
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.storage import Location
from tillhouse.sources.tables import AppendTable, DailyTable, write_concurrently
from tillhouse.sources.warehouse import Warehouse

MODELLED_STATE_PATH = "state/modelled"


@dataclass(frozen=True)
class FeedBatch:
    """A loaded batch of one feed. A marker file records when it is applied to silver and gold."""

    warehouse: Warehouse
    feed: str
    table: AppendTable
    batch: str

    @property
    def name(self) -> str:
        return f"{self.feed}-{self.batch}"

    def read(self) -> DataFrame:
        return self.table.read_batch(self.batch)

    def mark_modelled(self) -> None:
        marker = Location(
            self.table.spark,
            self.warehouse.path(f"{MODELLED_STATE_PATH}/{self.name}.json"),
        )
        marker.create_json({"modelled_at": datetime.now(UTC).isoformat()})


def build_warehouse(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    as_of: datetime | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Load new files, rebuild all models, and return table statistics and check results.

    `history_dir` points to feeds that were loaded before this warehouse existed. A failing check
    is reported and does not stop the build. No file is loaded twice and every model is rebuilt
    from its upstream layer, so an interrupted run can be recovered by rerunning it.
    """
    warehouse = Warehouse(spark, target)
    pending_batches = load_bronze(warehouse, landing_dir, history_dir)
    rebuild_silver(warehouse)
    rebuild_gold(warehouse)
    for feed_batch in pending_batches:
        feed_batch.mark_modelled()
    return build_report(warehouse, as_of)


def load_bronze(
    warehouse: Warehouse, landing_dir: str, history_dir: str | None = None
) -> list[FeedBatch]:
    """Load new files from all feeds, and return the batches not yet applied to the models."""

    def load_feed(feed: FeedFormat) -> list[FeedBatch]:
        set_active_session(warehouse.spark)
        loader = BronzeLoader(warehouse, feed, landing_dir)
        if history_dir is not None:
            loader.adopt(FeedReader(warehouse.spark, history_dir))
        loader.run()
        batches = loader.finished_batches()
        return [
            FeedBatch(warehouse, feed.name, loader.main_table, batch)
            for batch in batches
        ]

    load_tasks = (partial(load_feed, feed) for feed in FEED_FORMATS.values())
    feed_batches = chain.from_iterable(write_concurrently(warehouse.spark, *load_tasks))
    markers = set(
        Location(warehouse.spark, warehouse.path(MODELLED_STATE_PATH)).names()
    )
    return [
        feed_batch
        for feed_batch in feed_batches
        if f"{feed_batch.name}.json" not in markers
    ]


def rebuild_silver(warehouse: Warehouse) -> None:
    bronze = warehouse.bronze
    opdb = bronze.opdb
    write_concurrently(
        warehouse.spark,
        lambda: warehouse.dim_customer.replace(dimensions.customer_dimension(opdb)),
        lambda: warehouse.dim_product.replace(
            dimensions.product_dimension(bronze.catalog)
        ),
        lambda: warehouse.fact_orders.replace(orders.order_fact(opdb, bronze.rates)),
        lambda: _rebuild_events(warehouse),
    )


def rebuild_gold(warehouse: Warehouse) -> None:
    order_totals = marts.daily_order_totals(warehouse.fact_orders.read())
    metrics = marts.daily_metrics(warehouse.fact_web_events.read(), order_totals)
    late_impact = marts.daily_late_impact(warehouse.fact_web_events_v2.read())
    _replace_all(
        (warehouse.gold_daily_metrics, metrics),
        (warehouse.gold_daily_late_impact, late_impact),
    )


def build_report(warehouse: Warehouse, as_of: datetime | None) -> DataFrame:
    """Return a 'table' row per model (row count, days, USD total) and a 'check' row per check."""
    checks = run_standard_checks(warehouse, to_utc(as_of).date()).drop("row_count")
    return union_all(
        _table_stats(warehouse.dim_customer),
        _table_stats(warehouse.dim_product),
        _table_stats(warehouse.fact_orders, usd="total_amount_usd"),
        _table_stats(warehouse.fact_web_events),
        _table_stats(warehouse.fact_web_events_v2),
        _table_stats(warehouse.gold_daily_metrics, usd="gmv_usd"),
        _table_stats(warehouse.gold_daily_late_impact),
        checks.toDF("name", "n").withColumn("kind", lit("check")),
    )


def _rebuild_events(warehouse: Warehouse) -> None:
    """Rebuild each event fact from its bronze table, sharing one scan for duplicate IDs.

    Rows are written to `web_events` before `web_events_base` and deleted from it last. So even
    after an interrupted run, an ID duplicated in the base table is also duplicated in `web_events`.
    """
    base_events = warehouse.bronze_table(
        "web_events_base", EVENT_FIELDS
    ).read_with_partitions()
    web_events = warehouse.bronze_table("web_events", WEB_EVENTS).read_with_partitions()
    duplicate_hashes = materialize(find_duplicate_key_hashes(web_events, ["event_id"]))
    is_aligned = events.is_partition_aligned(web_events)

    def rebuild(
        table: DailyTable, build_fact: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> None:
        table.replace(
            *events.split_fact_for_write(build_fact, df, duplicate_hashes, is_aligned)
        )

    write_concurrently(
        warehouse.spark,
        lambda: rebuild(warehouse.fact_web_events, events.event_fact, base_events),
        lambda: rebuild(
            warehouse.fact_web_events_v2, events.event_fact_with_delay, web_events
        ),
    )
    release_materialized(duplicate_hashes)


def _replace_all(*models: tuple[DailyTable, DataFrame]) -> None:
    spark = models[0][0].spark
    write_concurrently(spark, *(partial(table.replace, df) for table, df in models))


def _table_stats(table: DailyTable, usd: str | None = None) -> DataFrame:
    return table.read().agg(
        lit("table").alias("kind"),
        lit(table.name).alias("name"),
        count("*").alias("n"),
        count_distinct(to_date(table.time)).alias("days"),
        (F.sum(usd) if usd else lit(None)).cast(USD_TOTAL_TYPE).alias("usd"),
    )
