"""Table definitions and storage paths for a warehouse."""

from pyspark.sql import SparkSession

from tillhouse import schemas
from tillhouse.schemas import Schema
from tillhouse.session import configure_session, create_temp_dir
from tillhouse.sources.feeds import RECORD_KIND_EXPR, FeedReader
from tillhouse.sources.storage import Location
from tillhouse.sources.tables import AppendTable, DailyTable, Table


class Warehouse:
    """Provide access to the tables under a root directory.

    Without a root, tables are stored in a temporary directory for the lifetime of the application.
    Jobs only write to the table directories defined here, never to the root itself.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.root = root or create_temp_dir(spark)
        self.bronze = FeedReader(spark, self.path("bronze"), may_be_missing=True)

        daily = self.daily_table
        self.dim_customer = daily(
            "silver/dim_customer", schemas.DIM_CUSTOMER, "valid_from"
        )
        self.dim_product = daily(
            "silver/dim_product", schemas.DIM_PRODUCT, "valid_from"
        )
        self.fact_orders = daily("silver/fact_orders", schemas.FACT_ORDERS, "order_ts")
        self.fact_order_lines = daily(
            "silver/fact_order_lines", schemas.FACT_ORDER_LINES, "order_ts"
        )
        self.fact_web_events = daily(
            "silver/fact_web_events", schemas.FACT_WEB_EVENTS, "ts"
        )
        self.fact_web_events_v2 = daily(
            "silver/fact_web_events_v2", schemas.FACT_WEB_EVENTS_V2, "ts"
        )
        self.gold_daily_metrics = daily(
            "gold/gold_daily_metrics", schemas.GOLD_DAILY_METRICS, "date"
        )
        self.gold_daily_late_impact = daily(
            "gold/gold_daily_late_impact", schemas.GOLD_DAILY_LATE_IMPACT, "date"
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse, raising an error so a mistyped path is not read as empty."""
        if not Location(spark, root).exists():
            raise FileNotFoundError(f"There is no warehouse at {root}.")
        return cls(spark, root)

    @property
    def facts_and_marts(self) -> list[DailyTable]:
        facts = [self.fact_orders, self.fact_web_events, self.fact_web_events_v2]
        return [*facts, self.gold_daily_metrics, self.gold_daily_late_impact]

    @property
    def core_models(self) -> list[DailyTable]:
        """The tables written by a full build."""
        return [self.dim_customer, self.dim_product, *self.facts_and_marts]

    def create_views(self) -> None:
        """Register each silver and gold model as a temp view of the same name for `spark.sql`."""
        for name, table in vars(self).items():
            if isinstance(table, DailyTable):
                table.read_with_day().createOrReplaceTempView(name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: Schema) -> Table:
        return Table(self.spark, self.path(name), schema)

    def append_table(self, name: str, schema: Schema) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def daily_table(self, name: str, schema: Schema, time_column: str) -> DailyTable:
        return DailyTable(self.spark, self.path(name), schema, time_column)

    def bronze_table(self, name: str, schema: Schema) -> AppendTable:
        """Return a bronze table at the path that `self.bronze` and all reports read from.

        Each batch is partitioned by `arrival` date, and the operational feed also by record type.
        The table schema is `schema` plus any columns added by `widen_bronze_table`.
        """
        partitions = {}
        if name in schemas.ARRIVAL_DATE_COLUMNS:
            partitions["arrival"] = (
                f"coalesce(string({schemas.ARRIVAL_DATE_COLUMNS[name]}), 'unknown')"
            )
        if name == "opdb_feed":
            partitions["record_kind"] = RECORD_KIND_EXPR
        schema_files = self._column_notes(name)
        added_columns = (
            Location(self.spark, schema_files[-1]).read_json() if schema_files else {}
        )
        return AppendTable(
            self.spark, self.bronze.path(name), schema | added_columns, partitions
        )

    def widen_bronze_table(self, name: str, added_columns: Schema) -> None:
        """Record a new schema version listing all columns beyond the table's declared schema."""
        schema_file = (
            f"state/columns/{name}/{len(self._column_notes(name)) + 1:06d}.json"
        )
        Location(self.spark, self.path(schema_file)).create_json(added_columns)

    def _column_notes(self, name: str) -> list[str]:
        schema_dir = self.path(f"state/columns/{name}")
        filenames = Location(self.spark, schema_dir).names()
        return sorted(
            f"{schema_dir}/{filename}"
            for filename in filenames
            if filename.endswith(".json")
        )
