"""Exactly-once ingestion of landing files into bronze tables."""

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from tillhouse import schemas
from tillhouse.ingest import records
from tillhouse.operators.joins import union_all
from tillhouse.schemas import Schema
from tillhouse.sources import landing
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.tables import AppendTable
from tillhouse.sources.warehouse import Warehouse

LOAD_LEDGER_SCHEMA = {"path": "string", "load_id": "bigint"}
HISTORY_BATCH = "history"

# Larger backlogs are split across multiple loads.
MAX_FILES_PER_LOAD = 5_000


class TableNotEmptyError(RuntimeError):
    """Raised when a load requires an empty table but the table already has rows."""


@dataclass(frozen=True)
class FeedFormat:
    """A feed's bronze table schemas and the readers for its files and historical data."""

    name: str
    tables: dict[str, Schema]
    read_files: Callable[[SparkSession, Sequence[str]], DataFrame]
    read_history: Callable[[FeedReader], DataFrame]


def read_opdb_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return records.parse_opdb_records(landing.read_lines(spark, paths))


def read_event_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return records.parse_event_records(landing.read_lines(spark, paths))


def read_rate_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    rates = records.parse_rate_records(landing.read_numbered_lines(spark, paths))
    return rates.withColumn("origin", lit("file"))


def read_catalog_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read catalog snapshots, treating `.parquet` files as Parquet and all others as CSV."""
    parquet_paths = [path for path in paths if path.endswith(".parquet")]
    csv_paths = [path for path in paths if not path.endswith(".parquet")]
    dfs_by_format = {}
    if parquet_paths:
        df = landing.read_parquet(spark, parquet_paths, records.CATALOG_PARQUET_SCHEMA)
        dfs_by_format["parquet"] = records.parse_catalog_parquet_records(df)
    if csv_paths:
        dfs_by_format["csv"] = records.parse_catalog_csv_records(
            landing.read_numbered_lines(spark, csv_paths)
        )
    return union_all(
        *(df.withColumn("file_format", lit(name)) for name, df in dfs_by_format.items())
    )


OPDB_FORMAT = FeedFormat(
    "opdb",
    {"opdb_feed": schemas.OPDB_FEED},
    read_opdb_files,
    lambda feeds: feeds.opdb,
)
WEB_EVENTS_FORMAT = FeedFormat(
    "web_events",
    {"web_events": schemas.WEB_EVENTS, "web_events_base": schemas.EVENT_FIELDS},
    read_event_files,
    lambda feeds: feeds.web_events,
)
CATALOG_FORMAT = FeedFormat(
    "catalog",
    {"catalog_snapshots": schemas.CATALOG_SNAPSHOTS | {"file_format": "string"}},
    read_catalog_files,
    lambda feeds: feeds.catalog.withColumn("file_format", lit(None)),
)
FX_FORMAT = FeedFormat(
    "fx",
    {"fx_rates": schemas.FX_RATES | {"origin": "string"}},
    read_rate_files,
    lambda feeds: feeds.rates.withColumn("origin", lit("stored")),
)
FEED_FORMATS = {
    feed.name: feed
    for feed in (OPDB_FORMAT, WEB_EVENTS_FORMAT, CATALOG_FORMAT, FX_FORMAT)
}


def get_feed_tables(warehouse: Warehouse, feed: FeedFormat) -> dict[str, AppendTable]:
    return {
        name: warehouse.bronze_table(name, schema | {"file_name": "string"})
        for name, schema in feed.tables.items()
    }


def get_bronze_tables(warehouse: Warehouse) -> dict[str, AppendTable]:
    """Return the bronze tables of all feeds, keyed by table name."""
    return dict(
        ChainMap(*(get_feed_tables(warehouse, feed) for feed in FEED_FORMATS.values()))
    )


class BronzeLoader:
    """Appends the files under `<landing_dir>/<feed name>` to a warehouse's bronze tables.

    Each load writes one batch per table and then commits its files to a ledger. The batch name
    comes from the next unused load id in the ledger, so retries are idempotent: a load that
    fails before the commit is overwritten by the next run rather than duplicated.
    """

    def __init__(self, warehouse: Warehouse, feed: FeedFormat, landing_dir: str):
        self.spark = warehouse.spark
        self.feed = feed
        self.folder = f"{landing_dir}/{feed.name}"
        self.tables = get_feed_tables(warehouse, feed)
        self.quarantine = warehouse.append_table(
            f"quarantine/{feed.name}", schemas.QUARANTINE
        )
        self.ledger = warehouse.append_table(
            f"state/loaded_{feed.name}_files", LOAD_LEDGER_SCHEMA
        )

    @property
    def main_table(self) -> AppendTable:
        return next(iter(self.tables.values()))

    def run(self, if_empty: bool = False) -> int:
        """Load all new files and return the file count. `if_empty` requires empty target tables."""
        loaded_count, pending_files = 0, self.new_files()
        for start in range(0, len(pending_files), MAX_FILES_PER_LOAD):
            for files in self.loads(pending_files[start : start + MAX_FILES_PER_LOAD]):
                load_id = self.next_load_id()
                if if_empty and not loaded_count:
                    self._require_empty(load_id)
                self.write_rows(files, load_id)
                self.record(files, load_id)
                loaded_count += len(files)
        return loaded_count

    def loads(self, files: Sequence[str]) -> list[Sequence[str]]:
        """Group pending files into loads. By default, all files go into a single load."""
        return [files]

    def adopt(self, history: FeedReader) -> None:
        """Seed the tables with historical rows loaded elsewhere, skipping any already seeded."""
        df = self.feed.read_history(history).withColumn("file_name", lit(None))
        pending_tables = [
            table
            for table in self.tables.values()
            if not table.has_batch(HISTORY_BATCH)
        ]
        if pending_tables:
            _append_to_tables(pending_tables, df, HISTORY_BATCH)

    def new_files(self) -> list[str]:
        """Return the paths not yet in the ledger, relative to the feed's folder."""
        all_files = landing.list_files(self.spark, self.folder)
        pending_files = all_files.join(self.ledger.read(), "path", "left_anti")
        return sorted(path for (path,) in pending_files.collect())

    def next_load_id(self) -> int:
        return (self.ledger.read().agg(F.max("load_id")).first()[0] or 0) + 1

    def write_rows(self, files: Sequence[str], load_id: int) -> None:
        """Write the files' valid records to bronze and their invalid records to quarantine."""
        is_valid = col("reason").isNull()
        parsed = self.feed.read_files(
            self.spark, [f"{self.folder}/{file}" for file in files]
        )
        parsed = parsed.withColumn(
            "raw_line", when(~is_valid, col("raw_line"))
        ).persist()
        try:
            _append_to_tables(
                list(self.tables.values()), parsed.filter(is_valid), _batch(load_id)
            )
            self.quarantine.append(parsed.filter(~is_valid), _batch(load_id))
        finally:
            parsed.unpersist()

    def record(self, files: Sequence[str], load_id: int) -> None:
        """Record the files in the ledger, writing a single file so that the commit is atomic."""
        entries = self.spark.range(0, 1, numPartitions=1).select(
            explode(lit(list(files))).alias("path"), lit(load_id).alias("load_id")
        )
        self.ledger.append(entries, _batch(load_id))

    def finished_batches(self) -> list[str]:
        """Return the names of the committed bronze batches, oldest first."""
        history = [HISTORY_BATCH] if self.main_table.has_batch(HISTORY_BATCH) else []
        return history + [_batch(load_id) for load_id in range(1, self.next_load_id())]

    def rows(self) -> DataFrame:
        """Read the feed's main bronze table, without the `file_name` column."""
        return self.main_table.read().drop("file_name")

    def line_balance(self) -> DataFrame:
        """Reconcile each text file's line count with its bronze and quarantine row counts."""
        sources = {
            "line_count": landing.read_lines(self.spark, [self.folder]),
            "loaded": self.main_table.read(),
            "rejected": self.quarantine.read(),
        }
        tagged = (df.withColumn("tag", lit(tag)) for tag, df in sources.items())
        counts = (count_if(col("tag") == tag).alias(tag) for tag in sources)
        return union_all(*tagged).groupBy("file_name").agg(*counts)

    def _require_empty(self, load_id: int) -> None:
        for table in self.tables.values():
            if not table.read_other_batches(_batch(load_id)).isEmpty():
                raise TableNotEmptyError(f"{table.path} already has rows.")


def _append_to_tables(tables: Sequence[AppendTable], df: DataFrame, batch: str) -> None:
    """Append to each table. A feed's tables share a layout, so partitioning is checked only once."""
    in_place = tables[0].takes_in_place(df)
    for table in tables:
        table.append(df, batch, in_place)


def _batch(load_id: int) -> str:
    return f"load-{load_id:06d}"
