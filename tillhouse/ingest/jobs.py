"""Jobs that load landing files or inspect them before loading."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.detection import (
    infer_daily_json_schemas,
    read_with_inferred_schema,
)
from tillhouse.ingest.evolution import SchemaEvolutionLoader
from tillhouse.ingest.loader import FEED_FORMATS, BronzeLoader
from tillhouse.ingest.validation import INVALID_LINES_SCHEMA, offending_lines
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.warehouse import Warehouse


def load_files(
    spark: SparkSession,
    feed: str,
    landing_dir: str,
    target: str,
    if_empty: bool = False,
) -> DataFrame:
    """Load new 'opdb', 'web_events', 'catalog' or 'fx' files and return the bronze table."""
    if feed not in FEED_FORMATS:
        raise ValueError(f"The feed must be one of {list(FEED_FORMATS)}, not {feed!r}.")
    loader = BronzeLoader(Warehouse(spark, target), FEED_FORMATS[feed], landing_dir)
    loader.run(if_empty)
    return loader.rows()


def evolve_bronze_schema(
    spark: SparkSession, landing_dir: str, target: str
) -> DataFrame:
    """Load new event files, add a column for each new field, and return the bronze table."""
    loader = SchemaEvolutionLoader(Warehouse(spark, target), landing_dir)
    loader.run()
    return loader.rows()


def detect_file_schema(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """List the fields and types found in the 'json', 'csv' or 'parquet' files under a path."""
    fields = read_with_inferred_schema(spark, path, file_format).dtypes
    return spark.createDataFrame(fields, "field string, data_type string")


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each JSON feed's schema per day and flag newly added fields."""
    feeds = FeedReader(spark, data_dir)
    return infer_daily_json_schemas(
        {feed: feeds.inbox(feed) for feed in ("opdb", "web_events")}
    )


def validate_feed_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the lines that fail validation and return them with their failure reasons."""
    feeds = FeedReader(spark, data_dir)
    quarantine = Warehouse(spark, target).table(
        "quarantine/offending_lines", INVALID_LINES_SCHEMA
    )
    quarantine.replace(offending_lines(feeds.inbox("opdb"), feeds.inbox("web_events")))
    return quarantine.read().drop("raw_line")
