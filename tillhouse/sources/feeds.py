"""Readers for the shop's bronze feeds, which are typed but not cleaned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tillhouse import schemas
from tillhouse.session import configure_session
from tillhouse.sources.landing import read_numbered_lines
from tillhouse.sources.storage import Location
from tillhouse.sources.tables import create_empty_df

# Enough for centuries of daily FX rates. Larger tables fall back to a shuffle join.
MAX_BROADCAST_RATE_BYTES = 4 * 1024 * 1024

# The warehouse partitions the operational feed by this expression.
RECORD_KIND_EXPR = (
    f"if(source_table IN {tuple(schemas.FIELDS_BY_RECORD_TYPE)}, source_table, 'other')"
)


class FeedReader:
    """Read feeds stored under `folder` as Parquet files or directories named `<name>.parquet`.

    A missing feed raises an error, unless `may_be_missing` is set, in which case it reads as empty.
    """

    def __init__(self, spark: SparkSession, folder: str, may_be_missing: bool = False):
        self.spark = configure_session(spark)
        self.folder = folder
        self.may_be_missing = may_be_missing

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def opdb(self) -> DataFrame:
        """Operational database dumps: customers, order headers and order items."""
        df = self._scan("opdb_feed", schemas.OPDB_FEED)
        if "record_kind" in df.columns:
            # Derive `source_table` from the partition column so filters on it prune partitions.
            is_other = col("record_kind") == "other"
            known_types_df = df.filter(~is_other).withColumn(
                "source_table", col("record_kind")
            )
            df = known_types_df.union(df.filter(is_other))
        return df.select(*schemas.OPDB_FEED)

    @property
    def web_events(self) -> DataFrame:
        """All tracked web events, including duplicate deliveries."""
        return self._read("web_events", schemas.WEB_EVENTS)

    @property
    def catalog(self) -> DataFrame:
        """Daily product snapshots, with gaps."""
        return self._read("catalog_snapshots", schemas.CATALOG_SNAPSHOTS)

    @property
    def rates(self) -> DataFrame:
        """Daily FX rates in USD per EUR, with a broadcast hint if the table is small enough."""
        rates_df = self._read("fx_rates", schemas.FX_RATES)
        can_broadcast = (
            Location(self.spark, self.path("fx_rates")).size()
            <= MAX_BROADCAST_RATE_BYTES
        )
        return broadcast(rates_df) if can_broadcast else rates_df

    def inbox(self, feed: str) -> DataFrame:
        """Return the numbered lines of a feed's files that have not been ingested yet.

        Reads the text files in the `inbox_<feed>` directory if it exists, and otherwise the
        table of the same name, which has one row per line.
        """
        inbox_dir = f"{self.folder}/inbox_{feed}"
        if Location(self.spark, inbox_dir).exists():
            return read_numbered_lines(self.spark, [inbox_dir])
        return self._read(f"inbox_{feed}", schemas.INBOX_LINES)

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return self._scan(name, schema).select(*schema)

    def _scan(self, name: str, schema: schemas.Schema) -> DataFrame:
        """Read the declared columns plus any partition columns."""
        if self.may_be_missing and not Location(self.spark, self.path(name)).exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self.path(name))


def select_records(opdb: DataFrame, kind: str) -> DataFrame:
    """Select the 'customers', 'orders' or 'order_items' records from the operational feed."""
    columns = [*schemas.FIELDS_BY_RECORD_TYPE[kind], "file_day"]
    return opdb.filter(col("source_table") == kind).select(*columns)
