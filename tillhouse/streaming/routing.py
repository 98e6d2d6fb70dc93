"""Streaming ingestion of operational dump files into one typed table per record type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.records import parse_opdb_records
from tillhouse.operators.joins import union_all
from tillhouse.schemas import QUARANTINE, FIELDS_BY_RECORD_TYPE
from tillhouse.sources.landing import read_lines_stream
from tillhouse.sources.tables import AppendTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MAX_BATCH_BYTES, start_job

SOURCE_FILE_FIELDS = {"file_name": "string", "file_day": "date"}


def routed_tables(warehouse: Warehouse) -> dict[str, AppendTable]:
    """Return the target table for each record type, plus 'quarantine' for invalid lines."""
    tables = {
        record_type: warehouse.bronze_table(
            f"opdb_{record_type}", fields | SOURCE_FILE_FIELDS
        )
        for record_type, fields in FIELDS_BY_RECORD_TYPE.items()
    }
    return tables | {
        "quarantine": warehouse.append_table("quarantine/opdb_stream", QUARANTINE)
    }


def route_dump_files(
    source_dir: str, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Watch a directory and append each non-blank line to exactly one of the `routed_tables`."""
    record_type = col("source_table")
    unknown_type_reason = when(
        record_type.isNull() | ~record_type.isin(*FIELDS_BY_RECORD_TYPE), "unknown_kind"
    )
    is_valid = col("reason").isNull()
    routed_stream = (
        parse_opdb_records(
            read_lines_stream(warehouse.spark, source_dir, MAX_BATCH_BYTES)
        )
        .withColumn("reason", coalesce("reason", unknown_type_reason))
        .withColumn("target", when(is_valid, record_type).otherwise("quarantine"))
        .withColumn("raw_line", when(~is_valid, col("raw_line")))
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        for target, table in routed_tables(warehouse).items():
            table.append(batch_df.filter(col("target") == target), batch_id)

    return start_job(
        routed_stream, warehouse, "feed_ingest", process_batch, trigger_interval
    )


def count_routed_rows(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows per source file and target table."""
    target_dfs = (
        table.read().select("file_name", lit(target).alias("target"))
        for target, table in routed_tables(warehouse).items()
    )
    return (
        union_all(*target_dfs)
        .groupBy("file_name", "target")
        .agg(count("*").alias("row_count"))
    )
