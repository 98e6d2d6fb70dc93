"""Readers for source files in a landing directory.

A delivery is either a single file with the date in its name, such as `opdb_2024-05-01.jsonl`,
or, for large exports, part files under `file_day=2024-05-01/file_name=<name>/`. Readers add
`file_name` and `file_day` to every row. Files must arrive atomically and be immutable.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    substr,
    substring_index,
    to_date,
    url_decode,
    when,
)

from tillhouse.schemas import Schema, to_ddl
from tillhouse.session import materialize
from tillhouse.sources.storage import Location
from tillhouse.sources.tables import create_empty_df

TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the relative `path` of every file under `directory` without reading file contents."""
    location = Location(spark, directory)
    if not location.exists():
        return create_empty_df(spark, {"path": "string"})
    files_df = spark.read.load(
        literal_path(directory), "binaryFile", recursiveFileLookup="true"
    )
    return files_df.select(
        substr("path", lit(len(location.qualified()) + 2)).alias("path")
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files or directories into one `raw_line` row per line."""
    return _read_text(spark, paths).select(*_line_columns())


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Like `read_lines`, but add `line_no`, the 1-based line number within each file.

    Lines are numbered within each input split and offset by the line counts of the preceding
    splits, so large files are still processed in parallel.
    """
    split_keys = ["_file", "_block"]
    lines_df = _read_text(spark, paths).select(
        *_line_columns(),
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_position"),
    )
    # Materialize because a second scan could produce different split boundaries.
    lines_df = materialize(lines_df)
    file_window = Window.partitionBy("_file").orderBy("_block")
    line_offset = F.sum("count").over(file_window) - col("count")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .count()
        .select(*split_keys, line_offset.alias("_offset"))
    )
    split_window = Window.partitionBy(*split_keys).orderBy("_position")
    return (
        lines_df.withColumn("line_no", row_number().over(split_window))
        .join(offsets_df, split_keys)
        .withColumn("line_no", col("_offset") + col("line_no"))
        .select("file_name", "line_no", "file_day", "raw_line")
    )


def read_lines_stream(
    spark: SparkSession, directory: str, max_batch_bytes: int
) -> DataFrame:
    """Like `read_lines`, but stream files as they arrive in `directory`."""
    reader = spark.readStream.options(
        **TEXT_OPTIONS, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.text(directory).select(*_line_columns())


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read Parquet landing files with an explicit schema."""
    reader = spark.read.option("recursiveFileLookup", "true").schema(to_ddl(schema))
    return reader.parquet(*map(literal_path, paths)).select(
        *_file_metadata_columns(), *schema
    )


def _read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.options(**TEXT_OPTIONS).text(
        [literal_path(path) for path in paths]
    )


def literal_path(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _line_columns() -> list[Column]:
    trimmed_line = expr(r"trim(TRAILING '\r' FROM value)")
    return [*_file_metadata_columns(), trimmed_line.alias("raw_line")]


def _file_metadata_columns() -> list[Column]:
    path = col("_metadata.file_path")

    def extract_partition_value(key: str) -> Column:
        value = substring_index(substring_index(path, f"/{key}=", -1), "/", 1)
        return when(path.contains(f"/{key}="), value)

    # Paths are URI-encoded, and partition values are encoded a second time as directory names.
    file_name = coalesce(
        _percent_decode(extract_partition_value("file_name")),
        col("_metadata.file_name"),
    )
    file_day = coalesce(
        extract_partition_value("file_day"),
        regexp_extract(file_name, r"\d{4}-\d{2}-\d{2}", 0),
    )
    modified_date = to_date("_metadata.file_modification_time")
    return [
        _percent_decode(file_name).alias("file_name"),
        coalesce(file_day.try_cast("date"), modified_date).alias("file_day"),
    ]


def _percent_decode(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
