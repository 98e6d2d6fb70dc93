"""Schema inference for landing files that have no declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    is_variant_null,
    lit,
    regexp_replace,
    when,
)

from tillhouse.functions.parsing import JSON_NUMBER_TYPES, json_value_type, parse_text
from tillhouse.ingest.records import with_json_fields
from tillhouse.operators.joins import union_all

INFERENCE_OPTIONS = {
    "json": {"inferTimestamp": "true", "pathGlobFilter": "*.{json,jsonl}"},
    "csv": {
        "inferSchema": "true",
        "header": "true",
        "escape": '"',
        "pathGlobFilter": "*.csv",
    },
    "parquet": {"mergeSchema": "true", "pathGlobFilter": "*.parquet"},
}

# Matches a JSON string, or a run of 3+ digits outside a string (capturing the first two).
STRING_OR_DIGITS_PATTERN = r'("(?:[^"\\]++|\\.)*+")|(\d\d)\d++'


def read_with_inferred_schema(
    spark: SparkSession, path: str, file_format: str
) -> DataFrame:
    """Read the 'json', 'csv' or 'parquet' files under a path, inferring one schema across them."""
    if file_format not in INFERENCE_OPTIONS:
        raise ValueError(
            f"The format must be one of {list(INFERENCE_OPTIONS)}: {file_format!r}"
        )
    reader = spark.read.options(
        recursiveFileLookup="true", **INFERENCE_OPTIONS[file_format]
    )
    return reader.load(path, file_format)


def infer_daily_json_schemas(lines_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Infer each non-null top-level field's narrowest type per feed and day; flag new fields."""
    tagged = (
        lines.withColumn("feed", lit(feed)) for feed, lines in lines_by_feed.items()
    )
    # Truncate digit runs so a number's parsed type depends on its notation, not its size.
    normalized_line = regexp_replace("raw_line", STRING_OR_DIGITS_PATTERN, "$1$2")
    values = with_json_fields(
        union_all(*tagged).withColumn("raw_line", normalized_line)
    ).select("feed", "file_day", explode("fields").alias("field", "value"))
    type_counts = (
        values.filter(~is_variant_null("value"))
        .withColumn("kind", json_value_type(col("value")))
        .groupBy("feed", "file_day", "field", _infer_value_type().alias("value_type"))
        .count()
    )
    common_type = (
        when(count("*") == 1, F.min("value_type"))
        .when(bool_and(col("value_type").isin("integer", "float")), "float")
        .otherwise("string")
    )
    fields = type_counts.groupBy("feed", "file_day", "field").agg(
        common_type.alias("data_type"), F.sum("count").alias("filled")
    )

    day = col("file_day")
    field_first_seen = F.min(day).over(Window.partitionBy("feed", "field"))
    feed_first_seen = F.min(day).over(Window.partitionBy("feed"))
    return fields.withColumn(
        "is_new", (day == field_first_seen) & (day > feed_first_seen)
    )


def _infer_value_type() -> Column:
    value, json_type = col("value"), col("kind")
    text = value.try_cast("string")
    return (
        when(json_type == "BOOLEAN", "boolean")
        .when(json_type == "BIGINT", "integer")
        .when(json_type.isin(*JSON_NUMBER_TYPES), "float")
        .when(json_type == "OBJECT", "record")
        .when(json_type == "ARRAY", "array")
        .when(parse_text(text, "date").isNotNull(), "date")
        .when(parse_text(text, "timestamp").isNotNull(), "timestamp")
        .otherwise("string")
    )
