"""Parse raw lines into typed records.

Every parser drops blank lines, preserves the input columns, and adds one column per declared
field plus a `reason` column, which is null for valid records. Missing and null fields are
valid, undeclared fields are ignored, and strings are never trimmed.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    is_variant_null,
    isnotnull,
    struct,
    to_json,
    when,
)

from tillhouse import schemas
from tillhouse.functions import parsing
from tillhouse.schemas import Schema

# Parquet snapshots store the cost as a double and the date as a string.
CATALOG_PARQUET_SCHEMA = schemas.CATALOG_SNAPSHOTS | {
    "unit_cost": "double",
    "snapshot_date": "string",
}


def parse_opdb_records(lines: DataFrame) -> DataFrame:
    """Parse operational database dump lines, renaming the `table` field to `source_table`."""
    parsed = parse_json_records(lines, {"table": "string"} | schemas.RECORD_FIELDS)
    return parsed.withColumnRenamed("table", "source_table")


def parse_event_records(lines: DataFrame) -> DataFrame:
    return parse_json_records(lines, schemas.WEB_EVENTS)


def parse_rate_records(numbered_lines: DataFrame) -> DataFrame:
    """Parse exchange rate lines. The rate is nullable, but `rate_date` is required."""
    missing_date_reason = when(col("rate_date").isNull(), "missing_key")
    parsed = parse_csv_records(numbered_lines, schemas.FX_RATES)
    return parsed.withColumn("reason", coalesce("reason", missing_date_reason))


def parse_catalog_csv_records(numbered_lines: DataFrame) -> DataFrame:
    return parse_csv_records(numbered_lines, schemas.CATALOG_SNAPSHOTS)


def parse_catalog_parquet_records(df: DataFrame) -> DataFrame:
    """Parse Parquet snapshots with the CSV rules, using each value's shortest string form."""
    schema = schemas.CATALOG_SNAPSHOTS
    string_fields = struct(*(col(name).cast("string").alias(name) for name in schema))
    raw_records = df.withColumns(
        {"fields": string_fields, "raw_line": to_json(struct(*schema))}
    )
    return _cast_and_validate_fields(
        raw_records.drop(*schema), schema, parsing.parse_text, isnotnull, "bad_fields"
    )


def parse_json_records(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse JSON lines, flagging invalid records as 'not_object' or 'bad_type'."""

    def has_value(value: Column) -> Column:
        return value.isNotNull() & ~is_variant_null(value)

    raw_records = with_json_fields(lines)
    return _cast_and_validate_fields(
        raw_records, schema, parsing.parse_json_value, has_value, "not_object"
    )


def parse_csv_records(numbered_lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse CSV lines, skipping headers and flagging invalid ones as 'bad_fields' or 'bad_type'."""
    lines = _drop_blank_lines(numbered_lines).filter(col("line_no") > 1)
    raw_records = _with_columns_no_inline(
        lines, {"fields": parsing.parse_csv_fields(col("raw_line"), list(schema))}
    )
    return _cast_and_validate_fields(
        raw_records, schema, parsing.parse_text, isnotnull, "bad_fields"
    )


def with_json_fields(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add a `fields` map, null unless the line is a single JSON object."""
    return _with_columns_no_inline(
        _drop_blank_lines(lines), {"fields": parsing.parse_json_fields(col("raw_line"))}
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~parsing.is_blank(col("raw_line")))


def _cast_and_validate_fields(
    raw_records: DataFrame,
    schema: Schema,
    parse: Callable[[Column, str], Column],
    has_value: Callable[[Column], Column],
    malformed_reason: str,
) -> DataFrame:
    raw_fields = col("fields")
    typed = _with_columns_no_inline(
        raw_records,
        {
            name: parse(raw_fields[name], data_type)
            for name, data_type in schema.items()
        },
    )
    has_type_mismatch = reduce(
        or_, (col(name).isNull() & has_value(raw_fields[name]) for name in schema)
    )
    reason = when(raw_fields.isNull(), malformed_reason).when(
        has_type_mismatch, "bad_type"
    )
    return typed.withColumn("reason", reason).drop("fields")


def _with_columns_no_inline(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like `withColumns`, but stops Spark from inlining the expressions into downstream filters."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
