"""Load event files with schema evolution, adding a bronze column for each new field."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    is_variant_null,
    lower,
    schema_of_variant_agg,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    LongType,
    StructField,
    StructType,
)

from tillhouse.functions.parsing import (
    JSON_NUMBER_TYPES,
    parse_json_fields,
    json_value_type,
)
from tillhouse.ingest.loader import (
    WEB_EVENTS_FORMAT,
    BronzeLoader,
    get_feed_tables,
    read_event_files,
)
from tillhouse.schemas import QUARANTINE, Schema, to_ddl
from tillhouse.sources.warehouse import Warehouse

# Prevents unbounded schema growth when a feed uses data values as field names.
MAX_ADDED_COLUMNS = 1000

TABLE_NAME = "web_events"
RESERVED_NAMES = {
    *WEB_EVENTS_FORMAT.tables[TABLE_NAME],
    *QUARANTINE,
    "batch",
    "arrival",
}


class SchemaEvolutionLoader(BronzeLoader):
    """Loads one delivery day at a time, adding columns for undeclared fields in valid records.

    Existing rows are not rewritten and read as null in new columns. A column keeps its initial
    type, except that structs can gain nested fields; incompatible values become null. If field
    names differ only in case, the first one seen is kept.
    """

    def __init__(self, warehouse: Warehouse, landing_dir: str):
        super().__init__(
            warehouse,
            replace(WEB_EVENTS_FORMAT, read_files=self._read_widely),
            landing_dir,
        )
        self._warehouse = warehouse

    def loads(self, files: Sequence[str]) -> list[Sequence[str]]:
        days = sorted(set(map(_extract_day_from_path, files)))
        return [
            [file for file in files if _extract_day_from_path(file) == day]
            for day in days
        ]

    def _read_widely(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        df = read_event_files(spark, paths)
        table_columns = self.main_table.schema.items()
        current_schema = {
            name: data_type
            for name, data_type in table_columns
            if name not in RESERVED_NAMES
        }
        evolved_schema = _evolve_schema(
            current_schema, _infer_undeclared_fields(df.filter(col("reason").isNull()))
        )
        if evolved_schema != current_schema:
            self._warehouse.widen_bronze_table(TABLE_NAME, evolved_schema)
            self.tables = get_feed_tables(self._warehouse, self.feed)

        fields = col("_fields")
        extra_columns = (
            fields[name].try_cast(data_type).alias(name)
            for name, data_type in evolved_schema.items()
        )
        return df.withColumn("_fields", parse_json_fields(col("raw_line"))).select(
            "*", *extra_columns
        )


def _infer_undeclared_fields(lines: DataFrame) -> list[StructField]:
    """Return one StructField per undeclared field and observed JSON type, most frequent type first."""
    values = lines.select(
        explode(parse_json_fields(col("raw_line"))).alias("name", "value")
    )
    is_undeclared = ~lower("name").isin(*RESERVED_NAMES) & ~is_variant_null("value")
    json_type = json_value_type(col("value"))
    type_family = when(json_type.isin(*JSON_NUMBER_TYPES), "NUMBER").otherwise(
        json_type
    )
    ranked_type = struct(-count("*"), schema_of_variant_agg("value").alias("text"))
    observed_types = (
        values.filter(is_undeclared)
        .groupBy("name", type_family)
        .agg(ranked_type.alias("type"))
    )
    fields = observed_types.groupBy("name").agg(
        sort_array(collect_list("type"))["text"]
    )
    return [
        StructField(name, DataType.fromDDL(ddl.replace("OBJECT<", "STRUCT<")))
        for name, type_ddls in fields.orderBy("name").take(MAX_ADDED_COLUMNS + 1)
        for ddl in type_ddls
    ]


def _evolve_schema(
    current_schema: Schema, inferred_fields: list[StructField]
) -> Schema:
    current_fields = [
        StructField(name, DataType.fromDDL(ddl)) for name, ddl in current_schema.items()
    ]
    merged_schema = _merge_fields(current_fields + inferred_fields)
    if len(merged_schema) > MAX_ADDED_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_ADDED_COLUMNS} undeclared fields."
        )
    return merged_schema


def _merge_fields(fields: list[StructField]) -> Schema:
    canonical_names = {}
    types_by_name = defaultdict(list)
    for field in fields:
        canonical_names.setdefault(field.name.lower(), field.name)
        types_by_name[field.name].append(field.dataType)
    return {
        name: _merge_types(types_by_name[name]) for name in canonical_names.values()
    }


def _merge_types(types: list[DataType]) -> str:
    """Return the first type as Parquet-compatible DDL, merging nested fields of matching types."""
    first = types[0]
    matching_types = [other for other in types if type(other) is type(first)]
    if isinstance(first, StructType) and (
        nested_fields := [field for data_type in matching_types for field in data_type]
    ):
        return f"struct<{to_ddl(_merge_fields(nested_fields))}>"
    if isinstance(first, ArrayType):
        return f"array<{_merge_types([data_type.elementType for data_type in matching_types])}>"
    if isinstance(first, FractionalType):
        return "double"
    return (
        first.simpleString() if isinstance(first, LongType | BooleanType) else "string"
    )


def _extract_day_from_path(path: str) -> str:
    date_match = re.search(r"\d{4}-\d{2}-\d{2}", path)
    return date_match[0] if date_match else ""
