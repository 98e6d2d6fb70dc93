"""Validate raw JSON lines against their producers' data contracts.

This is stricter than loading, which accepts any correctly typed record: a line is also invalid
if its record type is unknown or a required field is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.funnel import FUNNEL_STAGES
from tillhouse.ingest.records import parse_event_records, parse_opdb_records
from tillhouse.operators.joins import union_all

INVALID_LINES_SCHEMA = {
    "feed": "string",
    "file_name": "string",
    "line_no": "bigint",
    "reason": "string",
    "raw_line": "string",
}

# Required fields by record type.
OPDB_REQUIRED_FIELDS = {
    "customers": ("customer_id", "op_ts"),
    "orders": ("order_id", "order_timestamp"),
    "order_items": ("order_id", "sku"),
}
EVENT_REQUIRED_FIELDS = dict.fromkeys(FUNNEL_STAGES, ("event_id", "ts"))


def offending_lines(opdb_lines: DataFrame, event_lines: DataFrame) -> DataFrame:
    """Return both feeds' invalid lines verbatim, with line number and first failure reason."""
    return union_all(
        _find_invalid_lines(
            "opdb",
            parse_opdb_records(opdb_lines),
            col("source_table"),
            OPDB_REQUIRED_FIELDS,
        ),
        _find_invalid_lines(
            "web_events",
            parse_event_records(event_lines),
            col("event"),
            EVENT_REQUIRED_FIELDS,
        ),
    )


def _find_invalid_lines(
    feed: str,
    parsed: DataFrame,
    record_type: Column,
    required_fields: dict[str, tuple[str, str]],
) -> DataFrame:
    reason = when(col("reason").isNotNull(), col("reason"))
    for type_name, (first_key, second_key) in required_fields.items():
        is_missing_key = col(first_key).isNull() | col(second_key).isNull()
        reason = reason.when(
            record_type == type_name, when(is_missing_key, "missing_key")
        )
    validated = parsed.withColumns(
        {"feed": lit(feed), "reason": reason.otherwise("unknown_kind")}
    )
    return validated.filter(col("reason").isNotNull()).select(*INVALID_LINES_SCHEMA)
