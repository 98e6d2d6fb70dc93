"""Strict parsing of JSON, CSV and scalar text.

Spark's built-in readers are permissive: they coerce the number 7 to the string "7", parse
"2024-5" as a date and ignore trailing content after a JSON object. These expressions return null
for anything that does not exactly match the declared type, so a loader can quarantine the line.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_csv,
    is_variant_null,
    left,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    year,
)

from tillhouse.schemas import to_ddl

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
ISO_TIMESTAMP_PATTERN = (
    ISO_DATE_PATTERN + r"T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)"
)
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?"
BOOLEAN = r"(?i:true|false)"
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# Required text format for each Spark type.
TEXT_PATTERNS = {
    "date": ISO_DATE_PATTERN,
    "timestamp": ISO_TIMESTAMP_PATTERN,
    "decimal": NUMBER,
    "boolean": BOOLEAN,
}

JSON_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return trim(text) == ""


def parse_text(text: Column, data_type: str) -> Column:
    """Parse text as a string, date, timestamp, decimal or boolean, returning null if invalid.

    Timestamps must include a UTC offset. Decimals are rounded half up and must fit the type.
    """
    if data_type == "string":
        return text
    is_valid = _is_full_match(text, TEXT_PATTERNS[data_type.partition("(")[0]])
    value = text.try_cast(data_type)
    if data_type == "timestamp":
        # ISO 8601 allows an offset directly after the minutes, but Spark requires seconds.
        with_seconds = regexp_replace(text, r"(T\d{2}:\d{2})(?!:)", "$1:00")
        value = coalesce(value, with_seconds.try_cast(data_type))
        # An offset can shift a timestamp on `date.min` or `date.max` out of the valid year range.
        is_boundary_date = left(text, lit(10)).isin(
            date.min.isoformat(), date.max.isoformat()
        )
        is_valid &= ~is_boundary_date | year(value).between(
            date.min.year, date.max.year
        )
    return when(is_valid, value)


def parse_csv_fields(line: Column, field_names: list[str]) -> Column:
    """Parse a CSV line into a struct of strings, or null if it has the wrong number of fields.

    Fields may be double-quoted, with embedded quotes escaped by doubling. Empty fields are null.
    """
    fields = from_csv(
        line,
        to_ddl(dict.fromkeys(field_names, "string")),
        {"escape": '"', "nullValue": ""},
    )
    return when(
        _is_full_match(line, ",".join([CSV_FIELD_PATTERN] * len(field_names))), fields
    )


def parse_json_fields(line: Column) -> Column:
    """Parse a line into a map of field name to variant; null unless it is a single JSON object."""
    # The parser stops after the first value, so wrap the line in an array ending in a sentinel.
    # The object has no trailing content only if the sentinel is the second and last element.
    sentinel = xxhash64(line)
    wrapped = concat(lit("["), line, lit(","), sentinel.cast("string"), lit("]"))

    def extract_single_object(parsed: Column) -> Column:
        has_sentinel = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        has_extra_values = try_variant_get(parsed, "$[2]", "variant").isNotNull()
        return when(
            has_sentinel & ~has_extra_values,
            try_variant_get(parsed, "$[0]", "map<string,variant>"),
        )

    # Binding the parsed value to a lambda variable makes Spark parse each line only once.
    return transform(array(try_parse_json(wrapped)), extract_single_object)[0]


def json_value_type(value: Column) -> Column:
    """Return STRING, BOOLEAN, BIGINT, DECIMAL, DOUBLE, OBJECT or ARRAY, or null for a JSON null."""
    type_name = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return when(~is_variant_null(value), type_name)


def parse_json_value(value: Column, data_type: str) -> Column:
    """Cast a variant to `data_type`, returning null on a JSON type mismatch or a failed cast."""
    if data_type == "bigint":
        return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
    if data_type.startswith("decimal"):
        return when(
            json_value_type(value).isin(*JSON_NUMBER_TYPES), value.try_cast(data_type)
        )
    is_string = schema_of_variant(value) == "STRING"
    return when(is_string, parse_text(value.try_cast("string"), data_type))


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
