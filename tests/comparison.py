"""Helpers for comparing Spark results with DuckDB queries over the same data directory."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_query(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect and sort the rows, converting timestamps to naive UTC datetimes."""
    return sort_rows(
        tuple(_normalize_value(value) for value in row) for row in df.collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert (
            rows_match
        ), f"got {got}, expected {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types, strict=True))
        expected_rows = result.fetchall()
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df, expected_rows)


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
