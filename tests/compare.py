"""Helpers for comparing results against DuckDB, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "listing_urls",
    "page_fetches",
    "raw_snapshots",
    "offer_history",
    "header_history",
    "dealers",
    "saved_filters",
)

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(folder, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{pattern}'")
        return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert both inputs have the same rows, counting duplicates and allowing float tolerance."""
    left, right = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> int:
    """Assert that `actual` has the schema and rows of a DuckDB query. Returns the row count."""
    duckdb_schema = run_sql(folder, f"DESCRIBE {sql}")
    expected_types = [
        (name, DUCKDB_TO_SPARK_TYPES[duckdb_type])
        for name, duckdb_type, *_ in duckdb_schema
    ]
    assert actual.dtypes == expected_types, f"{actual.dtypes} != {expected_types}"
    expected = run_sql(folder, sql)
    assert_same_rows(actual, expected)
    return len(expected)
