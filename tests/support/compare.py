"""Helpers for order-insensitive row comparison and for running the reference SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from somnolake.sources.extracts import EXTRACT_SCHEMAS, extract_path

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with each extract table in `data_dir`."""
    connection = duckdb.connect()
    for table in EXTRACT_SCHEMAS:
        path = Path(extract_path(data_dir, table))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet(?)", [str(files)]
        )
    return connection


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as tuples in a sort order that tolerates small floating-point differences."""
    tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_indices = {
        i for row in tuples for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [_numeric_sort_key(row[i]) for i in sorted(float_indices)]

    return sorted(tuples, key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `actual` has the same column names, types and rows as the SQL result."""
    expected = connection.sql(sql)
    actual_schema = [(name, DUCKDB_TYPES[dtype]) for name, dtype in actual.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types), strict=True))
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_same_rows(actual, expected.fetchall())


def _numeric_sort_key(number: float | None) -> tuple[int, float]:
    if number is None or math.isnan(number):
        return (0 if number is None else 2), 0.0
    return 1, round(number, 6)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
