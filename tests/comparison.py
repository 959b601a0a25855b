"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.sources import TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(
    source_dir: str | Path, tables: Iterable[str] = TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for table in tables:
        path = Path(source_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, source_dir: str | Path, tables: Iterable[str] = TABLES
) -> None:
    """Assert that column names, types and rows match the SQL result, within floating-point tolerance."""
    with connect(source_dir, tables) as connection:
        expected = connection.sql(sql)
        types = [str(data_type).lower() for data_type in expected.types]
        types = [_SPARK_TYPES.get(name, name) for name in types]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(rows_of(result), expected.fetchall())


def rows_of(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_rows = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors cannot reorder rows that differ in them."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    null_flags = [value is None for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return (
        non_floats,
        null_flags,
        [(True, 0) if math.isnan(value) else (False, value) for value in floats],
    )


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
