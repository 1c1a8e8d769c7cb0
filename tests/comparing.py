"""Helpers for comparing a DataFrame with a DuckDB query result or expected rows, ignoring row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame

from txnrisk.schemas import STANDARD_TABLES

_DUCKDB_TYPES = {"string": "varchar", "int": "integer", "array<double>": "double[]"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect()
    for name in STANDARD_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_rows(query: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps as naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def collect_column(df: DataFrame, column: Column | str) -> list:
    """Collect the values of a column or expression in row order."""
    return [value for (value,) in collect_rows(df.select(column))]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n  actual: {actual_row}\nexpected: {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.execute(query)
        expected_schema = [
            (name, str(sql_type).lower()) for name, sql_type, *_ in result.description
        ]
        expected = result.fetchall()
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
    ] == expected_schema
    assert_same_rows(collect_rows(df), expected)


def _values_equal(mine, theirs) -> bool:
    if isinstance(mine, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(mine) == len(theirs) and all(map(_values_equal, mine, theirs))
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(mine) and math.isnan(theirs)
        )
    return mine == theirs


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key with exact values first, so floating-point error cannot change the row order."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
