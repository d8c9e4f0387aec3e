"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def open_export(export_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per exported table."""
    conn = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return conn


def fetch_rows(export_dir: str | Path, sql: str) -> list[tuple]:
    with open_export(export_dir) as conn:
        return conn.sql(sql).fetchall()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Make all columns nullable and cast timestamps to timezone-naive UTC."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in floats_last])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, export_dir: str | Path) -> int:
    """Assert that column names, column order, types and rows match. Return the row count."""
    with open_export(export_dir) as conn:
        expected = _normalize_table(pa.table(conn.sql(sql)))
    actual = _normalize_table(df.toArrow())
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    return actual.num_rows
