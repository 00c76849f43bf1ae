"""Helpers to run the DuckDB reference statements and compare results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marketloom.sources.schemas import TABLES
from marketloom.statements import statement

# Free-text columns that the reference statements omit.
EXCLUDED_COLUMNS = {"object_name", "details", "freshness_status", "run_id"}


def get_expected_rows(name: str, data_dir: str | Path) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.execute(statement(name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not expected:
        return
    columns = list(expected[0])
    assert [
        name for name in actual[0] if name in columns or name not in EXCLUDED_COLUMNS
    ] == columns, list(actual[0])
    float_columns = {
        name
        for name in columns
        if any(isinstance(row[name], float) for row in expected)
    }
    sort_columns = sorted(columns, key=float_columns.__contains__)

    def sort_key(row: dict) -> list:
        return [
            (row[name] is None, 0 if row[name] is None else row[name])
            for name in sort_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        diff = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _values_equal(actual_row[c], expected_row[c])
        }
        assert not diff, f"(actual, expected) {diff} in {expected_row}"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-10)
    return type(actual) is type(expected) and actual == expected
