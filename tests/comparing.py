"""Helpers for order-insensitive comparison of Spark results with expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from latebell.plans.definitions import sql_definition
from latebell.sources.tables import SCHEMAS


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
            for c in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns), strict=True)
    return [_normalize_value(row) for row in result]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows: list[tuple], float_indices: set[int]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            f"{row[i]:.6g}" if isinstance(row[i], int | float) else ""
            for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing for float rounding."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_indices),
        _sort_rows(expected, float_indices),
        strict=False,
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str | Path) -> pa.Table:
    return run_sql(sql_definition(name), data_dir)


def _normalize_type(column_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(column_type)
        else str(column_type).split("<")[0]
    )


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same column names, types and rows as the SQL definition `name`."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql_definition(name, data_dir)
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found columns {actual_schema}, expected {expected_schema}"
    assert_same_rows(actual, expected)


def start_of_window(timestamp: datetime, days: int) -> datetime:
    return timestamp - (timestamp - datetime(1970, 1, 1)) % timedelta(days=days)
