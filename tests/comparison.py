"""Helpers for comparing query results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orderloom.plans.specifications import build_specification_sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(lake_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in the lake."""
    connection = duckdb.connect()
    for path in Path(lake_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [float(f"{value:.7g}") for value in row if isinstance(value, float)],
            [v is None for v in row],
        )

    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance, as summation order varies."""
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"found\n{row}\nin place of\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows in place of {len(expected_rows)}"


def assert_meets_specification(actual: DataFrame, name: str, lake_dir: str) -> None:
    """Assert that the schema and rows match the result of running the named SQL specification on the lake."""
    with connect_duckdb(lake_dir) as connection:
        expected = connection.sql(build_specification_sql(name))
        expected_dtypes = [
            (column, _SPARK_TYPES[str(dtype)])
            for column, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"found the columns\n{actual.dtypes}\nin place of\n{expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def fetch_specification_rows(name: str, lake_dir: str) -> list[tuple]:
    with connect_duckdb(lake_dir) as connection:
        return connection.sql(build_specification_sql(name)).fetchall()
