"""Helpers for comparing Spark results with DuckDB or with each other, ignoring row order."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline import schemas


def create_duckdb_connection(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def get_tolerance(query_name: str) -> float:
    """Return the absolute tolerance for comparing a query's results.

    Only the executive table rounds its means, and values near a rounding tie can go either way.
    """
    return 0.0101 if query_name == "executive_table" else 1e-9


def _rows(table: pa.Table) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    columns = (
        [strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns, strict=True))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
):
    """Assert that the rows match in any order, allowing floats to differ by `tolerance`."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
        return left == right

    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"\n{left}\n{right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: DataFrame, expected: DataFrame, tolerance: float = 1e-9):
    """Assert that two DataFrames have the same column names, types and rows."""
    assert actual.dtypes == expected.dtypes, f"\n{actual.dtypes}\n{expected.dtypes}"
    assert_same_rows(_rows(actual.toArrow()), _rows(expected.toArrow()), tolerance)


def assert_matches_sql(
    df: DataFrame, sql: str, folder: Path | str, tolerance: float = 1e-9
):
    """Assert that `df` has the schema and rows of `sql` run in DuckDB on the tables in `folder`."""

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).replace(", tz=UTC", ""))
            for field in table.schema
        ]

    actual = df.toArrow()
    expected = create_duckdb_connection(folder).sql(sql).to_arrow_table()
    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"\n{get_dtypes(actual)}\n{get_dtypes(expected)}"
    assert_same_rows(_rows(actual), _rows(expected), tolerance)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
