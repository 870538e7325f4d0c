"""Helpers for comparing query results with DuckDB results or hand-written expected rows."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as plain Python dicts, lists and scalars."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect multiple columns as sorted tuples, or a single column as sorted values. Nulls sort first."""
    rows = [tuple(row.values()) for row in collect_rows(df.selectExpr(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def query_duckdb(sql: str, folder: str) -> list[dict]:
    """Run SQL in DuckDB, with each Parquet table in `folder` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, with a float tolerance to allow for summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: dict) -> tuple[str, str]:
    non_float_values = [
        _normalise_value(value)
        for _, value in sorted(row.items())
        if not isinstance(value, float)
    ]
    return repr(non_float_values), repr(_normalise_value(row))


def _normalise_value(value: object) -> object:
    if isinstance(value, dict):
        return [_normalise_value(item) for _, item in sorted(value.items())]
    if isinstance(value, list):
        return [_normalise_value(item) for item in value]
    if isinstance(value, float):
        return f"{value + 0.0:.7g}"
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_equal(left: object, right: object) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[key], right[key]) for key in left
        )
    if isinstance(left, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return _normalise_value(left) == _normalise_value(right)
