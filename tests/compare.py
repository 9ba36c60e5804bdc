"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(snapshot: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per snapshot table."""
    connection = duckdb.connect()
    for path in Path(snapshot).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, snapshot: str, sql: str) -> None:
    """Assert that `result` has the same schema and rows as the DuckDB query, ignoring row order."""
    with connect_duckdb(snapshot) as connection:
        relation = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        spark_types = [_SPARK_TYPES.get(name, name) for name in duckdb_types]
        expected = list(zip(relation.columns, spark_types))
        assert result.dtypes == expected, f"{result.dtypes} != {expected}"
        assert_same_rows(result.collect(), relation.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets. Floats match within a tolerance; NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
