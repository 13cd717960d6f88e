"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def to_multiset(rows: DataFrame | Iterable[Iterable[object]]) -> Counter:
    """Return the rows as a multiset, with doubles rounded to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows such as {sorted(unexpected, key=repr)[:3]}\n"
        f"{missing.total()} missing rows such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, query: str, folder: str | Path) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect(folder) as connection:
        expected = connection.sql(query)
        duckdb_types = (str(dtype).lower() for dtype in expected.types)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(t, t))
            for name, t in zip(expected.columns, duckdb_types)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} differ from {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}") if math.isfinite(value) else str(value)
    return value
