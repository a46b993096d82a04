"""Helpers for comparing Spark results with DuckDB results or literal expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(warehouse_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with one view per warehouse table."""
    connection = duckdb.connect()
    for path in Path(warehouse_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def read_text(directory: str) -> list[str]:
    """Return the lines of a directory's part files, in file name order."""
    text = b"".join(
        path.read_bytes() for path in sorted(Path(directory).glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert equal rows, including duplicates and ignoring order. Doubles are compared with a tolerance."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected):][:3]}, missing {expected[len(actual):][:3]}"


def assert_matches_sql(df: DataFrame, sql: str, warehouse_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    assert_tables_equal(df.toArrow(), pa.table(connect_duckdb(warehouse_dir).sql(sql)))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}, expected {_column_types(expected)}"
    assert_rows_equal(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "").replace("_view", ""))
        for field in table.schema
    ]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_values_first = sorted(
            enumerate(row),
            key=lambda cell: isinstance(cell[1], float) or cell[1] is None,
        )
        return [
            (index, value is not None, value) for index, value in exact_values_first
        ]

    return sorted(rows, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-14, abs_tol=1e-8)
    return got == wanted
