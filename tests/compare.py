"""Helpers for comparing query results with each other and with reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.queries.statements import statement


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each invoice table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("invoice_*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def run_reference_sql(
    data_dir: str | Path, query_name: str, select: str = "FROM result"
) -> pa.Table:
    """Run the named SQL statement in DuckDB, optionally applying `select` to its result."""
    with connect(data_dir) as connection:
        return connection.sql(
            f"WITH result AS ({statement(query_name)}) {select}"
        ).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order. Using Arrow avoids converting timestamps to the local time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order. Doubles are compared with a rounding tolerance far below one cent."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, data_dir: str | Path, query_name: str
) -> None:
    """Assert that column names, types and rows match the result of the named SQL statement."""
    actual = result_df.toArrow()
    expected = run_reference_sql(data_dir, query_name)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, preserving order."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def _get_column_types(table: pa.Table) -> list[tuple]:
    types = (
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return list(zip(table.schema.names, types))


def _sort_rows(rows: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    return sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
