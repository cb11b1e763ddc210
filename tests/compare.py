"""Get expected rows from an extract without Spark, and compare results row by row."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from claimgate.plans.statements import render_statement
from tests.extracts import TABLES


def sql_rows(data_dir: str, statement_name: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return query_rows(data_dir, render_statement(statement_name))


def query_rows(data_dir: str, query: str) -> list[dict]:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(query).to_arrow_table().to_pylist()


def table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def group_rows(
    rows: Iterable[dict], key: str | Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return dict(groups)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert got.keys() == wanted.keys()
        assert all(
            _values_match(got[name], wanted[name]) for name in got
        ), f"\n got    {got}\n wanted {wanted}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_key = [
        (
            value is None,
            value if value is not None and not isinstance(value, float) else 0,
        )
        for value in values
    ]
    return exact_key, [f"{value:.6g}" for value in values if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
