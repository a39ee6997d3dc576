"""Test helpers for comparing results, overriding Spark settings and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from subtide.definitions import build_definition_query
from subtide.functions.skew import ROWS_PER_TASK_SETTING
from subtide.sources.schemas import SOURCE_TABLES

# Simulate cluster-scale data: a few rows exceed the per-task limit, and automatic broadcast joins are disabled.
SMALL_TASK_SETTINGS = {
    ROWS_PER_TASK_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(source: str, sql: str, tables: Iterable[str] = SOURCE_TABLES) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in a source directory."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(source) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(sql))


def run_reference_query(source: str, name: str) -> pa.Table:
    """Run the named reference SQL definition in DuckDB."""
    return run_sql(source, build_definition_query(name))


def _normalize_timestamps(result: DataFrame | pa.Table) -> pa.Table:
    """Return the result as an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, names=table.column_names)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    table = _normalize_timestamps(result)
    table = table.select(list(columns)) if columns else table
    sort_column_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table))
    return sorted(
        rows,
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_column_indices],
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = _normalize_timestamps(actual), _normalize_timestamps(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            )
            assert is_close or a == b, f"{name}: {a!r} is not {b!r} in {actual_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffles(df: DataFrame) -> list[tuple[str, list[str]]]:
    """Return the partitioning and column names of each shuffle in the DataFrame's physical plan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes = [df.filter("true")._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    exchanges = [node for node in nodes if node.nodeName() == "Exchange"]
    return [
        (node.outputPartitioning().toString(), list(node.schema().fieldNames()))
        for node in exchanges
    ]
