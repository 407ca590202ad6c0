"""Test helpers for comparing results and inspecting query plans."""

from collections.abc import Callable, Iterable, Sequence
from math import isclose
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

from visitmill.statements import with_relations


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM '{table / '*.parquet' if table.is_dir() else table}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, with_relations(query))[1]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[Sequence]) -> list:
    """Sort rows by their non-float values first, so that rounding errors cannot change the order."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance, as summation order varies."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        for a, b in zip(row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b
            ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB statement's result."""
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffle_records(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    n_records = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            n_records += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return n_records


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the physical plan of every query it executes, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.sparkContext.setJobDescription(tag := uuid4().hex)
    try:
        action()
    finally:
        spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty()
    runs = status_store.executionsList()
    return [
        run.physicalPlanDescription()
        for run in map(runs.apply, range(runs.size()))
        if run.description() == tag
    ]


def get_broadcast_row_counts(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return the row count of each join's broadcast side, in ascending order."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    row_counts = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "BroadcastQueryStage":
            row_counts.append(node.broadcast().metrics().apply("numOutputRows").value())
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return sorted(row_counts)
