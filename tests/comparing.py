"""Helpers for comparing Spark results with each other, with Python values and with DuckDB."""

import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving the DataFrame's order."""
    return [
        tuple(row[name] for name in columns or frame.columns) for row in frame.collect()
    ]


def sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    return sorted(rows_of(frame, *columns), key=_sort_key)


def collect_as_dict(frame: DataFrame, key: str, value: str) -> dict:
    return dict(rows_of(frame, key, value))


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(frame: DataFrame, folder: str, query: str) -> None:
    """Assert that column names, types and rows match DuckDB's. Only floats use a tolerance."""
    actual = frame.toArrow()
    expected = run_duckdb_query(folder, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert left == tuple(map(_with_tolerance, right))


def get_physical_plan(frame: DataFrame) -> str:
    """Return the initial physical plan as formatted explain output."""
    explain = frame.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(frame._jdf.queryExecution(), "formatted")


def get_operators_above_scans(plans: list[str], location: str) -> list[str]:
    """Return the chain of operators from each scan matching ``location`` up, nearest first."""
    chains = []
    for plan in plans:
        for scan in re.finditer(
            rf"(\(\d+\)) Scan parquet.*\n(.+\n)*?Location.*{location}", plan
        ):
            tree_lines = plan[: plan.index(scan[1])].splitlines()
            chain = [tree_lines.pop()]
            for line in reversed(tree_lines):
                if 0 < line.find("- ") < chain[-1].find("- "):
                    chain.append(line)
            chains.append(" ".join(line.strip(" :+-") for line in chain))
    return chains


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
