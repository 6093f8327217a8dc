"""Helpers for unioning DataFrames and building literals."""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that fixed groups appear even when empty. Sums are unaffected."""
    return union_by_name([df, df.sparkSession.range(0, 1, numPartitions=1).drop("id")])


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given SQL type, passing the value to the JVM in one call."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def create_literal_df(spark: SparkSession, rows: Iterable[dict], ddl: str) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, without using a Python worker."""
    records = typed_literal(list(rows), f"array<struct<{ddl}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(records))
