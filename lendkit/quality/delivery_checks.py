"""Data quality checks to run on incoming data before it is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from lendkit.functions.text import folded
from lendkit.operators.stacking import union_by_name, with_null_row
from lendkit.schema import Table
from lendkit.sources import csv_parsing
from lendkit.sources.csv_files import TABLE_GROUPS, Delivery

VIOLATION_COUNTS = {
    "null_violations": csv_parsing.MISSING,
    "type_violations": csv_parsing.WRONG_TYPE,
    "range_violations": csv_parsing.OUT_OF_RANGE,
    "length_violations": csv_parsing.TOO_LONG,
}

# 2^14 HyperLogLog registers give distinct counts with a standard error of about 0.8%.
SKETCH_BITS = 14


def column_violations(lines: DataFrame, table: Table) -> DataFrame:
    """Count constraint violations in well-formed lines, by column and violation type.

    Lines are pre-aggregated by their combination of violations. Nearly all lines are valid, so
    only a few groups need to be exploded by column.
    """
    violations = when(csv_parsing.has_violations(table), csv_parsing.violations(table))
    violation_groups = (
        csv_parsing.parse_lines(lines, table.fields)
        .select("malformed", violations.alias("violations"))
        .groupBy("violations")
        .agg(count_if(~col("malformed")).alias("lines"))
    )

    def count_violations(kind: str) -> Column:
        violation = struct(col("column_name").alias("column"), lit(kind).alias("fault"))
        return F.sum(
            when(array_contains("violations", violation), col("lines")).otherwise(0)
        )

    return (
        with_null_row(violation_groups)
        .withColumn("column_name", explode(lit(table.columns)))
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("lines")).alias("lines_checked"),
            *[
                count_violations(kind).alias(name)
                for name, kind in VIOLATION_COUNTS.items()
            ],
        )
    )


def duplicate_keys(delivery: Delivery) -> DataFrame:
    """Find duplicates in key and unique label columns, with the first occurrence of each.

    Values are compared as trimmed, case-insensitive strings, even in otherwise invalid lines.
    """
    values = union_by_name(
        _unpivot_unique_columns(delivery.parsed(tables), tables)
        for tables in TABLE_GROUPS
    )
    location = struct(
        col("file_name").alias("first_file"), col("line_no").alias("first_line")
    )
    return (
        values.groupBy(folded("text").alias("key_value"), "table_name", "column_name")
        .agg(count("text").alias("occurrences"), F.min(location).alias("place"))
        .where(col("occurrences") > 1)
        .select("table_name", "column_name", "key_value", "occurrences", "place.*")
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count in one pass."""

    def profile_sql(name: str) -> str:
        hashed = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count(`{name}`) AS null_count,
            hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS})) AS distinct_estimate)"""

    profiles = df.selectExpr(
        f"array({', '.join(map(profile_sql, df.columns))}) AS profiles"
    )
    return profiles.select(inline("profiles"))


def _unpivot_unique_columns(lines: DataFrame, tables: tuple[Table, ...]) -> DataFrame:
    value_columns = [
        when(col("table_name") == table.name, csv_parsing.field_text(column)).alias(
            column
        )
        for table in tables
        for column in (table.key, table.label)
        if column
    ]
    id_columns = ["table_name", "file_name", "line_no"]
    return lines.select(*id_columns, *value_columns).unpivot(
        id_columns, None, "column_name", "text"
    )
