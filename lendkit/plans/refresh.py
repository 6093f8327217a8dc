"""Run a full refresh of the star schema from a CSV delivery."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, when

from lendkit.operators.concurrency import map_concurrently
from lendkit.operators.lineage import staged
from lendkit.operators.ranking import deduplicate_by_key
from lendkit.operators.stacking import create_literal_df, union_by_name
from lendkit.quality.star_checks import load_sanity_check, row_count_column
from lendkit.schema import FACT, STAR_TABLES, Table
from lendkit.sources.buckets import Buckets
from lendkit.sources.csv_files import TABLE_GROUPS, Delivery
from lendkit.sources.csv_parsing import reject_reason
from lendkit.sources.warehouse import Snapshot, Warehouse
from lendkit.star import Star

FILE_ORDER = ("file_name", "line_no")

_OUTCOME_COLUMNS = ("table_name", *FILE_ORDER, "reject_reason", "line_text")


def create_tables(target: Warehouse, replace: bool = False) -> None:
    """Create any missing star schema tables or, with ``replace``, recreate all six as empty."""
    tables_to_create = [
        table for table in STAR_TABLES if replace or not target.holds(table.name)
    ]
    if not tables_to_create:
        return
    with target.publish("create_tables") as snapshot:

        def create_empty_table(table: Table) -> None:
            snapshot.write(table.name, create_literal_df(target.spark, [], table.ddl))

        map_concurrently(target.spark, create_empty_table, tables_to_create)


def full_refresh(delivery: Delivery, target: Warehouse) -> DataFrame:
    """Overwrite all six tables, and return each table's line counts by outcome.

    Valid lines are deduplicated by key and then by case-insensitive label, keeping the first in
    file order. Rows with orphan foreign keys are loaded. The tables are published atomically, along
    with ``rejected_lines``, summary metrics in ``load_check`` and the returned ``load_report``.
    """
    create_tables(target)
    with target.publish("full_refresh") as snapshot, ExitStack() as staging:

        def stage_lines(tables: tuple[Table, ...]) -> DataFrame:
            return staging.enter_context(
                staged(_validate_lines(delivery.parsed(tables), tables))
            )

        staged_lines = map_concurrently(target.spark, stage_lines, TABLE_GROUPS)
        loaded_tables = {}
        for tables, lines in staged_lines.items():
            loaded_tables |= _load_tables(
                lines, tables, snapshot, target.buckets_for_new_loans()
            )

        outcomes = union_by_name(staged_lines.values()).select(*_OUTCOME_COLUMNS)
        rejected = outcomes.where(col("reject_reason").isNotNull())
        snapshot.write("rejected_lines", rejected.hint("rebalance"))
        load_check = snapshot.write(
            "load_check", load_sanity_check(Star(loaded_tables.__getitem__))
        )
        return snapshot.write("load_report", _count_line_outcomes(outcomes, load_check))


def _validate_lines(parsed: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return each line's typed values, plus the reject reason and raw text for invalid lines."""
    reasons = [
        when(col("table_name") == table.name, reject_reason(table)) for table in tables
    ]
    return parsed.withColumn("reject_reason", coalesce(*reasons)).selectExpr(
        "table_name",
        *FILE_ORDER,
        "reject_reason",
        "if(reject_reason IS NULL, NULL, line_text) AS line_text",
        *[column for table in tables for column in table.columns],
    )


def _load_tables(
    lines: DataFrame, tables: Sequence[Table], snapshot: Snapshot, loan_buckets: Buckets
) -> dict[Table, DataFrame]:
    def load_table(table: Table) -> DataFrame:
        valid = lines.where(
            (col("table_name") == table.name) & col("reject_reason").isNull()
        )
        deduplicated = deduplicate_by_key(valid, table.key, FILE_ORDER)
        if table.label:
            deduplicated = deduplicate_by_key(
                deduplicated, [lower(table.label)], FILE_ORDER
            )
        deduplicated = deduplicated.selectExpr(*table.columns)
        if table == FACT:
            return snapshot.write(
                FACT.name, loan_buckets.spread(deduplicated), loan_buckets
            )
        return snapshot.write(table.name, deduplicated)

    return map_concurrently(lines.sparkSession, load_table, tables)


def _count_line_outcomes(outcomes: DataFrame, load_check: DataFrame) -> DataFrame:
    count_columns = [
        col(row_count_column(table)).alias(table.name) for table in STAR_TABLES
    ]
    loaded_counts = load_check.select(*count_columns).unpivot(
        [], None, "table_name", "rows_loaded"
    )
    rows_read = count("line_no")
    rows_rejected = count("reject_reason")
    rows_loaded = F.sum("rows_loaded")
    return (
        union_by_name([outcomes, loaded_counts])
        .groupBy("table_name")
        .agg(
            rows_read.alias("rows_read"),
            rows_rejected.alias("rows_rejected"),
            (rows_read - rows_rejected - rows_loaded).alias("rows_duplicate"),
            rows_loaded.alias("rows_loaded"),
        )
    )
