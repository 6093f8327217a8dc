"""Dry-run reports that preview a load or merge without publishing anything."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    substring_index,
    when,
)

from lendkit.functions.conditions import first_violated_constraint
from lendkit.operators.joins import join_one_to_one
from lendkit.operators.stacking import union_by_name
from lendkit.plans.build import validate_export
from lendkit.plans.feed import get_latest_states
from lendkit.reports.figures import percent_of
from lendkit.schema import DIMENSIONS, EXPORT, FACT, FACT_LINES, FEED, Field
from lendkit.sources.csv_parsing import parse_lines, reject_reason


def rejected_row_summary(
    export: DataFrame, fact_lines: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count the rows a load would reject, by ``source``, column and violation type.

    A row counts under its first violation only, and duplicates are counted separately. Malformed
    lines have a null ``column_name``. ``rejected_pct`` is relative to all the source's data rows.
    """
    reasons_by_source = {
        EXPORT.name: validate_export(export).select("reject_reason"),
        FACT_LINES.name: parse_lines(fact_lines, FACT.fields).select(
            reject_reason(FACT)
        ),
        FEED.name: feed.select(first_violated_constraint(FEED)),
    }
    counts = union_by_name(
        df.toDF("reasons")
        .groupBy(substring_index("reasons", "; ", 1).alias("reason"))
        .agg(count("*").alias("rejected_rows"), lit(source).alias("source"))
        for source, df in reasons_by_source.items()
    )
    column_name = when(col("reason").contains(": "), substring_index("reason", ": ", 1))
    return (
        counts.withColumn(
            "rows", F.sum("rejected_rows").over(Window.partitionBy("source"))
        )
        .where(col("reason").isNotNull())
        .select(
            "source",
            column_name.alias("column_name"),
            substring_index("reason", ": ", -1).alias("fault"),
            "rejected_rows",
            percent_of("rejected_rows", "rows", 3).alias("rejected_pct"),
        )
        .orderBy("source", desc("rejected_rows"), "column_name", "fault")
    )


def feed_change_summary(fact: DataFrame, feed: DataFrame) -> DataFrame:
    """For each fact column, count the existing loans whose value a feed merge would change.

    ``emptied_loans`` counts values that would become null. ``lowered_loans`` counts decreases, and
    is null for keys and labels. Either change indicates a faulty extract when it affects a lifetime
    total or a column that is fixed at origination.
    """
    non_key_fields = [field for field in FACT.fields if field.name != FACT.key]
    # Rename the fact side, not the feed: otherwise Spark would propagate the feed's validity filter
    # to every combination of old and new column names.
    existing = fact.selectExpr(
        FACT.key, *[f"{f.name} AS stored_{f.name}" for f in non_key_fields]
    )
    return (
        join_one_to_one(existing, get_latest_states(feed), FACT.key)
        .agg(array(*map(_column_change_stats, non_key_fields)).alias("columns"))
        .select(inline("columns"))
    )


def _column_change_stats(field: Field) -> Column:
    old, new = f"stored_{field.name}", field.name
    is_measure = field.type != "string" and all(
        new != dimension.key for dimension in DIMENSIONS
    )
    nulled_count = (
        "0L" if field.required else f"count_if({old} IS NOT NULL AND {new} IS NULL)"
    )
    decreased_count = f"count_if({new} < {old})" if is_measure else "bigint(NULL)"
    return expr(f"""struct(
            '{field.name}' AS column_name,
            count(*) AS restated_loans,
            count_if({new} IS DISTINCT FROM {old}) AS changed_loans,
            {nulled_count} AS emptied_loans,
            {decreased_count} AS lowered_loans)""")
