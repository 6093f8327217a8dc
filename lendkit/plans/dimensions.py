"""Build the five dimensions from exported loans, and extend existing dimensions.

Each dimension includes ``export_rows``, the number of export rows per member.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    length,
    lit,
    min_by,
    month,
    monthname,
    row_number,
    substring,
    trim,
    trunc,
    upper,
    when,
    zeroifnull,
)

from lendkit.functions.loans import (
    GOOD_STATUSES,
    is_risky_status,
    is_sub_grade,
    month_key,
    risk_columns,
)
from lendkit.functions.text import folded
from lendkit.operators.concurrency import map_concurrently
from lendkit.operators.lineage import materialize
from lendkit.operators.ranking import with_row_number
from lendkit.operators.stacking import union_by_name
from lendkit.schema import OWNERSHIP, PURPOSE, STATUS, Table
from lendkit.sources.warehouse import Warehouse
from lendkit.star import Star

# Dimensions whose members are free-form labels.
LABEL_DIMENSIONS = (PURPOSE, OWNERSHIP, STATUS)


def date_dimension(export: DataFrame) -> DataFrame:
    """Return one row for each month in which a loan was issued."""
    months = (
        export.where(col("issue_date").isNotNull())
        .groupBy(trunc("issue_date", "month").alias("full_date"))
        .agg(count("*").alias("export_rows"))
    )
    year = F.year("full_date")
    quarter = F.quarter("full_date")
    return months.select(
        month_key("full_date").alias("date_key"),
        "full_date",
        year.cast("smallint").alias("year"),
        quarter.cast("tinyint").alias("quarter_num"),
        format_string("%dQ%d", year, quarter).alias("quarter_label"),
        month("full_date").cast("tinyint").alias("month"),
        monthname("full_date").alias("month_name"),
        "export_rows",
    )


def grade_dimension(export: DataFrame) -> DataFrame:
    """Return one row per valid sub-grade in the export (at most 35), keyed from best to worst."""
    trimmed_sub_grade = trim("sub_grade")
    return (
        export.where(is_sub_grade(trimmed_sub_grade))
        .groupBy(upper(trimmed_sub_grade).alias("sub_grade"))
        .agg(count("*").alias("export_rows"))
        .select(
            row_number()
            .over(Window.orderBy("sub_grade"))
            .cast("bigint")
            .alias("grade_key"),
            "sub_grade",
            substring("sub_grade", 1, 1).alias("grade"),
            (F.ascii("sub_grade") - ord("A") + 1).cast("tinyint").alias("grade_num"),
            "export_rows",
        )
    )


def label_dimensions(
    export: DataFrame, good_statuses: Sequence[str] = GOOD_STATUSES
) -> DataFrame:
    """Return the members of the three label dimensions, keyed from 1 in lowercase label order.

    ``dimension`` holds the label's column name. Only statuses have ``is_risk`` and ``risk_label``.
    """
    members = with_row_number(
        _extract_distinct_labels(export), "dimension", ["folded"], "member_key"
    )
    at_risk = when(
        col("dimension") == STATUS.label, is_risky_status("label", good_statuses)
    )
    return members.withColumns(risk_columns(at_risk)).select(
        "dimension", "member_key", "label", "is_risk", "risk_label", "export_rows"
    )


def select_dimension_members(members: DataFrame, dimension: Table) -> DataFrame:
    """Filter :func:`label_dimensions` output to one dimension, using that table's schema."""
    dimension_members = members.where(col("dimension") == dimension.label)
    renames = {"member_key": dimension.key, "label": dimension.label}
    return dimension_members.withColumnsRenamed(renames).select(*dimension.columns)


def extend_dimensions(star: Star, export: DataFrame, target: Warehouse) -> DataFrame:
    """Append the export's new labels to the label dimensions and publish them.

    Existing members keep their key and spelling, so the fact table stays valid. New members get
    keys above the current maximum, in order of appearance. Returns all members, with ``is_new``.
    """
    existing = union_by_name(
        star.table(dimension).select(
            lit(dimension.label).alias("dimension"),
            col(dimension.key).alias("member_key"),
            col(dimension.label).alias("label"),
            folded(dimension.label).alias("folded"),
        )
        for dimension in LABEL_DIMENSIONS
    )
    join_keys = ["dimension", "folded"]
    export_labels = materialize(_extract_distinct_labels(export))
    existing_with_counts = existing.join(
        export_labels.drop("label"), join_keys, "left"
    ).fillna({"export_rows": 0})
    new_members = _assign_new_keys(
        existing, export_labels.join(existing, join_keys, "left_anti")
    )

    with target.publish("extend_dimensions") as snapshot:

        def write_dimension(dimension: Table) -> None:
            extended = star.table(dimension).unionByName(
                select_dimension_members(new_members, dimension)
            )
            snapshot.write(dimension.name, extended)

        map_concurrently(target.spark, write_dimension, LABEL_DIMENSIONS)

    flagged = [
        existing_with_counts.withColumn("is_new", lit(False)),
        new_members.withColumn("is_new", lit(True)),
    ]
    return union_by_name(flagged).select(
        "dimension", "member_key", "label", "is_new", "export_rows"
    )


def _assign_new_keys(existing: DataFrame, new_labels: DataFrame) -> DataFrame:
    max_keys = existing.groupBy("dimension").agg(
        F.max("member_key").alias("highest_key")
    )
    numbered = with_row_number(
        new_labels.join(max_keys, "dimension", "left"),
        "dimension",
        ["first_row"],
        "number",
    )
    surrogate_key = zeroifnull("highest_key") + col("number")
    return numbered.withColumns(
        {"member_key": surrogate_key, **risk_columns(is_risky_status("label"))}
    )


def _extract_distinct_labels(export: DataFrame) -> DataFrame:
    """Deduplicate valid labels by normalized form (``folded``), keeping the first spelling seen."""
    valid_labels = [
        when(
            length(trim(dimension.label)).between(
                1, dimension.field(dimension.label).length
            ),
            trim(dimension.label),
        ).alias(dimension.label)
        for dimension in LABEL_DIMENSIONS
    ]
    # Pre-aggregate by spelling: this is a hash aggregate, whereas min_by on a string needs a sort.
    spelling_counts = (
        export.select("row_no", *valid_labels)
        .unpivot("row_no", None, "dimension", "label")
        .where(col("label").isNotNull())
        .groupBy("dimension", "label")
        .agg(F.min("row_no").alias("first_row"), count("*").alias("export_rows"))
    )
    return spelling_counts.groupBy("dimension", folded("label").alias("folded")).agg(
        min_by("label", "first_row").alias("label"),
        F.min("first_row").alias("first_row"),
        F.sum("export_rows").alias("export_rows"),
    )
