"""Build the star schema from the flat loan export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, trim, when

from lendkit.functions.bands import STORED_BANDS, Bands
from lendkit.functions.conditions import first_violated_constraint
from lendkit.functions.loans import (
    GOOD_STATUSES,
    is_sub_grade,
    month_key,
    term_and_tenure,
)
from lendkit.functions.text import first_number, folded
from lendkit.operators.concurrency import map_concurrently, run_concurrently
from lendkit.operators.joins import broadcast_if_small
from lendkit.operators.lineage import staged
from lendkit.operators.ranking import deduplicate_by_key
from lendkit.plans import derive, dimensions
from lendkit.schema import DATE, EXPORT, FACT, GRADE, Table
from lendkit.sources.warehouse import Snapshot, Warehouse
from lendkit.star import Star


def build_star(
    export: DataFrame,
    target: Warehouse,
    cap_percentile: float = derive.INCOME_CAP_PERCENTILE,
    good_statuses: Sequence[str] = GOOD_STATUSES,
    bands: Sequence[Bands] = (),
) -> Star:
    """Build and publish the five dimensions and the fact table from the export's valid loans.

    Loans are deduplicated by keeping the first valid row. Invalid rows are written to
    ``rejected_export_rows`` with a reason. All tables are replaced together because a new label
    renumbers the surrogate keys.

    Any status not in ``good_statuses`` counts as at risk. ``bands`` override the default bands
    with the same name.
    """
    is_invalid = col("reject_reason").isNotNull()
    validated = validate_export(export).withColumn(
        "officer_note", when(is_invalid, col("officer_note"))
    )
    # Each invalid row gets a unique deduplication key, so one pass also retains the rejected rows.
    deduplicated = deduplicate_by_key(
        validated, ["loan_id", when(is_invalid, col("row_no"))], ["row_no"]
    )
    with target.publish("build") as snapshot, staged(deduplicated) as staged_df:
        loans = staged_df.where(~is_invalid)
        dimension_dfs, income_cap, _ = run_concurrently(
            target.spark,
            lambda: _write_dimensions(loans, good_statuses, snapshot),
            lambda: derive.income_cap(loans, cap_percentile),
            lambda: snapshot.write(
                "rejected_export_rows", staged_df.where(is_invalid).hint("rebalance")
            ),
        )
        enriched = _with_surrogate_keys(loans, dimension_dfs).withColumns(
            term_and_tenure()
        )
        banded = derive.with_bands(enriched, [*STORED_BANDS, *bands])
        fact = derive.with_capped_income_and_ratios(banded, income_cap).selectExpr(
            *FACT.columns
        )
        buckets = target.buckets_for_new_loans()
        snapshot.write(FACT.name, buckets.spread(fact), buckets)
    return target.star()


def validate_export(export: DataFrame) -> DataFrame:
    """Trim label columns, convert blanks to null, and set ``reject_reason`` on invalid rows."""
    label_cols = [field.name for field in EXPORT.fields if field.length]
    trimmed = export.withColumns(
        {name: nullif(trim(name), lit("")) for name in label_cols}
    )
    rule_violation = (
        when(~is_sub_grade(col("sub_grade")), "sub_grade: not A1 to G5")
        .when(col("loan_amnt") <= 0, "loan_amnt: not positive")
        .when(col("annual_inc") <= 0, "annual_inc: not positive")
        .when(
            first_number("term_label").isNull(),
            "term_label: no usable number of months",
        )
    )
    return trimmed.withColumn(
        "reject_reason", coalesce(first_violated_constraint(EXPORT), rule_violation)
    )


def _write_dimensions(
    loans: DataFrame, good_statuses: Sequence[str], snapshot: Snapshot
) -> dict[Table, DataFrame]:
    members = dimensions.label_dimensions(loans, good_statuses)
    dimension_dfs = {
        DATE: dimensions.date_dimension(loans),
        GRADE: dimensions.grade_dimension(loans),
        **{
            table: dimensions.select_dimension_members(members, table)
            for table in dimensions.LABEL_DIMENSIONS
        },
    }

    def write_dimension(table: Table) -> DataFrame:
        return snapshot.write(table.name, dimension_dfs[table].select(*table.columns))

    return map_concurrently(loans.sparkSession, write_dimension, dimension_dfs)


def _with_surrogate_keys(
    loans: DataFrame, dimension_dfs: dict[Table, DataFrame]
) -> DataFrame:
    df = loans.withColumn(DATE.key, month_key("issue_date"))
    for table in (GRADE, *dimensions.LABEL_DIMENSIONS):
        members = broadcast_if_small(dimension_dfs[table])
        key_lookup = members.select(table.key, folded(table.label).alias("member"))
        df = df.join(key_lookup, folded(table.label) == col("member"), "left").drop(
            "member"
        )
    return df
