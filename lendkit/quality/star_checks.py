"""Data quality checks on a loaded star schema: row counts, keys, labels and derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from lendkit.functions.bands import BAND_COLUMNS, STORED_BANDS
from lendkit.functions.decimals import exact_sum
from lendkit.functions.loans import STORED_RATIOS
from lendkit.functions.text import strip_non_alphanumeric
from lendkit.operators.stacking import union_by_name
from lendkit.reports.figures import at_risk_pct, sum_dollars
from lendkit.schema import DIMENSIONS, FACT, STATUS, Table
from lendkit.star import Star, match_flag, matches_all_dimensions


def row_count_column(table: Table) -> str:
    """Return a table's column name in :func:`table_row_counts`, such as ``grade_rows``."""
    return "fact_rows" if table == FACT else f"{table.name.removeprefix('dim_')}_rows"


def table_row_counts(star: Star) -> DataFrame:
    """Return a single row with the row count of each of the six tables."""
    indexed = list(enumerate([FACT, *DIMENSIONS]))
    tagged = union_by_name(
        star.table(table).selectExpr(f"{i} AS origin") for i, table in indexed
    )
    return tagged.selectExpr(
        *[
            f"count_if(origin = {i}) AS {row_count_column(table)}"
            for i, table in indexed
        ]
    )


def load_sanity_check(star: Star) -> DataFrame:
    """Return the six table row counts, plus KPIs for loans with a known status."""
    row_counts = table_row_counts(star).select(struct("*")).scalar()
    return (
        star.totals(matching=(STATUS,))
        .withColumn("counts", row_counts)
        .select(
            "counts.*",
            col("loan_count").alias("total_loans"),
            col("at_risk_count").alias("at_risk"),
            at_risk_pct(places=1),
            sum_dollars("loan_amnt").alias("total_originated"),
            col("total_rec_int").alias("interest_earned"),
        )
    )


def find_orphan_keys(star: Star) -> DataFrame:
    """Return each foreign key value with no dimension row, with its loan count and total amount."""
    orphan_keys = [
        when(col(match_flag(dimension)).isNull(), col(dimension.key)).alias(
            dimension.key
        )
        for dimension in DIMENSIONS
    ]
    return (
        star.look_up(star.fact)
        .where(~matches_all_dimensions())
        .select("loan_id", "loan_amnt", *orphan_keys)
        .unpivot(["loan_id", "loan_amnt"], None, "key_column", "key_value")
        .where(col("key_value").isNotNull())
        .groupBy("key_column", "key_value")
        .agg(
            count("*").alias("loan_count"),
            exact_sum("loan_amnt").alias("total_loan_amnt"),
            F.min("loan_id").alias("first_loan_id"),
        )
    )


def label_counts(df: DataFrame, columns: Sequence[str], **filters: Column) -> DataFrame:
    """Return ``loan_count`` per column and distinct ``label``, plus a count per named filter."""
    conditions = {"loan_count": lit(True), **filters}
    grouped_counts = df.groupBy(*columns).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return (
        grouped_counts.unpivot(list(conditions), list(columns), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )


def profile_labels(star: Star, columns: Sequence[str] = BAND_COLUMNS) -> DataFrame:
    """Return each distinct label with its loan count, detail view count and UTF-8 bytes."""
    counts = label_counts(
        star.look_up(star.fact), columns, detail_count=matches_all_dimensions()
    )
    return counts.withColumn("utf8_hex", F.hex("label"))


def find_loans(
    fact: DataFrame, column: str, prefix: str | None = None, exact: str | None = None
) -> DataFrame:
    """Find loans whose label matches ``prefix`` or ``exact``, with one row per ``match_kind``."""
    label = col(column)
    is_prefix_match = label.startswith(lit(prefix))
    is_exact_match = label == lit(exact)
    match_kinds = array(when(is_prefix_match, "prefix"), when(is_exact_match, "exact"))
    matched = fact.where(is_prefix_match | is_exact_match)
    return matched.select(
        explode(match_kinds).alias("match_kind"), "loan_id", column
    ).dropna()


def audit_derived_columns(fact: DataFrame) -> DataFrame:
    """Return each stored band or ratio that differs from its recomputed value.

    Bands differing only by a corrupted dash and ratios without a positive denominator are ignored.
    """
    expected = {bands.name: bands.label() for bands in STORED_BANDS}
    expected |= {ratio.name: ratio.value() for ratio in STORED_RATIOS}

    def build_mismatch_column(name: str) -> Column:
        stored = col(name)
        derived = col(f"expected_{name}")
        is_mismatch = stored != derived
        if name in BAND_COLUMNS:
            is_mismatch &= strip_non_alphanumeric(stored) != strip_non_alphanumeric(
                derived
            )
        values = struct(
            stored.cast("string").alias("stored_value"),
            derived.cast("string").alias("expected_value"),
        )
        return when(is_mismatch, values).alias(name)

    return (
        fact.withColumns(
            {f"expected_{name}": value for name, value in expected.items()}
        )
        .select("loan_id", *map(build_mismatch_column, expected))
        .unpivot("loan_id", None, "column_name", "finding")
        .where(col("finding").isNotNull())
        .select("loan_id", "column_name", "finding.*")
    )
