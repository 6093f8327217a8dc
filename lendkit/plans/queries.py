"""Entry points that run the build and load jobs on the tables in a folder.

Output is written to the ``target`` warehouse, which defaults to a new one under the session's
shared folder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lendkit.functions.bands import STORED_BANDS, Bands
from lendkit.functions.loans import STORED_RATIOS, capped_income, term_and_tenure
from lendkit.plans import build, derive, dimensions, feed, refresh, setup
from lendkit.schema import DIMENSIONS, EXPORT, FACT, FACT_LINES, FEED, STATUS
from lendkit.session import new_scratch_path
from lendkit.sources.csv_files import open_delivery
from lendkit.sources.csv_parsing import parse_typed_rows
from lendkit.sources.warehouse import Warehouse, open_target, read_star, read_table


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's distinct issue months with their calendar attributes."""
    return dimensions.date_dimension(read_table(spark, folder, EXPORT))


def build_grade_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's distinct valid sub-grades with their grades."""
    return dimensions.grade_dimension(read_table(spark, folder, EXPORT))


def build_label_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's purposes, ownership types and statuses, with one spelling per label."""
    return dimensions.label_dimensions(read_table(spark, folder, EXPORT))


def extend_dimensions_from_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the label dimensions with the export's new labels appended, and return all members."""
    star = read_star(spark, folder)
    export = read_table(spark, folder, EXPORT)
    return dimensions.extend_dimensions(star, export, open_target(spark, target))


def derive_loan_bands(
    spark: SparkSession, folder: str, bands: Sequence[Bands] = STORED_BANDS
) -> DataFrame:
    """Return the debt-to-income, income and loan size band of each export row."""
    banded = derive.with_bands(read_table(spark, folder, EXPORT), bands)
    return banded.select("row_no", "loan_id", *[band_spec.name for band_spec in bands])


def parse_term_and_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the term in months and the job tenure in years from each export row's labels."""
    parsed_columns = term_and_tenure()
    parsed = read_table(spark, folder, EXPORT).withColumns(parsed_columns)
    return parsed.select("row_no", "loan_id", *parsed_columns)


def cap_income_and_ratios(
    spark: SparkSession, folder: str, percentile: float = derive.INCOME_CAP_PERCENTILE
) -> DataFrame:
    """Cap each export row's income at an exact percentile and compute its two ratios."""
    export = read_table(spark, folder, EXPORT)
    derived = derive.with_capped_income_and_ratios(
        export, derive.income_cap(export, percentile)
    )
    ratio_names = [ratio.name for ratio in STORED_RATIOS]
    return derived.select(
        "row_no", "loan_id", "annual_inc_capped", "annual_inc_flagged", *ratio_names
    )


def approx_income_cap(
    spark: SparkSession, folder: str, percentile: float = derive.INCOME_CAP_PERCENTILE
) -> DataFrame:
    """Cap each export row's income at an approximate percentile, saving one pass over the data."""
    export = read_table(spark, folder, EXPORT)
    cap = derive.approximate_income_cap(export, percentile)
    cap_column = lit(cap).cast(EXPORT.field("annual_inc").type).alias("income_cap")
    return export.select("row_no", "annual_inc", cap_column).withColumns(
        capped_income(cap)
    )


def star_schema_build(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build a star schema from the export, and return its loans with their dimension keys."""
    star = build.build_star(
        read_table(spark, folder, EXPORT), open_target(spark, target)
    )
    dimension_keys = [dimension.key for dimension in DIMENSIONS]
    loans = star.loans(matching=(STATUS,))
    return loans.select(
        "loan_id", *dimension_keys, "loan_amnt", "total_pymnt", "is_risk"
    )


def fact_csv_typed_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every line of the fact CSV files into typed columns, flagging parse failures."""
    return parse_typed_rows(read_table(spark, folder, FACT_LINES), FACT)


def star_full_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load all six tables from their CSV files, and return line counts by outcome."""
    with open_delivery(spark, folder) as delivery:
        return refresh.full_refresh(delivery, open_target(spark, target))


def warehouse_end_to_end(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Set up a warehouse and its views from the CSV files, and return a summary by grade."""
    return setup.set_up_warehouse(
        spark, folder, target or new_scratch_path(spark, "warehouse")
    )


def feed_insert_ignore(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the fact table with the feed's new loans inserted, and return all loans."""
    source = Warehouse(spark, folder)
    fact = feed.insert_new_loans(source, source.read(FEED), open_target(spark, target))
    return fact.select(
        "loan_id",
        _applied_feed_id(),
        "date_key",
        "status_key",
        "loan_amnt",
        "total_pymnt",
        "out_prncp",
    )


def feed_upsert_latest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest loan states into the fact table, and return each loan's merge outcome."""
    source = Warehouse(spark, folder)
    fact = feed.upsert_latest(source, source.read(FEED), open_target(spark, target))
    return fact.select(
        "loan_id",
        "outcome",
        _applied_feed_id(),
        "status_key",
        "total_pymnt",
        "out_prncp",
        "revol_util",
    )


def _applied_feed_id() -> Column:
    """Return the ``feed_id`` applied in this merge, or null if the existing row was kept."""
    return when(col("outcome") != "kept", col("feed_id")).alias("feed_id")
