"""Data quality check and repair queries over the tables in a folder.

Queries write their output to the ``target`` warehouse, which defaults to a new warehouse under the
session's shared folder.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendkit.functions.bands import BAND_COLUMNS
from lendkit.quality import delivery_checks, previews, repair, star_checks
from lendkit.schema import EXPORT, FACT, FACT_LINES, FEED
from lendkit.sources.csv_files import read_stored_delivery
from lendkit.sources.warehouse import Warehouse, open_target, read_star, read_table


def column_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, type, range and length violations for each column of the fact CSV."""
    return delivery_checks.column_violations(
        read_table(spark, folder, FACT_LINES), FACT
    )


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicates in the CSV key and unique label columns, with their first occurrence."""
    return delivery_checks.duplicate_keys(
        read_stored_delivery(Warehouse(spark, folder))
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile a new export with null counts and approximate distinct counts per column."""
    return delivery_checks.column_cardinality(read_table(spark, folder, EXPORT))


def rejected_row_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rejection reasons for export, CSV and feed rows so they can be fixed upstream."""
    source = Warehouse(spark, folder)
    return previews.rejected_row_summary(*map(source.read, (EXPORT, FACT_LINES, FEED)))


def feed_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which columns of the stored loans would change if the feed were merged."""
    source = Warehouse(spark, folder)
    return previews.feed_change_summary(source.read(FACT), source.read(FEED))


def load_sanity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and KPIs to reconcile against the source after a load."""
    return star_checks.load_sanity_check(read_star(spark, folder))


def orphan_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan foreign keys that cause loans to be excluded from reports."""
    return star_checks.find_orphan_keys(read_star(spark, folder))


def band_label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """List distinct band labels with their UTF-8 bytes to expose encoding errors."""
    return star_checks.profile_labels(read_star(spark, folder))


def find_loans_by_label(
    spark: SparkSession,
    folder: str,
    column: str = "income_band",
    prefix: str | None = "30",
    exact: str | None = "30-50K",
) -> DataFrame:
    """Find loans with a given label, for inspection before and after a repair."""
    return star_checks.find_loans(
        read_table(spark, folder, FACT), column, prefix, exact
    )


def derived_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bands and ratios that are inconsistent with their source columns."""
    return star_checks.audit_derived_columns(read_table(spark, folder, FACT))


def band_label_repair(
    spark: SparkSession, folder: str, dash: str = "-", target: str | None = None
) -> DataFrame:
    """Write the fact table with repaired DTI and income bands, and return each loan's labels."""
    repaired = repair.repair_band_labels(
        Warehouse(spark, folder), open_target(spark, target), dash
    )
    return repaired.select("loan_id", *BAND_COLUMNS, "changed")


def remap_dti_labels_in_detail(
    spark: SparkSession,
    folder: str,
    mapping: Mapping[str, str] = repair.GARBLED_DTI_LABELS,
    target: str | None = None,
) -> DataFrame:
    """Write the fact table with known bad DTI labels remapped for loans visible to dashboards."""
    source = Warehouse(spark, folder)
    updated = repair.remap_labels_in_detail(
        source, open_target(spark, target), "dti_band", mapping
    )
    return updated.select("loan_id", "dti_band", "changed")


def update_first_matching_loan(
    spark: SparkSession,
    folder: str,
    column: str = "income_band",
    prefix: str = "30",
    value: str = "TEST",
    target: str | None = None,
) -> DataFrame:
    """Write the fact table with a trial update to one loan's label, and count loans per label."""
    source = Warehouse(spark, folder)
    condition = col(column).startswith(prefix)
    warehouse = open_target(spark, target)
    updated = repair.update_first_match(source, warehouse, condition, {column: value})
    return updated.groupBy(column).agg(
        count("*").alias("loan_count"), F.min("loan_id").alias("first_loan_id")
    )


def reclassify_status_risk(
    spark: SparkSession,
    folder: str,
    status: str = "Grace Window",
    at_risk: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Write the status dimension with one risk flag updated, and return the impact by grade."""
    star = read_star(spark, folder)
    statuses = repair.reclassify_status(
        star, open_target(spark, target), status, at_risk
    )
    return repair.reclassification_effect(star, statuses)


def repaired_band_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk metrics per band, counting loans with corrupted labels in the correct band."""
    return repair.repaired_band_risk(read_star(spark, folder))
