"""Extract tables for dashboards to import."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkit.dashboards.formulas import average
from lendkit.functions.decimals import TOTAL_TYPE
from lendkit.sources.warehouse import Warehouse
from lendkit.star import Book, Star

SLICER_COLUMNS = ("grade", "home_ownership", "term_label", "issue_quarter")

SUMMARY_TOTALS = {
    "total_originated": "loan_amnt",
    "total_payments": "total_pymnt",
    "total_interest": "total_rec_int",
    "total_outstanding": "out_prncp",
}
SUMMARY_AVERAGES = {
    "avg_interest_rate": "int_rate",
    "avg_annual_income": "annual_inc_capped",
    "avg_repayment_progress": "repayment_progress_pct",
}


def export_loan_detail(star: Star, target: Warehouse) -> DataFrame:
    """Overwrite the ``loan_detail`` table with the denormalized loans and read it back."""
    return target.replace("loan_detail", star.detail())


def export_slicer_summary(book: Book, target: Warehouse) -> DataFrame:
    """Overwrite the ``slicer_summary`` table with :func:`slicer_summary` and read it back."""
    return target.replace("slicer_summary", slicer_summary(book))


def slicer_summary(book: Book) -> DataFrame:
    """Aggregate dashboard metrics for every slicer combination, where null means all values.

    Loans are pre-aggregated at the finest grain, so the cube only expands the aggregated rows.
    """
    loan_count = F.sum("loan_count")
    totals = [
        F.sum(column).cast(TOTAL_TYPE).alias(name)
        for name, column in SUMMARY_TOTALS.items()
    ]
    averages = [
        average(F.sum(column), loan_count).alias(name)
        for name, column in SUMMARY_AVERAGES.items()
    ]
    counts = [
        loan_count.alias("loan_count"),
        F.sum("at_risk_count").alias("at_risk_count"),
    ]
    return (
        book.totals(*SLICER_COLUMNS)
        .cube(*SLICER_COLUMNS)
        .agg(*counts, *totals, *averages)
    )
