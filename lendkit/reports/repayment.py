"""Repayment reports: originations, payments, interest revenue and recoveries.

Payments are lifetime totals per loan, so they are attributed to the loan's issue quarter.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, explode, lag, lit, when

from lendkit.functions.bands import PROGRESS_BANDS
from lendkit.functions.decimals import percentage, sum_of_totals
from lendkit.reports.figures import (
    at_risk_pct,
    sum_dollars,
    mean,
    percent_of,
    percent_of_total,
)
from lendkit.schema import DATE, GRADE
from lendkit.star import Book

QUARTER_COLUMNS = ("issue_quarter", "issue_year", "quarter_num")
SHARP_DROP_PCT = -20


def financial_kpis(book: Book) -> DataFrame:
    """Return KPIs for originated, collected and outstanding amounts, always as one row."""
    return book.totals().select(
        sum_dollars("loan_amnt").alias("total_originated"),
        col("total_pymnt").alias("total_collected"),
        col("total_rec_int").alias("interest_earned"),
        col("total_rec_prncp").alias("principal_received"),
        col("out_prncp").alias("principal_outstanding"),
        col("recoveries").alias("total_recoveries"),
        col("collection_recovery_fee").alias("collection_fees"),
        mean("repayment_progress_pct").alias("avg_repayment_progress_pct"),
        percent_of("total_rec_prncp", "loan_amnt").alias("principal_recovery_rate_pct"),
    )


def repayment_by_grade(book: Book) -> DataFrame:
    """Return originated, received and outstanding amounts by credit grade."""
    return (
        book.totals("grade", "grade_num", matching=(GRADE,))
        .select(
            "grade",
            "grade_num",
            "loan_count",
            sum_dollars("loan_amnt").alias("total_originated"),
            col("total_pymnt").alias("total_paid"),
            col("total_rec_int").alias("total_interest_earned"),
            col("total_rec_prncp").alias("total_principal_received"),
            col("out_prncp").alias("total_outstanding"),
            col("recoveries").alias("total_recoveries"),
            mean("repayment_progress_pct").alias("avg_repayment_progress"),
        )
        .orderBy("grade_num", "grade")
    )


def interest_by_grade(book: Book) -> DataFrame:
    """Return each grade's interest revenue and its share of total interest."""
    return (
        repayment_by_grade(book)
        .select(
            "grade",
            "grade_num",
            "loan_count",
            "total_originated",
            "total_interest_earned",
            percent_of_total("total_interest_earned").alias("interest_share_pct"),
            "avg_repayment_progress",
        )
        .orderBy("grade_num", "grade")
    )


def repayment_by_quarter(book: Book) -> DataFrame:
    """Return originations and lifetime payments by quarterly issue cohort, oldest first."""
    return (
        book.totals(*QUARTER_COLUMNS, matching=(DATE,))
        .select(
            col("issue_quarter").alias("quarter_label"),
            col("issue_year").alias("year"),
            "quarter_num",
            "loan_count",
            sum_dollars("loan_amnt").alias("total_originated"),
            col("total_pymnt").alias("total_payments_received"),
            col("total_rec_int").alias("interest_earned"),
            "recoveries",
        )
        .orderBy("year", "quarter_num", "quarter_label")
    )


def quarterly_trend(book: Book) -> DataFrame:
    """Return :func:`repayment_by_quarter` chronologically, without the numeric sort columns."""
    return repayment_by_quarter(book).drop("year", "quarter_num")


def at_risk_exposure(book: Book) -> DataFrame:
    """Return the total value and recoveries of at-risk loans, always as one row."""
    return (
        book.where(col("is_risk") == 1)
        .totals()
        .select(
            sum_dollars("loan_amnt").alias("at_risk_loan_value"),
            col("recoveries").alias("recoveries_collected"),
            percent_of("recoveries", "loan_amnt").alias("recovery_rate_pct"),
            col("loan_count").alias("at_risk_loan_count"),
        )
    )


def progress_distribution(book: Book) -> DataFrame:
    """Return the distribution of loans by share of principal repaid, lowest first."""
    return (
        book.totals("progress_bucket")
        .select(
            "progress_bucket",
            "loan_count",
            mean("int_rate").alias("avg_int_rate"),
            at_risk_pct(),
        )
        .orderBy(PROGRESS_BANDS.rank(col("progress_bucket"), unknown=0))
    )


def yield_by_grade(book: Book) -> DataFrame:
    """Return interest earned as a percentage of the originated amount, by grade."""
    return (
        book.totals("grade", "grade_num")
        .select(
            "grade",
            "grade_num",
            col("total_rec_int").alias("interest_earned"),
            sum_dollars("loan_amnt").alias("total_originated"),
            percent_of("total_rec_int", "loan_amnt", 3).alias("yield_pct"),
        )
        .orderBy("grade_num", "grade")
    )


def term_comparison(book: Book) -> DataFrame:
    """Return loan size, pricing, repayment and risk metrics by loan term."""
    return book.totals("term_label").select(
        "term_label",
        "loan_count",
        mean("loan_amnt", 0).alias("avg_loan_amnt"),
        mean("int_rate").alias("avg_int_rate"),
        mean("repayment_progress_pct").alias("avg_progress_pct"),
        at_risk_pct(),
        mean("total_rec_int").alias("avg_interest_earned"),
    )


def quarterly_payment_drop_alert(
    book: Book, threshold_pct: float = SHARP_DROP_PCT
) -> DataFrame:
    """Flag sharp quarter-over-quarter payment drops, per grade and overall (null grade)."""
    quarterly_df = (
        book.totals("grade", "issue_year", "quarter_num", matching=(DATE, GRADE))
        .withColumn("grade", explode(array("grade", lit(None))))
        .groupBy("grade", "issue_year", "quarter_num")
        .agg(sum_of_totals("total_pymnt"))
    )
    return payment_drops(quarterly_df, ["grade"], threshold_pct)


def payment_drops(
    df: DataFrame, partition_cols: Sequence[str], threshold_pct: float
) -> DataFrame:
    """Compare each quarter's total payments with the previous available quarter in its partition.

    ``alert`` is true where the unrounded percentage change is below ``threshold_pct``.
    """
    quarter_window = Window.partitionBy(*partition_cols).orderBy(
        "issue_year", "quarter_num"
    )
    previous = col("previous_payments")
    change = when(previous > 0, col("total_payments") - previous)
    is_alert = change * 100 < previous * Decimal(str(threshold_pct))
    return df.select(
        *partition_cols,
        col("issue_year").alias("year"),
        "quarter_num",
        col("total_pymnt").alias("total_payments"),
        lag("total_pymnt").over(quarter_window).alias("previous_payments"),
    ).withColumns(
        {
            "change_pct": percentage(change, previous),
            "alert": coalesce(is_alert, lit(False)),
        }
    )
