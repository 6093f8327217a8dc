"""Credit risk reports: at-risk rates by grade, debt-to-income (DTI), purpose and credit history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, get, lit, row_number, when

from lendkit.functions.bands import DTI_BANDS
from lendkit.functions.decimals import percentage, quotient
from lendkit.operators.ranking import top_n_per_group
from lendkit.reports.figures import (
    at_risk_pct,
    count_where,
    sum_dollars,
    mean,
    mean_difference,
    percent_of_total,
    sum_where,
)
from lendkit.schema import GRADE, PURPOSE, STATUS
from lendkit.star import Book, Star

# Crosstab column names, one per DTI band in ascending order.
CROSSTAB_COLUMNS = ("low_dti", "medium_dti", "high_dti", "very_high_dti")

# Labels for 0, 1 and 2 prior delinquencies, followed by the fallback for any other value.
DELINQUENCY_BUCKETS = (
    "0 delinquencies",
    "1 delinquency",
    "2 delinquencies",
    "3+ delinquencies",
)


def risk_metrics() -> list[Column | str]:
    """Return the loan count, at-risk count and at-risk percentage columns."""
    return ["loan_count", "at_risk_count", at_risk_pct()]


def portfolio_kpis(book: Book) -> DataFrame:
    """Return portfolio-level risk KPIs, always as one row."""
    return book.totals().select(
        col("loan_count").alias("total_loans"),
        col("at_risk_count").alias("at_risk_loans"),
        at_risk_pct(),
        mean("int_rate").alias("avg_int_rate"),
        mean("dti").alias("avg_dti"),
        sum_dollars("loan_amnt").alias("total_originated_usd"),
    )


def risk_by_grade(book: Book) -> DataFrame:
    """Return at-risk rate, pricing, DTI and volume by credit grade, best grade first."""
    return (
        book.totals("grade", "grade_num", matching=(GRADE, STATUS))
        .select(
            "grade",
            "grade_num",
            *risk_metrics(),
            mean("int_rate").alias("avg_int_rate"),
            mean("dti").alias("avg_dti"),
            mean("loan_amnt").alias("avg_loan_amnt"),
            sum_dollars("loan_amnt").alias("total_loan_amnt"),
        )
        .orderBy("grade_num", "grade")
    )


def grade_risk(book: Book) -> DataFrame:
    """Return :func:`risk_by_grade` without the grade number and loan amount columns."""
    return risk_by_grade(book).drop("grade_num", "avg_loan_amnt", "total_loan_amnt")


def risk_by_purpose(book: Book) -> DataFrame:
    """Return at-risk rate, volume and risk rank by purpose, highest loan count first."""
    rank_window = Window.orderBy(desc("at_risk_pct"), "purpose")
    return (
        book.totals("purpose", matching=(PURPOSE, STATUS))
        .select(
            "purpose",
            *risk_metrics(),
            mean("int_rate").alias("avg_int_rate"),
            sum_dollars("loan_amnt").alias("total_loan_amnt"),
        )
        .withColumn("risk_rank", row_number().over(rank_window))
        .orderBy(desc("loan_count"), "purpose")
    )


def purpose_risk_ranking(book: Book) -> DataFrame:
    """Return loan purposes sorted by at-risk rate, highest first."""
    return (
        risk_by_purpose(book).orderBy("risk_rank").drop("total_loan_amnt", "risk_rank")
    )


def risk_by_dti(book: Book) -> DataFrame:
    """Return the at-risk rate by stored DTI band. Invalid labels sort last."""
    return (
        book.totals("dti_band", matching=(STATUS,))
        .select(
            "dti_band",
            DTI_BANDS.rank(col("dti_band"), unknown=5).alias("sort_order"),
            *risk_metrics(),
            mean("dti").alias("avg_dti"),
        )
        .orderBy("sort_order", "dti_band")
    )


def dti_risk_profile(book: Book) -> DataFrame:
    """Return :func:`risk_by_dti` in band order, without the ``sort_order`` column."""
    return risk_by_dti(book).drop("sort_order")


def grade_dti_crosstab(book: Book) -> DataFrame:
    """Pivot the at-risk percentage by grade and DTI band. Cells with no loans are null."""

    def band_at_risk_pct(label: str) -> Column:
        in_band = col("dti_band") == label
        at_risk_count = F.sum(when(in_band, col("at_risk_count")))
        return percentage(at_risk_count, count_where(in_band), places=1)

    band_cols = [
        band_at_risk_pct(label).alias(name)
        for label, name in zip(DTI_BANDS.labels, CROSSTAB_COLUMNS)
    ]
    return (
        book.totals("grade", "grade_num", "dti_band", matching=(GRADE, STATUS))
        .groupBy("grade")
        .agg(*band_cols, F.min("grade_num").alias("position"))
        .orderBy("position", "grade")
        .drop("position")
    )


def status_breakdown(book: Book) -> DataFrame:
    """Return loan count and portfolio share by status, at-risk statuses first."""
    return (
        book.totals("loan_status", "is_risk")
        .select(
            "loan_status",
            "is_risk",
            "loan_count",
            percent_of_total("loan_count").alias("pct_of_portfolio"),
        )
        .orderBy(desc("is_risk"), desc("loan_count"), "loan_status")
    )


def ownership_risk(book: Book) -> DataFrame:
    """Return risk, pricing and income by home ownership type, riskiest first."""
    return (
        book.totals("home_ownership")
        .select(
            "home_ownership",
            *risk_metrics(),
            mean("int_rate").alias("avg_int_rate"),
            mean("annual_inc_capped", 0).alias("avg_income"),
        )
        .orderBy(desc("at_risk_pct"), "home_ownership")
    )


def delinquency_risk(book: Book) -> DataFrame:
    """Return the at-risk rate by number of prior delinquencies."""
    *labels, fallback = DELINQUENCY_BUCKETS
    bucket = coalesce(get(lit(labels), col("delinq_2yrs").cast("int")), lit(fallback))
    return (
        book.totals("delinq_2yrs")
        .groupBy(bucket.alias("delinq_bucket"))
        .agg(
            F.sum("loan_count").alias("loan_count"),
            F.sum("at_risk_count").alias("at_risk_count"),
            F.min("delinq_2yrs").alias("fewest"),
        )
        .orderBy("fewest")
        .select("delinq_bucket", *risk_metrics())
    )


def rate_spread_by_grade(book: Book) -> DataFrame:
    """Return mean interest rates of performing and at-risk loans by grade, and their spread.

    The spread is computed from the unrounded means.
    """
    is_performing = col("is_risk") == 0
    is_at_risk = col("is_risk") == 1
    return (
        book.totals("grade", "is_risk")
        .groupBy("grade")
        .agg(
            sum_where(is_performing, "int_rate").alias("good_rates"),
            count_where(is_performing).alias("good"),
            sum_where(is_at_risk, "int_rate").alias("risky_rates"),
            count_where(is_at_risk).alias("risky"),
        )
        .select(
            "grade",
            quotient(col("good_rates"), col("good")).alias("avg_rate_current"),
            quotient(col("risky_rates"), col("risky")).alias("avg_rate_at_risk"),
            quotient(
                *mean_difference("risky_rates", "risky", "good_rates", "good")
            ).alias("rate_spread"),
        )
        .orderBy("grade")
    )


def top_risk_loans(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` at-risk loans by interest rate, breaking ties by highest DTI."""
    return (
        star.loans()
        .where(col("is_risk") == 1)
        .select(
            "loan_id",
            "grade",
            "sub_grade",
            "purpose",
            "home_ownership",
            "loan_amnt",
            "int_rate",
            "dti",
            "loan_status",
            "risk_label",
            "repayment_progress_pct",
        )
        .orderBy(*_riskiest_first_order())
        .limit(count)
    )


def top_risk_loans_per_cell(star: Star, count: int = 10) -> DataFrame:
    """Return the top at-risk loans per issue month and grade, ranked as :func:`top_risk_loans`."""
    group_cols = ["issue_date", "grade"]
    detail_cols = ["loan_id", "loan_amnt", "int_rate", "dti", "loan_status"]
    at_risk_df = star.loans().where(col("is_risk") == 1)
    ranked_df = top_n_per_group(
        at_risk_df, group_cols, _riskiest_first_order(), count, "risk_rank"
    )
    return ranked_df.select(*group_cols, "risk_rank", *detail_cols)


def _riskiest_first_order() -> list[Column]:
    return [desc("int_rate"), desc("dti"), asc("loan_id")]
