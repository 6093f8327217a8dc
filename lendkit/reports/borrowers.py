"""Borrower reports by income, housing, employment, purpose and loan size. One borrower per loan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    percentile_approx,
    zeroifnull,
)

from lendkit.functions.bands import INCOME_BANDS, SIZE_BANDS
from lendkit.functions.decimals import sum_of_totals
from lendkit.functions.loans import HOMEOWNER_TYPES
from lendkit.reports.figures import (
    at_risk_pct,
    count_where,
    sum_dollars,
    mean,
    percent_of,
    percent_of_total,
)
from lendkit.schema import OWNERSHIP, STATUS
from lendkit.star import Book, Star

QUARTILES = {"income_p25": 0.25, "income_median": 0.5, "income_p75": 0.75}


def borrower_kpis(book: Book) -> DataFrame:
    """Return borrower KPIs, always as a single row."""
    is_homeowner = col("home_ownership").isin(*HOMEOWNER_TYPES)
    return (
        book.totals("home_ownership")
        .agg(
            zeroifnull(F.sum("loan_count")).alias("loan_count"),
            zeroifnull(count_where(is_homeowner)).alias("homeowners"),
            *map(
                sum_of_totals, ("annual_inc_capped", "loan_amnt", "loan_to_income_pct")
            ),
        )
        .select(
            col("loan_count").alias("total_borrowers"),
            mean("annual_inc_capped", 0).alias("avg_annual_income"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
            mean("loan_to_income_pct", 1).alias("avg_lti_pct"),
            percent_of("homeowners", "loan_count", 1).alias("homeowner_share_pct"),
        )
    )


def borrower_profile(book: Book) -> DataFrame:
    """Summarize borrower count, income, loan size and risk by income band and home ownership."""
    return (
        book.totals("income_band", "home_ownership", matching=(OWNERSHIP, STATUS))
        .select(
            "income_band",
            INCOME_BANDS.rank(col("income_band"), unknown=6).alias("sort_order"),
            "home_ownership",
            _borrower_count(),
            mean("annual_inc_capped", 0).alias("avg_annual_inc"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
            mean("loan_to_income_pct", 1).alias("avg_loan_to_inc_pct"),
            at_risk_pct(),
        )
        .orderBy("sort_order", "home_ownership", "income_band")
    )


def income_distribution(book: Book) -> DataFrame:
    """Summarize income and loan size by income band. Corrupted labels sort with the top band."""
    return (
        book.totals("income_band")
        .select(
            "income_band",
            _borrower_count(),
            mean("annual_inc_capped", 0).alias("avg_income"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
            mean("loan_to_income_pct", 1).alias("avg_lti_pct"),
        )
        .orderBy(INCOME_BANDS.rank(col("income_band"), unknown=5), "income_band")
    )


def ownership_breakdown(book: Book) -> DataFrame:
    """Summarize borrower share, income and loan size by home ownership, largest group first."""
    return (
        book.totals("home_ownership")
        .select(
            "home_ownership",
            _borrower_count(),
            percent_of_total("loan_count").alias("pct_of_portfolio"),
            mean("annual_inc_capped", 0).alias("avg_income"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
        )
        .orderBy(desc("borrower_count"), "home_ownership")
    )


def employment_distribution(book: Book) -> DataFrame:
    """Summarize borrowers, income and risk by employment length, with the unknown group first."""
    return (
        book.totals("emp_length", "emp_length_num")
        .select(
            "emp_length",
            "emp_length_num",
            _borrower_count(),
            mean("annual_inc_capped", 0).alias("avg_income"),
            at_risk_pct(),
        )
        .orderBy(asc_nulls_first("emp_length_num"), "emp_length")
    )


def purpose_volume(book: Book) -> DataFrame:
    """Summarize loan count, portfolio share and amounts by purpose, largest group first."""
    return (
        book.totals("purpose")
        .select(
            "purpose",
            "loan_count",
            percent_of_total("loan_count").alias("pct_of_portfolio"),
            mean("loan_amnt", 0).alias("avg_loan_amnt"),
            sum_dollars("loan_amnt").alias("total_originated"),
        )
        .orderBy(desc("loan_count"), "purpose")
    )


def loan_size_distribution(book: Book) -> DataFrame:
    """Summarize pricing, DTI and risk by size band. Corrupted labels sort with the top band."""
    return (
        book.totals("loan_size_band")
        .select(
            "loan_size_band",
            "loan_count",
            mean("int_rate").alias("avg_int_rate"),
            mean("dti").alias("avg_dti"),
            at_risk_pct(),
        )
        .orderBy(SIZE_BANDS.rank(col("loan_size_band"), unknown=4), "loan_size_band")
    )


def approx_income_quantiles(star: Star, accuracy: int = 5000) -> DataFrame:
    """Estimate income quartiles by grade and issue quarter in one pass using mergeable sketches.

    The rank error of each quartile is at most roughly the group size divided by ``accuracy``.
    """
    income = col("annual_inc_capped").cast("double")
    approx_quartiles = percentile_approx(income, list(QUARTILES.values()), accuracy)
    quartile_columns = [
        col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)
    ]
    return (
        star.loans()
        .groupBy("grade", "issue_quarter")
        .agg(count("*").alias("borrower_count"), approx_quartiles.alias("quartiles"))
        .select("grade", "issue_quarter", "borrower_count", *quartile_columns)
    )


def _borrower_count() -> Column:
    return col("loan_count").alias("borrower_count")
