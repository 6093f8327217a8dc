"""One function per dashboard, each returning four result sets keyed by name.

String filters are trimmed and matched case-insensitively; a null or empty value matches all rows.
Some result sets intentionally ignore a filter to compare the selection with the full portfolio.

Given a ``Star``, each call scans the loans once. Passing the dashboard's rollup avoids the scan,
so an application can build the rollup once and reuse it across calls.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendkit.functions.text import matches_argument
from lendkit.operators.stacking import union_by_name
from lendkit.reports import borrowers, repayment, risk
from lendkit.reports.figures import sum_dollars, mean
from lendkit.schema import DATE, GRADE, STATUS
from lendkit.star import Book, Rollup

ResultSets = dict[str, DataFrame]


def risk_rollup(book: Book) -> Rollup:
    """Pre-aggregate loans for :func:`risk_dashboard`, supporting any grade filter."""
    return book.rollup(
        ["grade", "dti_band", "purpose"], ["loan_amnt", "int_rate", "dti"]
    )


def risk_dashboard(book: Book, grade: str | None = None) -> ResultSets:
    """Return the risk dashboard's result sets.

    ``kpis`` and ``by_grade`` are filtered by grade; ``by_dti`` and ``by_purpose`` are unfiltered.
    """
    rollup = risk_rollup(book)
    filtered = rollup.where(matches_argument("grade", grade))
    kpis_df = risk.portfolio_kpis(filtered)
    by_grade_df = filtered.totals("grade", matching=(GRADE, STATUS)).select(
        "grade",
        *risk.risk_metrics(),
        mean("int_rate").alias("avg_int_rate"),
        mean("dti").alias("avg_dti"),
    )
    return {
        "kpis": kpis_df.withColumnRenamed("total_originated_usd", "total_originated"),
        "by_grade": by_grade_df.orderBy("grade"),
        "by_dti": risk.dti_risk_profile(rollup).drop("avg_dti"),
        "by_purpose": risk.purpose_risk_ranking(rollup),
    }


def borrower_rollup(book: Book) -> Rollup:
    """Pre-aggregate loans for :func:`borrower_dashboard`, supporting any ownership filter."""
    return book.rollup(
        ["home_ownership", "income_band", "emp_length", "emp_length_num"],
        ["annual_inc_capped", "loan_amnt", "loan_to_income_pct"],
    )


def borrower_dashboard(book: Book, ownership: str | None = None) -> ResultSets:
    """Return the borrower dashboard's result sets.

    ``kpis``, ``by_income`` and ``by_employment`` are filtered by home ownership type;
    ``by_ownership`` is unfiltered.
    """
    rollup = borrower_rollup(book)
    filtered = rollup.where(matches_argument("home_ownership", ownership))
    return {
        "kpis": borrowers.borrower_kpis(filtered),
        "by_income": borrowers.income_distribution(filtered),
        "by_ownership": borrowers.ownership_breakdown(rollup).drop("avg_loan_amnt"),
        "by_employment": borrowers.employment_distribution(filtered),
    }


def repayment_rollup(book: Book) -> Rollup:
    """Pre-aggregate loans for :func:`repayment_dashboard`, supporting any grade and term filter."""
    payment_cols = ["total_pymnt", "total_rec_int", "total_rec_prncp", "recoveries"]
    return book.rollup(
        ["grade", "term_months", "issue_quarter"],
        ["loan_amnt", "out_prncp", "repayment_progress_pct", *payment_cols],
    )


def repayment_dashboard(
    book: Book, grade: str | None = None, term: int | None = None
) -> ResultSets:
    """Return the repayment dashboard's result sets.

    ``kpis`` is filtered by grade and term (in months), ``by_grade`` and ``exposure`` by grade
    only. ``by_quarter`` is unfiltered.
    """
    rollup = repayment_rollup(book)
    grade_rollup = rollup.where(matches_argument("grade", grade))
    filtered = (
        grade_rollup if term is None else grade_rollup.where(col("term_months") == term)
    )
    total_originated = sum_dollars("loan_amnt").alias("total_originated")
    avg_progress = mean("repayment_progress_pct").alias("avg_repayment_progress")

    kpis_df = filtered.totals().select(
        total_originated,
        col("total_pymnt").alias("total_collected"),
        col("total_rec_int").alias("interest_earned"),
        col("out_prncp").alias("outstanding_principal"),
        col("recoveries").alias("total_recoveries"),
        avg_progress,
    )
    by_grade_df = grade_rollup.totals("grade", matching=(GRADE,)).select(
        "grade",
        total_originated,
        col("total_rec_int").alias("total_interest_earned"),
        col("total_rec_prncp").alias("total_principal_received"),
        col("out_prncp").alias("total_outstanding"),
        avg_progress,
    )
    by_quarter_df = rollup.totals("issue_quarter", matching=(DATE,)).select(
        col("issue_quarter").alias("quarter_label"),
        total_originated,
        col("total_pymnt").alias("total_payments_received"),
        col("total_rec_int").alias("interest_earned"),
    )
    exposure_df = repayment.at_risk_exposure(grade_rollup).toDF(
        "at_risk_value", "recovered", "recovery_rate_pct", "at_risk_count"
    )
    return {
        "kpis": kpis_df,
        "by_grade": by_grade_df.orderBy("grade"),
        "by_quarter": by_quarter_df.orderBy("quarter_label"),
        "exposure": exposure_df,
    }


# Result sets use different names for the same metric. Map them to one column for the union.
SHARED_COLUMNS = {
    "total_loans": "loan_count",
    "at_risk_loans": "at_risk_count",
    "total_borrowers": "borrower_count",
    "avg_annual_income": "avg_income",
    "at_risk_value": "total_originated",
    "total_payments_received": "total_collected",
    "total_interest_earned": "interest_earned",
    "total_principal_received": "principal_received",
    "total_outstanding": "outstanding_principal",
    "recovered": "total_recoveries",
}


def format_selection_name(*filter_values: object) -> str:
    """Join filter values with '/', using 'all' for unset ones, or just 'all' if none is set."""
    parts = [
        str(value).strip(" ") if value is not None else "" for value in filter_values
    ]
    return "/".join(part or "all" for part in parts) if any(parts) else "all"


def union_result_sets(results_by_selection: Mapping[str, ResultSets]) -> DataFrame:
    """Union dashboard result sets, tagging rows with ``selection``, ``result_set`` and ``label``.

    The label is the first column of a ``by_`` result set, and 'total' otherwise.
    """
    dfs = []
    for selection, result_sets in results_by_selection.items():
        for name, df in result_sets.items():
            metric_cols = list(df.columns)
            label = col(metric_cols.pop(0)) if name.startswith("by_") else lit("total")
            dfs.append(
                df.select(
                    lit(selection).alias("selection"),
                    lit(name).alias("result_set"),
                    label.alias("label"),
                    *metric_cols,
                ).withColumnsRenamed(SHARED_COLUMNS)
            )
    return union_by_name(dfs)
