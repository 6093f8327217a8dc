"""Dashboard queries over the star schema stored in a folder.

Axes and slicers are parameterized. The defaults match the dashboard charts, both unfiltered and
with one typical selection.

Queries that write tables use the ``target`` warehouse, which defaults to a new one under the
session's shared folder.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendkit.dashboards import calls, extracts, layouts, pages
from lendkit.dashboards.charts import evaluate, evaluate_selections
from lendkit.dashboards.measures import CORE_MEASURES, MEASURES, TITLE_MEASURES
from lendkit.dashboards.slicers import Selections, Slicers, all_except
from lendkit.operators.stacking import union_by_name
from lendkit.sources.warehouse import open_target, read_star
from lendkit.star import Book

UNFILTERED = {"all": {}}
GRADE_E = {"E": {"grade": "E"}}
RENTERS = {"Rent": {"home_ownership": "Rent"}}
SHORT_TERM = {"36 months": {"term_label": "36 months"}}
SHORT_GRADE_B = {"B/36": {"grade": "B", "term_months": 36}}
NOT_CURRENT = {"loan_status": all_except("Current")}


def risk_dashboard_call(
    spark: SparkSession, folder: str, grade: str = "E"
) -> DataFrame:
    """Return the risk dashboard's four result sets, unfiltered and for one grade."""
    rollup = calls.risk_rollup(read_star(spark, folder))
    return _call_with_unfiltered_baseline(calls.risk_dashboard, rollup, grade)


def borrower_dashboard_call(
    spark: SparkSession, folder: str, ownership: str = "Rent"
) -> DataFrame:
    """Return the borrower dashboard's four result sets, unfiltered and for one ownership type."""
    rollup = calls.borrower_rollup(read_star(spark, folder))
    result_df = _call_with_unfiltered_baseline(
        calls.borrower_dashboard, rollup, ownership
    )
    keys = ["selection", "result_set", "label", "emp_length_num"]
    return result_df.select(
        *keys, *[column for column in result_df.columns if column not in keys]
    )


def repayment_dashboard_call(
    spark: SparkSession, folder: str, grade: str = "B", term: int = 36
) -> DataFrame:
    """Return the repayment dashboard's four result sets, unfiltered and for one grade and term."""
    rollup = calls.repayment_rollup(read_star(spark, folder))
    return _call_with_unfiltered_baseline(
        calls.repayment_dashboard, rollup, grade, term
    ).select(
        "selection",
        "result_set",
        "label",
        "total_originated",
        "total_collected",
        "interest_earned",
        "principal_received",
        "outstanding_principal",
        "total_recoveries",
        "avg_repayment_progress",
        "at_risk_count",
        "recovery_rate_pct",
    )


def risk_page_dataset(
    spark: SparkSession, folder: str, selections: Selections = UNFILTERED | GRADE_E
) -> DataFrame:
    """Build the dataset for the risk page, which has a grade slicer."""
    return pages.page_dataset(read_star(spark, folder), pages.RISK_PAGE, selections)


def borrower_page_dataset(
    spark: SparkSession, folder: str, selections: Selections = UNFILTERED | RENTERS
) -> DataFrame:
    """Build the dataset for the borrower page, which has a home ownership slicer."""
    return pages.page_dataset(read_star(spark, folder), pages.BORROWER_PAGE, selections)


def repayment_page_dataset(
    spark: SparkSession, folder: str, selections: Selections = UNFILTERED | SHORT_TERM
) -> DataFrame:
    """Build the dataset for the repayment page, which has a loan term slicer."""
    return pages.page_dataset(
        read_star(spark, folder), pages.REPAYMENT_PAGE, selections
    )


def page_layouts(
    spark: SparkSession,
    folder: str,
    risk: Selections = UNFILTERED | GRADE_E,
    borrower: Selections = UNFILTERED | RENTERS,
    repayment: Selections = UNFILTERED | SHORT_TERM,
) -> DataFrame:
    """Return the title and category sort order for each page's dataset."""
    selections = {"risk": risk, "borrower": borrower, "repayment": repayment}
    return layouts.page_layouts(read_star(spark, folder), selections)


def measures_for_any_selection(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("issue_quarter", "grade"),
    selections: Selections = UNFILTERED | RENTERS | SHORT_GRADE_B,
) -> DataFrame:
    """Evaluate the named measures (all by default) for the given axes and selections."""
    return evaluate_selections(read_star(spark, folder), measures, by, selections)


def core_measures(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("issue_quarter", "sub_grade"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute the fifteen counts, sums and averages shared by all pages."""
    return evaluate(read_star(spark, folder), CORE_MEASURES, by, slicers)


def risk_flag_measures(
    spark: SparkSession,
    folder: str,
    axes: Sequence[str] = ("sub_grade", "purpose"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute the at-risk rate, risk flag, card label and tooltip separately for each axis."""
    measures = ["at_risk_rate", "risk_flag", "selected_grade_rate", "risk_tooltip"]
    charts = tuple(pages.chart(axis, *measures) for axis in axes)
    rollup = pages.page_rollup(read_star(spark, folder), charts, {"": slicers or {}})
    return union_by_name(
        evaluate(rollup, measures, [axis], slicers).select(
            lit(axis).alias("axis"),
            col(axis).cast("string").alias("category"),
            *measures
        )
        for axis in axes
    )


def status_share_measure(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("grade", "loan_status"),
    slicers: Slicers | None = NOT_CURRENT,
) -> DataFrame:
    """Compute each status's share of the loans in the selected statuses."""
    return evaluate(
        read_star(spark, folder), ["total_loans", "status_share"], by, slicers
    )


def rate_spread_measures(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("sub_grade", "purpose", "is_risk"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute mean at-risk and good-standing interest rates and spread, ignoring risk filters."""
    measures = ["total_loans", "avg_rate_at_risk", "avg_rate_current", "rate_spread"]
    return evaluate(read_star(spark, folder), measures, by, slicers)


def borrower_income_measures(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("home_ownership", "emp_length"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute the borrower count, mean and exact median income, and mean loan-to-income."""
    measures = [
        "total_borrowers",
        "avg_annual_income",
        "median_annual_income",
        "avg_loan_to_income",
    ]
    return evaluate(read_star(spark, folder), measures, by, slicers)


def homeowner_share_measures(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("grade",),
    selections: Selections = UNFILTERED | RENTERS,
) -> DataFrame:
    """Compute homeowner and renter shares. The homeowner count ignores ownership filters."""
    measures = ["total_borrowers", "homeowner_share", "renter_share"]
    return evaluate_selections(read_star(spark, folder), measures, by, selections)


def borrower_share_measures(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("income_band",),
    selections: Selections = UNFILTERED | RENTERS,
) -> DataFrame:
    """Compute the selected borrowers' portfolio share, its tooltip and the income band rank."""
    measures = [
        "total_borrowers",
        "income_band_rank",
        "borrower_share",
        "borrower_tooltip",
    ]
    return evaluate_selections(read_star(spark, folder), measures, by, selections)


def yield_and_recovery_measures(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("issue_year", "purpose"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute principal recovery, net yield, at-risk value and recovery, and repayment progress."""
    recovery_measures = ["at_risk_value", "at_risk_recovery_rate"]
    measures = [
        "principal_recovery_rate",
        "net_yield",
        *recovery_measures,
        "portfolio_progress",
    ]
    return evaluate(read_star(spark, folder), measures, by, slicers)


def payments_qoq_change(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("issue_quarter",),
    selections: Selections = UNFILTERED | SHORT_TERM,
) -> DataFrame:
    """Compute total payments and their change from the previous issue quarter that has loans."""
    measures = ["total_payments", "payments_qoq_change", "consistent_qoq_change"]
    return evaluate_selections(read_star(spark, folder), measures, by, selections)


def interest_share_measure(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("issue_year", "grade"),
    selections: Selections = UNFILTERED | SHORT_GRADE_B,
) -> DataFrame:
    """Compute interest and its share of the all-grades total within the other axes and slicers."""
    measures = ["total_interest", "interest_share"]
    return evaluate_selections(read_star(spark, folder), measures, by, selections)


def card_labels_and_titles(
    spark: SparkSession,
    folder: str,
    selections: Selections = UNFILTERED | GRADE_E | RENTERS | SHORT_TERM,
) -> DataFrame:
    """Return the monetary card labels and page titles for each selection."""
    measures = [
        "originated_label",
        "interest_label",
        "outstanding_label",
        *TITLE_MEASURES,
    ]
    return evaluate_selections(read_star(spark, folder), measures, (), selections)


def loan_detail_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the denormalized table that the dashboards import, with one row per loan."""
    return extracts.export_loan_detail(
        read_star(spark, folder), open_target(spark, target)
    )


def slicer_summary_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write precomputed metrics for every slicer combination, so filtering is a single lookup."""
    return extracts.export_slicer_summary(
        read_star(spark, folder), open_target(spark, target)
    )


def _call_with_unfiltered_baseline(
    dashboard_fn: Callable, book: Book, *args: object
) -> DataFrame:
    """Union the dashboard results for ``args`` with the unfiltered results, including 'all' once."""
    filtered_results = {calls.format_selection_name(*args): dashboard_fn(book, *args)}
    return calls.union_result_sets(filtered_results | {"all": dashboard_fn(book)})
