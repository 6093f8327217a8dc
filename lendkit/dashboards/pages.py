"""Definitions of the three dashboard pages and the datasets for their cards and charts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendkit.dashboards.charts import evaluate_selections
from lendkit.dashboards.measures import MEASURES
from lendkit.dashboards.slicers import Selections
from lendkit.dashboards.terms import SelectedValue
from lendkit.operators.stacking import union_by_name
from lendkit.star import Book, Rollup


@dataclass(frozen=True)
class Visual:
    """A chart grouped by ``axis``, or cards if it is None. Slicers apply only if ``sliced``."""

    name: str
    measures: tuple[str, ...]
    axis: str | None = None
    sliced: bool = True


def chart(axis: str, *measures: str, sliced: bool = True) -> Visual:
    return Visual(axis, measures, axis, sliced)


Page = tuple[Visual, ...]

RISK_PAGE = (
    Visual(
        "cards", ("total_loans", "at_risk_loans", "at_risk_rate", "avg_interest_rate")
    ),
    chart("grade", "at_risk_rate"),
    chart("purpose", "at_risk_rate"),
    chart("dti_band", "at_risk_rate"),
    chart("loan_status", "total_loans"),
)

BORROWER_PAGE = (
    Visual(
        "cards",
        ("total_borrowers", "avg_annual_income", "avg_loan_amount", "homeowner_share"),
    ),
    chart("income_band", "total_loans"),
    chart("emp_length", "total_loans"),
    chart("home_ownership", "total_loans", sliced=False),
    chart("purpose", "total_loans", sliced=False),
)

REPAYMENT_PAGE = (
    Visual(
        "cards",
        (
            "total_originated",
            "total_interest",
            "total_outstanding",
            "avg_repayment_progress",
        ),
    ),
    Visual("principal", ("total_principal", "total_outstanding")),
    chart("grade", "total_interest", "avg_repayment_progress"),
    chart("issue_quarter", "total_payments"),
)


def page_rollup(book: Book, page: Page, selections: Selections) -> Rollup:
    """Build a single rollup at the grain required by all of the page's visuals."""
    terms = {
        term
        for visual in page
        for name in visual.measures
        for term in MEASURES[name].terms
    }
    grain = {visual.axis for visual in page} | {term.attribute for term in terms}
    amount_columns = {
        term.amount for term in terms if not isinstance(term, SelectedValue)
    }
    return book.rollup(
        sorted(grain.union(*selections.values()) - {None}),
        sorted(amount_columns - {"loan_count"}),
    )


def page_dataset(book: Book, page: Page, selections: Selections) -> DataFrame:
    """Compute all of the page's measures for each selection in a single pass over the loans.

    The columns are ``selection``, ``visual``, ``category`` ('total' for cards), ``measure`` and
    ``value``.
    """
    rollup = page_rollup(book, page, selections)
    return union_by_name(
        _evaluate_visual(rollup, visual, selections) for visual in page
    )


def _evaluate_visual(book: Book, visual: Visual, selections: Selections) -> DataFrame:
    if not visual.sliced:
        selections = {name: {} for name in selections}
    axes = [visual.axis] if visual.axis else []
    category = col(visual.axis).cast("string") if visual.axis else lit("total")
    wide_df = evaluate_selections(book, visual.measures, axes, selections).select(
        "selection",
        lit(visual.name).alias("visual"),
        category.alias("category"),
        *[col(name).cast("double") for name in visual.measures],
    )
    return wide_df.unpivot(
        ["selection", "visual", "category"], None, "measure", "value"
    )
