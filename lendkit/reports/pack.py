"""The 22 standard reports, published together from one snapshot of the star schema."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from lendkit.operators.concurrency import map_concurrently
from lendkit.operators.stacking import union_by_name
from lendkit.reports import borrowers, repayment, risk
from lendkit.sources.warehouse import Warehouse
from lendkit.star import Book, Star


class ReportSection(NamedTuple):
    """Summary reports that share one rollup, with its grouping columns and measures."""

    grain: tuple[str, ...]
    amounts: tuple[str, ...]
    analyses: tuple[Callable[[Book], DataFrame], ...]


_PRICING_MEASURES = ("loan_amnt", "int_rate", "dti")
_PAYMENT_MEASURES = ("total_pymnt", "total_rec_int", "recoveries")
_PRINCIPAL_MEASURES = ("total_rec_prncp", "out_prncp", "repayment_progress_pct")

# A single rollup over all of these columns would have nearly as many groups as there are loans.
SECTIONS = (
    ReportSection(
        ("grade", "grade_num", "dti_band", "loan_status", "term_label"),
        (
            *_PRICING_MEASURES,
            *_PAYMENT_MEASURES,
            *_PRINCIPAL_MEASURES,
            "collection_recovery_fee",
        ),
        (
            risk.portfolio_kpis,
            risk.grade_risk,
            risk.grade_dti_crosstab,
            risk.dti_risk_profile,
            risk.status_breakdown,
            risk.rate_spread_by_grade,
            repayment.financial_kpis,
            repayment.interest_by_grade,
            repayment.at_risk_exposure,
            repayment.yield_by_grade,
            repayment.term_comparison,
        ),
    ),
    ReportSection(
        (
            "home_ownership",
            "income_band",
            "emp_length",
            "emp_length_num",
            "delinq_2yrs",
        ),
        ("loan_amnt", "int_rate", "annual_inc_capped", "loan_to_income_pct"),
        (
            risk.ownership_risk,
            risk.delinquency_risk,
            borrowers.income_distribution,
            borrowers.ownership_breakdown,
            borrowers.employment_distribution,
        ),
    ),
    ReportSection(
        ("purpose", "loan_size_band", "progress_bucket", *repayment.QUARTER_COLUMNS),
        (*_PRICING_MEASURES, *_PAYMENT_MEASURES),
        (
            risk.purpose_risk_ranking,
            borrowers.purpose_volume,
            borrowers.loan_size_distribution,
            repayment.quarterly_trend,
            repayment.progress_distribution,
        ),
    ),
)


def write_report_pack(star: Star, target: Warehouse) -> dict[str, DataFrame]:
    """Publish each report as a table named after its function, and return the written tables.

    The 21 summaries take three scans, each pruned to its section's columns, and ``top_risk_loans``
    takes a fourth. One scan with grouping sets is slower, as it sums every measure three times.
    """
    rollups = map_concurrently(
        target.spark,
        lambda section: star.rollup(section.grain, section.amounts),
        SECTIONS,
    )
    inputs = {risk.top_risk_loans: star}
    for section, rollup in rollups.items():
        inputs |= dict.fromkeys(section.analyses, rollup)
    builders = {
        report.__name__: partial(report, book) for report, book in inputs.items()
    }
    with target.publish("report_pack") as snapshot:
        return map_concurrently(
            target.spark, lambda name: snapshot.write(name, builders[name]()), builders
        )


def combine_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame, serializing each row as a JSON object."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("figures")
    return union_by_name(
        df.select(lit(name).alias("report"), row_json) for name, df in reports.items()
    )
