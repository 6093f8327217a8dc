"""Report entry points that run against the star schema stored in ``folder``.

Queries that write output use the ``target`` warehouse, which defaults to a new warehouse under the
session's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from lendkit.reports import borrowers, movements, pack, repayment, risk, views
from lendkit.schema import FEED
from lendkit.sources.warehouse import Warehouse, open_target, read_star, read_table


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return portfolio-level risk KPIs."""
    return risk.portfolio_kpis(read_star(spark, folder))


def risk_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk, interest rate, debt-to-income (DTI) and volume by grade, best grade first."""
    return risk.risk_by_grade(read_star(spark, folder))


def grade_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for risk, interest rate and DTI by grade, best grade first."""
    return risk.grade_risk(read_star(spark, folder))


def risk_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, at-risk rate and risk rank by loan purpose."""
    return risk.risk_by_purpose(read_star(spark, folder))


def purpose_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for risk by loan purpose, riskiest first."""
    return risk.purpose_risk_ranking(read_star(spark, folder))


def risk_by_dti(spark: SparkSession, folder: str) -> DataFrame:
    """Return the at-risk rate by DTI band."""
    return risk.risk_by_dti(read_star(spark, folder))


def dti_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for risk by DTI band, lowest band first."""
    return risk.dti_risk_profile(read_star(spark, folder))


def grade_dti_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Return a crosstab of at-risk rates, with grades as rows and DTI bands as columns."""
    return risk.grade_dti_crosstab(read_star(spark, folder))


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of loans by status."""
    return risk.status_breakdown(read_star(spark, folder))


def ownership_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk metrics by home ownership type."""
    return risk.ownership_risk(read_star(spark, folder))


def delinquency_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the at-risk rate by number of prior delinquencies."""
    return risk.delinquency_risk(read_star(spark, folder))


def rate_spread_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interest rate spread between at-risk and performing loans by grade."""
    return risk.rate_spread_by_grade(read_star(spark, folder))


def top_risk_loans(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` at-risk loans to prioritize for review."""
    return risk.top_risk_loans(read_star(spark, folder), count)


def top_risk_loans_per_cell(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` at-risk loans for each issue month and grade."""
    return risk.top_risk_loans_per_cell(read_star(spark, folder), count)


def borrower_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return borrower counts, loan metrics and risk by income band and home ownership."""
    return borrowers.borrower_profile(read_star(spark, folder))


def income_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of borrowers and loan amounts by income band."""
    return borrowers.income_distribution(read_star(spark, folder))


def ownership_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of borrowers by home ownership type."""
    return borrowers.ownership_breakdown(read_star(spark, folder))


def employment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return income and risk by employment length."""
    return borrowers.employment_distribution(read_star(spark, folder))


def purpose_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return loan volume by purpose."""
    return borrowers.purpose_volume(read_star(spark, folder))


def loan_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return interest rate, DTI and risk by loan size."""
    return borrowers.loan_size_distribution(read_star(spark, folder))


def approx_income_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate income quartiles by grade and issue quarter in a single pass."""
    return borrowers.approx_income_quantiles(read_star(spark, folder))


def financial_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return portfolio-level financial KPIs."""
    return repayment.financial_kpis(read_star(spark, folder))


def repayment_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Return originated, paid and outstanding amounts by grade."""
    return repayment.repayment_by_grade(read_star(spark, folder))


def interest_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Return interest revenue by grade."""
    return repayment.interest_by_grade(read_star(spark, folder))


def repayment_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return originations and lifetime payments by issue quarter."""
    return repayment.repayment_by_quarter(read_star(spark, folder))


def quarterly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for originations and payments by issue quarter, oldest first."""
    return repayment.quarterly_trend(read_star(spark, folder))


def at_risk_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return at-risk exposure and the amount recovered through collections."""
    return repayment.at_risk_exposure(read_star(spark, folder))


def progress_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of loans by principal repayment progress."""
    return repayment.progress_distribution(read_star(spark, folder))


def yield_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Return interest earned as a percentage of the originated amount, by grade."""
    return repayment.yield_by_grade(read_star(spark, folder))


def term_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare loan metrics across loan terms."""
    return repayment.term_comparison(read_star(spark, folder))


def quarterly_payment_drop_alert(
    spark: SparkSession, folder: str, threshold_pct: float = repayment.SHARP_DROP_PCT
) -> DataFrame:
    """Flag issue quarters with a sharp quarter-over-quarter drop in payments."""
    return repayment.quarterly_payment_drop_alert(
        read_star(spark, folder), threshold_pct
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans by status transition in the feed, including unchanged statuses."""
    return movements.status_transitions(
        read_star(spark, folder), read_table(spark, folder, FEED)
    )


def book_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Build month-end snapshots of portfolio risk, principal and payments from the feed."""
    return movements.book_by_month(
        read_star(spark, folder), read_table(spark, folder, FEED)
    )


def publish_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven SQL views and return the covered and dropped loan counts for each."""
    warehouse = Warehouse(spark, folder)
    views.publish_views(warehouse)
    return views.view_coverage(warehouse.star())


def analysis_report_pack(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the 22 standard analyses as report tables and return their combined contents."""
    reports = pack.write_report_pack(
        read_star(spark, folder), open_target(spark, target)
    )
    return pack.combine_reports(reports)
