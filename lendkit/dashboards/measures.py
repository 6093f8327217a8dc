"""The catalog of dashboard measures.

Unlike report metrics, measures aren't rounded, their rates are fractions, and empty counts are
null. A measure's own filter on a column overrides any selection on that column: on a page filtered
to renters, the homeowner share divides the count of all homeowners by the count of renters.
"""

from collections.abc import Callable

from pyspark.sql import Column

from lendkit.dashboards import formulas
from lendkit.dashboards.formulas import as_is, average, fraction, millions_label, title
from lendkit.dashboards.terms import (
    ANY_GRADE,
    ANY_OWNERSHIP,
    ANY_RISK,
    SELECTED_STATUSES,
    WHOLE_BOOK,
    WHOLE_QUARTER,
    Median,
    SelectedValue,
    PriorQuarter,
    Term,
    Total,
)
from lendkit.functions.loans import HOMEOWNER_TYPES


class Measure:
    """A formula and the aggregates passed to it as positional arguments."""

    def __init__(self, formula: Callable[..., Column], *terms: Term) -> None:
        self.formula = formula
        self.terms = terms


LOANS = Total("loan_count")
ORIGINATED = Total("loan_amnt")
PAYMENTS = Total("total_pymnt")
INTEREST = Total("total_rec_int")
PRINCIPAL = Total("total_rec_prncp")
OUTSTANDING = Total("out_prncp")
PROGRESS = Total("repayment_progress_pct")

AT_RISK = Total("loan_count", ANY_RISK, instead=(1,))
AT_RISK_RATES = Total("int_rate", ANY_RISK, instead=(1,))
AT_RISK_VALUE = Total("loan_amnt", ANY_RISK, instead=(1,))
AT_RISK_RECOVERIES = Total("recoveries", ANY_RISK, instead=(1,))
GOOD_STANDING = Total("loan_count", ANY_RISK, instead=(0,))
GOOD_STANDING_RATES = Total("int_rate", ANY_RISK, instead=(0,))
HOMEOWNERS = Total("loan_count", ANY_OWNERSHIP, instead=HOMEOWNER_TYPES)
ALL_LOANS = Total("loan_count", WHOLE_BOOK)
QUARTER_PAYMENTS = Total("total_pymnt", WHOLE_QUARTER)
PRIOR_PAYMENTS = PriorQuarter("total_pymnt")

CORE_MEASURES = {
    "total_loans": Measure(as_is, LOANS),
    "at_risk_loans": Measure(as_is, AT_RISK),
    "good_standing_loans": Measure(as_is, GOOD_STANDING),
    "at_risk_rate": Measure(fraction, AT_RISK, LOANS),
    "total_originated": Measure(as_is, ORIGINATED),
    "avg_loan_amount": Measure(average, ORIGINATED, LOANS),
    "avg_interest_rate": Measure(average, Total("int_rate"), LOANS),
    "avg_dti": Measure(average, Total("dti"), LOANS),
    "total_payments": Measure(as_is, PAYMENTS),
    "total_interest": Measure(as_is, INTEREST),
    "total_principal": Measure(as_is, PRINCIPAL),
    "total_outstanding": Measure(as_is, OUTSTANDING),
    "total_recoveries": Measure(as_is, Total("recoveries")),
    "total_collection_fees": Measure(as_is, Total("collection_recovery_fee")),
    "avg_repayment_progress": Measure(average, PROGRESS, LOANS),
}

RISK_MEASURES = {
    "at_risk_rate_by_grade": CORE_MEASURES["at_risk_rate"],
    "risk_flag": Measure(formulas.risk_flag, AT_RISK, LOANS),
    "status_share": Measure(fraction, LOANS, Total("loan_count", SELECTED_STATUSES)),
    "avg_rate_at_risk": Measure(average, AT_RISK_RATES, AT_RISK),
    "avg_rate_current": Measure(average, GOOD_STANDING_RATES, GOOD_STANDING),
    "rate_spread": Measure(
        formulas.average_gap, AT_RISK_RATES, AT_RISK, GOOD_STANDING_RATES, GOOD_STANDING
    ),
    "selected_grade_rate": Measure(
        formulas.grade_rate_text, AT_RISK, LOANS, SelectedValue("grade")
    ),
    "risk_tooltip": Measure(formulas.risk_tooltip, AT_RISK, LOANS),
}

BORROWER_MEASURES = {
    "total_borrowers": CORE_MEASURES["total_loans"],
    "avg_annual_income": Measure(average, Total("annual_inc_capped"), LOANS),
    "median_annual_income": Measure(as_is, Median("annual_inc_capped")),
    "avg_loan_to_income": Measure(average, Total("loan_to_income_pct"), LOANS),
    "homeowner_share": Measure(fraction, HOMEOWNERS, LOANS),
    "renter_share": Measure(formulas.remaining_fraction, HOMEOWNERS, LOANS),
    "income_band_rank": Measure(formulas.income_rank, SelectedValue("income_band")),
    "borrower_share": Measure(fraction, LOANS, ALL_LOANS),
    "borrower_tooltip": Measure(formulas.borrower_tooltip, LOANS, ALL_LOANS),
}

REPAYMENT_MEASURES = {
    "principal_recovery_rate": Measure(fraction, PRINCIPAL, ORIGINATED),
    "net_yield": Measure(fraction, INTEREST, ORIGINATED),
    "at_risk_value": Measure(as_is, AT_RISK_VALUE),
    "at_risk_recovery_rate": Measure(fraction, AT_RISK_RECOVERIES, AT_RISK_VALUE),
    # The first applies slicers to the prior quarter only; the second applies them to both quarters.
    "payments_qoq_change": Measure(formulas.change, QUARTER_PAYMENTS, PRIOR_PAYMENTS),
    "consistent_qoq_change": Measure(formulas.change, PAYMENTS, PRIOR_PAYMENTS),
    "interest_share": Measure(fraction, INTEREST, Total("total_rec_int", ANY_GRADE)),
    "portfolio_progress": CORE_MEASURES["avg_repayment_progress"],
    "originated_label": Measure(millions_label("originated"), ORIGINATED),
    "interest_label": Measure(formulas.earned_label, INTEREST),
    "outstanding_label": Measure(millions_label("outstanding"), OUTSTANDING),
}

TITLE_MEASURES = {
    "risk_title": Measure(title("Risk Analysis", "All Grades"), SelectedValue("grade")),
    "borrower_title": Measure(
        title("Borrower Profile", "All Borrowers"), SelectedValue("home_ownership")
    ),
    "repayment_title": Measure(
        title("Repayment & Financial", "All Terms"), SelectedValue("term_label")
    ),
}

MEASURES = (
    CORE_MEASURES
    | RISK_MEASURES
    | BORROWER_MEASURES
    | REPAYMENT_MEASURES
    | TITLE_MEASURES
)
