"""Derived columns for loans and loan statuses."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, ltrim, month, when, year

from lendkit.functions.decimals import cents, clamp
from lendkit.functions.text import first_number, folded
from lendkit.schema import FACT

GOOD_STATUSES = ("Current",)
HOMEOWNER_TYPES = ("Own", "Mortgage")
MAX_STORED_RATIO = Decimal("9999.99")


@dataclass(frozen=True)
class Ratio:
    """A ratio of two loan amounts, stored as a percentage in the fact table."""

    name: str
    part: str
    whole: str

    def value(self) -> Column:
        """Return the percentage clamped to the column's range; null unless ``whole`` > 0."""
        # Divide and clamp as integers for speed, as this runs for every loan. The cast rounds.
        thousandths = call_function(
            "div", cents(self.part) * 100_000, cents(self.whole)
        )
        limit = int(MAX_STORED_RATIO * 1000)
        clamped = clamp(thousandths, -limit, limit) * Decimal("0.001")
        is_defined = (col(self.whole) > 0) & col(self.part).isNotNull()
        return when(is_defined, clamped).cast(FACT.field(self.name).type)


STORED_RATIOS = (
    Ratio("loan_to_income_pct", "loan_amnt", "annual_inc_capped"),
    Ratio("repayment_progress_pct", "total_rec_prncp", "loan_amnt"),
)


def month_key(date_column: str) -> Column:
    """Return the first day of the date's month as a yyyyMMdd integer key."""
    return year(date_column).cast("bigint") * 10_000 + month(date_column) * 100 + 1


def is_sub_grade(label: Column) -> Column:
    """Check whether the label is a letter A-G (case-insensitive) followed by a digit 1-5."""
    return label.rlike(r"\A[A-Ga-g][1-5]\z")


def term_and_tenure() -> dict[str, Column]:
    """Parse ``term_months`` and ``emp_length_num`` from their labels. '< 1 year' maps to 0."""
    is_under_one_year = ltrim("emp_length").startswith("<")
    years = when(is_under_one_year, 0).otherwise(first_number("emp_length"))
    return {
        "term_months": first_number("term_label"),
        "emp_length_num": years.cast("tinyint"),
    }


def capped_income(cap: Decimal | None) -> dict[str, Column]:
    """Return the capped ``annual_inc`` and a 0/1 flag indicating whether it exceeded the cap."""
    income = col("annual_inc")
    limit = lit(cap).cast(FACT.field("annual_inc_capped").type)
    return {
        "annual_inc_capped": when(income > limit, limit).otherwise(income),
        "annual_inc_flagged": (income > limit).cast("tinyint"),
    }


def risk_columns(at_risk: Column) -> dict[str, Column]:
    """Derive a status's ``is_risk`` and ``risk_label`` together so they stay consistent."""
    return {
        "is_risk": at_risk.cast("tinyint"),
        "risk_label": when(at_risk, "At Risk").when(~at_risk, "Good Standing"),
    }


def is_risky_status(
    status: Column | str, good_statuses: Sequence[str] = GOOD_STATUSES
) -> Column:
    """Classify a new status: anything not in ``good_statuses`` is at risk."""
    return ~folded(status).isin([folded(lit(label)) for label in good_statuses])
