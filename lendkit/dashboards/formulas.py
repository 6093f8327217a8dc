"""Column expressions that combine and format aggregates into measures.

Dashboards treat null as a blank: it counts as 0 in a difference and as an empty string in a
label, and dividing by it returns 0.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_number,
    lit,
    when,
    zeroifnull,
)

from lendkit.functions.bands import INCOME_BANDS
from lendkit.functions.decimals import TOTAL_TYPE, percentage, quotient

# A category is flagged when its at-risk rate exceeds these thresholds.
HIGH_RISK_THRESHOLD = Decimal("0.10")
MODERATE_RISK_THRESHOLD = Decimal("0.05")


def as_is(value: Column) -> Column:
    return value


def average(total: Column, loans: Column) -> Column:
    """Return the unrounded mean, or null if there are no loans."""
    return (total.cast(TOTAL_TYPE) / loans).cast("double")


def fraction(part: Column, whole: Column) -> Column:
    """Return ``part / whole``: 0 if ``whole`` is 0 or null, otherwise null if ``part`` is null."""
    return when(whole != 0, part.cast("double") / whole).otherwise(0.0)


def remaining_fraction(part: Column, whole: Column) -> Column:
    """Return 1 minus :func:`fraction`. The result is negative if ``part`` exceeds ``whole``."""
    return 1 - zeroifnull(fraction(part, whole))


def change(current: Column, earlier: Column) -> Column:
    """Return the exact difference between two monetary totals, or null if both are null."""
    return _difference(current, earlier).cast(TOTAL_TYPE)


def average_gap(
    total: Column, loans: Column, other_total: Column, other_loans: Column
) -> Column:
    """Subtract two averages using decimal arithmetic, so equal averages yield exactly 0."""
    return _difference(total / loans, other_total / other_loans).cast("double")


def income_rank(band: Column) -> Column:
    """Return the income band's sort position, or 0 if the band is missing, ambiguous or invalid."""
    return INCOME_BANDS.rank(band, unknown=0)


def risk_flag(at_risk: Column, loans: Column) -> Column:
    """Classify the risk level using the unrounded at-risk rate."""
    return (
        when(at_risk > loans * HIGH_RISK_THRESHOLD, "High Risk")
        .when(at_risk > loans * MODERATE_RISK_THRESHOLD, "Moderate")
        .otherwise("Low Risk")
    )


def grade_rate_text(at_risk: Column, loans: Column, grade: Column) -> Column:
    """Format a card label like '12.5%  (C grade)' or '8.0%  (all grades)'."""
    grade_label = coalesce(concat(grade, lit(" grade")), lit("all grades"))
    return _concat_text(_format_percent(at_risk, loans), "  (", grade_label, ")")


def risk_tooltip(at_risk: Column, loans: Column) -> Column:
    """Format a tooltip like 'At-risk: 40 loans (8.0%)'."""
    return _concat_text(
        "At-risk: ", at_risk, " loans (", _format_percent(at_risk, loans), ")"
    )


def borrower_tooltip(loans: Column, all_loans: Column) -> Column:
    """A tooltip like '1500 borrowers (25.0% of portfolio)'."""
    return _concat_text(
        loans, " borrowers (", _format_percent(loans, all_loans), " of portfolio)"
    )


def earned_label(total: Column) -> Column:
    """Format a card label like '$1.25M earned'. Negative amounts start with '$-'."""
    return _concat_text("$", format_number(_to_millions(total, 2), 2), "M earned")


def millions_label(caption: str) -> Callable[[Column], Column]:
    """Return a formatter for labels like '$1,250.0M originated'. Negatives start with '-$'."""

    def format_label(total: Column) -> Column:
        millions = _to_millions(total, 1)
        currency_prefix = when(millions < 0, "-$").otherwise("$")
        amount = concat(currency_prefix, format_number(F.abs(millions), 1), lit("M"))
        return _concat_text(amount, f" {caption}")

    return format_label


def title(page_name: str, default_label: str) -> Callable[[Column], Column]:
    """Return a page title formatter that shows the single selected value or ``default_label``."""
    return lambda selected: _concat_text(
        f"{page_name} — ", coalesce(selected, lit(default_label))
    )


def _difference(left: Column, right: Column) -> Column:
    return coalesce(left - right, left, -right)


def _to_millions(total: Column, places: int) -> Column:
    return quotient(total, lit(1_000_000), places)


def _format_percent(part: Column, whole: Column) -> Column:
    text = concat(percentage(part, whole, places=1).cast("string"), lit("%"))
    return when(whole != 0, text).otherwise("0.0%")


def _concat_text(*parts: Column | str) -> Column:
    return concat_ws("", *[lit(part).cast("string") for part in parts])
