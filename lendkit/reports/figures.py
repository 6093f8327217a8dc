"""Column expressions for report metrics over the output of :meth:`lendkit.star.Book.totals`.

Each metric is computed exactly and rounded once, half away from zero.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lendkit.functions.decimals import TOTAL_TYPE, percentage, quotient


def mean(measure: str, places: int = 2) -> Column:
    """Return the per-loan mean of a measure."""
    return quotient(col(measure), col("loan_count"), places)


def sum_dollars(measure: str) -> Column:
    """Round a measure's total to whole dollars."""
    return col(measure).cast("decimal(22,0)")


def percent_of(numerator: str, denominator: str, places: int = 2) -> Column:
    """Return one total as a percentage of another, or null if the denominator is 0."""
    return percentage(col(numerator), col(denominator), places)


def at_risk_pct(places: int = 2) -> Column:
    """Return the percentage of loans at risk, aliased as ``at_risk_pct``."""
    return percent_of("at_risk_count", "loan_count", places).alias("at_risk_pct")


def percent_of_total(measure: str) -> Column:
    """Return each row's percent of the grand total, for reports with a row per dimension member."""
    return percentage(col(measure), F.sum(measure).over(Window.partitionBy()))


def count_where(condition: Column) -> Column:
    """Sum ``loan_count`` over rows matching ``condition``; null if no rows match."""
    return F.sum(when(condition, col("loan_count")))


def sum_where(condition: Column, measure: str) -> Column:
    """Sum a measure over rows matching ``condition``; null if no rows match."""
    return F.sum(when(condition, col(measure))).cast(TOTAL_TYPE)


def mean_difference(
    total: str, count: str, other_total: str, other_count: str
) -> tuple[Column, Column]:
    """Return the first mean minus the second as an exact numerator and denominator."""
    loan_count, other_loan_count = (
        col(name).cast("decimal(15,0)") for name in (count, other_count)
    )
    return (
        col(total) * other_loan_count - col(other_total) * loan_count,
        loan_count * other_loan_count,
    )
