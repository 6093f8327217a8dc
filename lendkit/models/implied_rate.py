"""Compute the interest rate implied by a loan's amount, term and installment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, lit, log1p, when

RATE_TOLERANCE_POINTS = 0.25

# The payment per dollar is a convex, nearly linear function of the rate, with a slope between 1/2
# and 1, so Newton's method converges to full precision within this many steps for any loan term.
NEWTON_STEPS = 5


def with_implied_rate(loans: DataFrame) -> DataFrame:
    """Add ``implied_rate``, the annual rate in percent at which the installments amortize the loan.

    The rate is null unless amount, term and installment are positive and total payments exceed
    the principal.
    """
    amount = col("loan_amnt")
    installment = col("installment")
    months = col("term_months").cast("int")
    interest = installment * months - amount
    is_solvable = (amount > 0) & (months > 0) & (interest > 0)
    principal = when(is_solvable, amount.cast("double"))
    payment = col("_payment")
    rate = col("_rate")
    discount = col("_repaid")

    # Linearizing at a rate of 0 gives an initial estimate above the root.
    estimates = loans.withColumns(
        {
            "_payment": installment / principal,
            "_rate": 2 * (interest / principal) / (months + 1),
        }
    )
    derivative = (discount - rate * months * (1 - discount) / (1 + rate)) / (
        discount * discount
    )
    discount_expr = -expm1(-months * log1p(rate))
    next_rate = rate - (rate / discount - payment) / derivative
    for _ in range(NEWTON_STEPS):
        estimates = estimates.withColumn("_repaid", discount_expr).withColumn(
            "_rate", next_rate
        )
    return estimates.withColumn("implied_rate", 1200 * rate).drop(
        "_payment", "_rate", "_repaid"
    )


def check_implied_rate(
    loans: DataFrame, tolerance: float = RATE_TOLERANCE_POINTS
) -> DataFrame:
    """Flag a ``mismatch`` where the implied rate is null or not within tolerance of ``int_rate``."""
    exceeds_tolerance = F.abs(col("implied_rate") - col("int_rate")) > tolerance
    return with_implied_rate(loans).select(
        "loan_id",
        "int_rate",
        "implied_rate",
        coalesce(exceeds_tolerance, lit(True)).alias("mismatch"),
    )
