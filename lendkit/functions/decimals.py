"""Exact decimal arithmetic: fast sums and division without double rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    rint,
    when,
)

TOTAL_TYPE = "decimal(22,2)"

# The widest decimal type that Spark sums as a 64-bit integer. Supports totals up to 1e16.
_FAST_TYPE = "decimal(8,2)"


def cents(column: str) -> Column:
    """Convert a decimal with scale 2 to integer cents. Exact up to precision 15."""
    return rint(col(column).cast("double") * 100).cast("bigint")


def exact_sum(column: str, name: str | None = None) -> Column:
    """Sum a decimal with scale 2 and precision up to 12. The alias defaults to the column name.

    For decimals this wide, Spark's built-in sum deserializes and serializes a big decimal on every
    row, which costs as much as reading the row. Summing dollars and cents separately keeps both in
    integer arithmetic, and is exact up to a total of 9e18 dollars.
    """
    return expr(f"{exact_sum_sql(column)} AS {name or column}")


def exact_sum_sql(column: str) -> str:
    """Return the SQL expression for :func:`exact_sum`."""
    dollars = f"CAST({column} AS bigint)"
    fraction = f"CAST({column} - CAST({dollars} AS decimal(12,2)) AS {_FAST_TYPE})"
    return f"CAST(sum({dollars}) + sum({fraction}) AS {TOTAL_TYPE})"


def rate_sum(column: str, name: str | None = None) -> Column:
    """Sum a rate or percentage with precision up to 8. A faster variant of :func:`exact_sum`."""
    return expr(
        f"CAST(sum(CAST({column} AS {_FAST_TYPE})) AS {TOTAL_TYPE}) AS {name or column}"
    )


def sum_of_totals(column: str, name: str | None = None) -> Column:
    """Sum a column of pre-aggregated totals. The alias defaults to the column name."""
    return expr(f"CAST(sum({column}) AS {TOTAL_TYPE}) AS {name or column}")


def quotient(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the denominator is 0.

    Decimal division already rounds, so rounding its result would cause double rounding. Truncating
    to ``places + 1`` decimal places keeps exactly the digits needed to round once.
    """
    scale = places + 1
    truncated = call_function("div", numerator * 10**scale, denominator)
    scaled = when(denominator != 0, truncated * Decimal(1).scaleb(-scale))
    return scaled.cast(f"decimal(18,{places})")


def quotient_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Return the SQL expression for :func:`quotient`."""
    truncated = f"({numerator}) * {10 ** (places + 1)} div nullif({denominator}, 0)"
    return f"CAST(({truncated}) * {Decimal(1).scaleb(-places - 1)} AS decimal(18,{places}))"


def percentage(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return ``100 * numerator / denominator``, rounded as in :func:`quotient`."""
    return quotient(numerator * 100, denominator, places)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def zero_if_null(total: Column) -> Column:
    """Replace a null monetary total with 0.00."""
    return coalesce(total, lit(0)).cast(TOTAL_TYPE)
