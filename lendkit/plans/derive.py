"""Add the fact table's derived columns to exported loans."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from lendkit.functions.bands import STORED_BANDS, Bands
from lendkit.functions.loans import STORED_RATIOS, capped_income
from lendkit.operators.quantiles import exact_percentile

INCOME_CAP_PERCENTILE = 99


def with_bands(loans: DataFrame, bands: Sequence[Bands] = STORED_BANDS) -> DataFrame:
    """Label each loan with its debt-to-income, income and loan size band."""
    return loans.withColumns({band_spec.name: band_spec.label() for band_spec in bands})


def with_capped_income_and_ratios(loans: DataFrame, cap: Decimal | None) -> DataFrame:
    """Cap incomes so that outliers don't skew the means, and add the ratio columns."""
    capped = loans.withColumns(capped_income(cap))
    return capped.withColumns({ratio.name: ratio.value() for ratio in STORED_RATIOS})


def income_cap(
    loans: DataFrame, percentile: float = INCOME_CAP_PERCENTILE
) -> Decimal | None:
    """Return the exact income percentile, or None if there are no non-null incomes."""
    return exact_percentile(loans, "annual_inc", percentile)


def approximate_income_cap(
    loans: DataFrame, percentile: float = INCOME_CAP_PERCENTILE, accuracy: int = 10_000
) -> Decimal | None:
    """Estimate :func:`income_cap` in one pass. The rank error is about row count / ``accuracy``."""
    return loans.agg(
        percentile_approx("annual_inc", percentile / 100, accuracy)
    ).first()[0]
