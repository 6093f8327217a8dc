"""Smoothed at-risk rates that separate the effects of grade, debt-to-income level and purpose.

A cell's rate is the product of one factor per attribute. The factors are estimated by iterative
proportional fitting: each iteration rescales them one attribute at a time so that the expected
marginal at-risk counts match the observed ones. The cells are materialized once; only the factors
change between iterations.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, zeroifnull

from lendkit.operators.lineage import materialize
from lendkit.operators.stacking import typed_literal
from lendkit.reports.figures import count_where
from lendkit.schema import GRADE, PURPOSE, STATUS
from lendkit.star import Book

ATTRIBUTES = ("grade", "dti_level", "purpose")

TOLERANCE = 1e-9
MAX_ITERATIONS = 200

# Maps attribute name -> attribute value -> factor.
FactorsByAttribute = dict[str, dict[str, float]]


def fit_risk_factors(book: Book) -> DataFrame:
    """Fit the factors and return ``loan_count``, ``at_risk_count`` and ``fitted_rate`` per cell."""
    cells = materialize(
        book.totals(*ATTRIBUTES, "is_risk", matching=(GRADE, PURPOSE, STATUS))
        .groupBy(*ATTRIBUTES)
        .agg(
            F.sum("loan_count").alias("loan_count"),
            zeroifnull(count_where(col("is_risk") == 1)).alias("at_risk_count"),
        )
    )
    factors = {attribute: {} for attribute in ATTRIBUTES}
    ratios = _expected_to_observed_ratios(cells, factors)
    for _ in range(MAX_ITERATIONS):
        for attribute, by_value in factors.items():
            by_value |= {
                value: by_value.get(value, 1) / r
                for value, r in ratios[attribute].items()
            }
            ratios = _expected_to_observed_ratios(cells, factors)
        finite_ratios = [
            r for by_value in ratios.values() for r in by_value.values() if r < math.inf
        ]
        if all(abs(r - 1) <= TOLERANCE for r in finite_ratios):
            break
    return cells.withColumn("fitted_rate", _rate(factors))


def _rate(factors: FactorsByAttribute) -> Column:
    """Return the product of a cell's factors. Missing factors default to 1."""
    factor_map = typed_literal(factors, "map<string,map<string,double>>")
    cell_factors = (
        factor_map[attribute][col(attribute).cast("string")] for attribute in ATTRIBUTES
    )
    return math.prod(coalesce(factor, lit(1.0)) for factor in cell_factors)


def _expected_to_observed_ratios(
    cells: DataFrame, factors: FactorsByAttribute
) -> FactorsByAttribute:
    """Return each value's expected/observed at-risk ratio; infinity if it has no at-risk loans."""
    map_args = ", ".join(
        f"'{attribute}', string({attribute})" for attribute in ATTRIBUTES
    )
    marginals = (
        cells.withColumn("expected", col("loan_count") * _rate(factors))
        .selectExpr(
            f"explode(map({map_args})) AS (attribute, value)",
            "expected",
            "at_risk_count",
        )
        .groupBy("attribute", "value")
        .agg(
            expr("ifnull(try_divide(sum(expected), sum(at_risk_count)), double('inf'))")
        )
    )
    ratios = {attribute: {} for attribute in ATTRIBUTES}
    for attribute, value, ratio in marginals.collect():
        ratios[attribute][value] = ratio
    return ratios
