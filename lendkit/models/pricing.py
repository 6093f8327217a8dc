"""Ordinary least squares model of a loan's expected interest rate.

The model has one intercept per sub-grade and one shared slope per feature. Demeaning within each
sub-grade reduces the fit to a 3 x 3 system, regardless of the number of loans and sub-grades.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, count, covar_pop, lit

from lendkit.operators.joins import broadcast_if_small
from lendkit.operators.lineage import materialize
from lendkit.sources.warehouse import Warehouse

FEATURES = ("term_months", "dti", "delinq_2yrs")
COEFFICIENTS_TABLE = "rate_coefficients"

_VARIABLES = (*FEATURES, "int_rate")
_VARIABLE_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))


def fit_rate_model(loans: DataFrame, target: Warehouse) -> DataFrame:
    """Fit the slopes and an ``intercept`` per ``sub_grade``, and publish ``COEFFICIENTS_TABLE``."""
    training_df = loans.select(
        "sub_grade", *[col(name).cast("double") for name in _VARIABLES]
    )
    group_stats = materialize(
        training_df.groupBy("sub_grade").agg(
            *[avg(name).alias(name) for name in _VARIABLES],
            *[(F.min(name) < F.max(name)).alias(f"{name}_varies") for name in FEATURES],
            *[
                (covar_pop(a, b) * count("*")).alias(f"{a}_by_{b}")
                for a, b in _VARIABLE_PAIRS
            ],
        )
    )
    slopes = {
        f"{name}_slope": lit(slope)
        for name, slope in zip(FEATURES, _fit_slopes(group_stats))
    }
    intercept = (col("int_rate") - _weighted_feature_sum()).alias("intercept")
    return target.replace(
        COEFFICIENTS_TABLE,
        group_stats.withColumns(slopes).select("sub_grade", intercept, *slopes),
    )


def with_expected_rate(loans: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``expected_rate`` from stored coefficients; it is null for unseen sub-grades."""
    joined = loans.join(broadcast_if_small(coefficients), "sub_grade", "left")
    model_columns = set(coefficients.columns) - {"sub_grade"}
    expected_rate = col("intercept") + _weighted_feature_sum()
    return joined.withColumn("expected_rate", expected_rate).drop(*model_columns)


def _weighted_feature_sum() -> Column:
    return sum(col(f"{name}_slope") * col(name) for name in FEATURES)


def _fit_slopes(group_stats: DataFrame) -> list[float]:
    """Solve for the shared slopes.

    A feature that is constant within every sub-grade gets 0; collinear features share their effect.
    """
    pooled = group_stats.agg(
        array(*[F.sum(f"{a}_by_{b}") for a, b in _VARIABLE_PAIRS]).alias("products"),
        array(*[bool_or(f"{name}_varies") for name in FEATURES]).alias("varies"),
    ).first()
    slopes = np.zeros(len(FEATURES))
    active = [index for index, varies in enumerate(pooled.varies) if varies]
    if active:
        scatter = np.zeros((len(_VARIABLES), len(_VARIABLES)))
        upper_indices = np.triu_indices_from(scatter)
        scatter[upper_indices] = scatter.T[upper_indices] = pooled.products
        # Standardize so that collinearity detection doesn't depend on the features' units.
        scale = np.sqrt(scatter[active, active])
        correlations = scatter[np.ix_(active, active)] / np.outer(scale, scale)
        solution = np.linalg.lstsq(
            correlations, scatter[active, -1] / scale, rcond=1e-12
        )[0]
        slopes[active] = solution / scale
    return slopes.tolist()
