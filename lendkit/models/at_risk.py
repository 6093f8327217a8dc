"""Predict the probability that a loan becomes at risk, from features known at origination.

The model is a loan-level logistic regression, fitted with an MLlib pipeline.
"""

import logging
from dataclasses import asdict, dataclass, field, replace
from statistics import fmean

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    exp,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    try_element_at,
    zeroifnull,
)

from lendkit.functions.decimals import clamp
from lendkit.operators.lineage import staged
from lendkit.operators.stacking import create_literal_df
from lendkit.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODEL_NAME = "at_risk_model"
HOLDOUT_MODULUS = 5

CATEGORICAL_FEATURES = ("purpose", "home_ownership")
NUMERIC_FEATURES = {
    "grade": "grade_num + instr('2345', right(sub_grade, 1)) / 5",
    "term": "term_months",
    "dti": "dti",
    "delinquencies": "delinq_2yrs",
    "loan_to_income": "loan_to_income_pct",
    "utilization": "revol_util",
}

# Used in place of infinite log-odds when the training set contains only one class.
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class RiskModel:
    """A logistic model with an intercept, a slope per numeric feature and an effect per category.

    ``limits`` holds each numeric feature's lower bound, imputation value and upper bound. Its
    slope is the change in log-odds from the lower to the upper bound.
    """

    intercept: float = 0.0
    limits: dict[str, list[float]] = field(default_factory=dict)
    slopes: dict[str, float] = field(default_factory=dict)
    effects: dict[str, dict[str, float]] = field(default_factory=dict)
    held_out_auc: float | None = None

    def probability(self) -> Column:
        """Return the at-risk probability. Requires the feature columns, but not the loan status."""
        return 1 / (1 + exp(-self.log_odds()))

    def log_odds(self) -> Column:
        total = lit(self.intercept)
        for name, slope in self.slopes.items():
            total += (
                _impute_and_scale(_numeric_feature(name), *self.limits[name]) * slope
            )
        for name, effects in self.effects.items():
            lookup = map_from_arrays(lit(list(effects)), lit(list(effects.values())))
            total += zeroifnull(try_element_at(lookup, col(name)))
        return total

    def save(self, warehouse: Warehouse) -> None:
        """Overwrite the ``MODEL_NAME`` table with this model as a single row."""
        ddl = (
            "intercept double, limits map<string,array<double>>, slopes map<string,double>,"
            " effects map<string,map<string,double>>, held_out_auc double"
        )
        warehouse.replace(
            MODEL_NAME, create_literal_df(warehouse.spark, [asdict(self)], ddl)
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "RiskModel":
        return cls(**warehouse.read(MODEL_NAME).first().asDict())


def is_held_out() -> Column:
    """Return whether a loan is in the 20% holdout set excluded from training."""
    return col("loan_id") % HOLDOUT_MODULUS == 0


def train(
    loans: DataFrame, outlier_fraction: float = 0.01, l2_penalty: float = 2.0
) -> RiskModel:
    """Fit the model on the training set and evaluate it on the holdout set.

    Numeric features are winsorized by ``outlier_fraction`` in each tail, so that a sentinel value
    like 999 can't dominate a slope. ``l2_penalty`` doesn't scale with the number of loans, so it
    shrinks the effects of rare categories and barely changes those of common ones.
    """
    numeric_columns = [_numeric_feature(name).alias(name) for name in NUMERIC_FEATURES]
    with staged(
        loans.where(~is_held_out()).select(
            *numeric_columns, *CATEGORICAL_FEATURES, _label_column()
        )
    ) as training:
        model = _fit(training, outlier_fraction, l2_penalty)
    auc = area_under_roc(loans.where(is_held_out()), model.log_odds())
    logger.info("area under the ROC curve on held-out loans: %s", auc)
    return replace(model, held_out_auc=auc)


def area_under_roc(loans: DataFrame, score: Column) -> float | None:
    """Return the ROC AUC of ``score`` for the at-risk label, or None if either class is missing."""
    with staged(loans.select(score.alias("rawPrediction"), _label_column())) as scored:
        if scored.agg(avg("label")).first()[0] in (None, 0, 1):
            return None
        return BinaryClassificationEvaluator(numBins=0).evaluate(scored)


def _fit(training: DataFrame, outlier_fraction: float, l2_penalty: float) -> RiskModel:
    quantile_levels = [
        0.0,
        *np.linspace(outlier_fraction, 1 - outlier_fraction, 50).tolist(),
        1.0,
    ]
    count, at_risk_rate, *quantiles = training.agg(
        F.count("*"),
        avg("label"),
        *[percentile_approx(name, quantile_levels) for name in NUMERIC_FEATURES],
    ).first()
    if at_risk_rate in (None, 0, 1):
        return RiskModel({None: 0.0, 0: -_MAX_LOG_ODDS, 1: _MAX_LOG_ODDS}[at_risk_rate])

    limits = {
        name: stats
        for name, values in zip(NUMERIC_FEATURES, quantiles)
        if (stats := _compute_scaling_stats(values))
    }
    scaled = {name: _impute_and_scale(col(name), *limits[name]) for name in limits}
    # Prefix each category, because MLlib uses it as a feature name and rejects empty names.
    prefixed = {name: concat(lit("="), name) for name in CATEGORICAL_FEATURES}
    index_columns, one_hot_columns = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=CATEGORICAL_FEATURES,
            outputCols=index_columns,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
        VectorAssembler(inputCols=[*limits, *one_hot_columns], outputCol="features"),
        LogisticRegression(regParam=l2_penalty / count, standardization=False),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        training.withColumns(scaled | prefixed)
    )
    indexer, *_, regression = pipeline_model.stages
    categories = [
        [label.removeprefix("=") for label in labels] for labels in indexer.labelsArray
    ]
    coefficients = iter(regression.coefficients.toArray().tolist())
    return RiskModel(
        regression.intercept,
        limits,
        dict(zip(limits, coefficients)),
        {
            name: dict(zip(values, coefficients))
            for name, values in zip(CATEGORICAL_FEATURES, categories)
        },
    )


def _compute_scaling_stats(quantiles: list[float] | None) -> list[float] | None:
    """Return the lower bound, mean and upper bound without outliers, or None for a constant feature.

    If a feature varies only in its outliers, the bounds cover its full range.
    """
    if not quantiles or quantiles[0] == quantiles[-1]:
        return None
    trimmed = quantiles[1:-1]
    low, *_, high = trimmed if trimmed[0] < trimmed[-1] else quantiles
    return [low, fmean(trimmed), high]


def _numeric_feature(name: str) -> Column:
    return expr(NUMERIC_FEATURES[name]).cast("double")


def _impute_and_scale(
    value: Column, low: float, fill_value: float, high: float
) -> Column:
    return (clamp(coalesce(value, lit(fill_value)), low, high) - low) / (high - low)


def _label_column() -> Column:
    return (col("is_risk") == 1).cast("double").alias("label")
