"""Queries that fit the models on the star schema stored in a folder.

Output tables are written to the ``target`` warehouse, which defaults to a new warehouse under the
session's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from lendkit.models import (
    at_risk,
    implied_rate,
    pricing,
    risk_factors,
    rules,
    scoring,
    segments,
)
from lendkit.schema import FACT, FEED, GRADE
from lendkit.sources.warehouse import open_target, read_star, read_table


def risk_factor_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate at-risk rates by grade, DTI level and purpose, smoothed to handle sparse cells."""
    return risk_factors.fit_risk_factors(read_star(spark, folder))


def implied_rate_check(
    spark: SparkSession,
    folder: str,
    tolerance: float = implied_rate.RATE_TOLERANCE_POINTS,
) -> DataFrame:
    """Check that each loan's stated rate is consistent with its amount, term and installment."""
    return implied_rate.check_implied_rate(read_table(spark, folder, FACT), tolerance)


def at_risk_probability_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Predict each loan's at-risk probability using only features known at origination."""
    loans = read_star(spark, folder).loans()
    model = at_risk.train(loans)
    model.save(open_target(spark, target))
    held_out = at_risk.is_held_out().alias("held_out")
    return loans.select(
        "loan_id", held_out, "is_risk", model.probability().alias("probability")
    )


def underwriting_rule_learning(spark: SparkSession, folder: str) -> DataFrame:
    """Learn up to eight grade and DTI range rules that separate at-risk loans from the rest."""
    return rules.learn_rules(read_star(spark, folder))


def rate_pricing_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Fit the pricing model and return each loan's actual and expected interest rate."""
    loans = read_star(spark, folder).loans(matching=(GRADE,))
    coefficients = pricing.fit_rate_model(loans, open_target(spark, target))
    priced_loans = pricing.with_expected_rate(loans, coefficients)
    return priced_loans.select("loan_id", "sub_grade", "int_rate", "expected_rate")


def score_new_loans(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Fit and save the risk and pricing models on stored loans, then score the feed's new loans."""
    star = read_star(spark, folder)
    model_store = open_target(spark, target)
    scoring.fit_and_save(star, model_store)
    return scoring.score_new_loans(star, read_table(spark, folder, FEED), model_store)


def borrower_segments(
    spark: SparkSession, folder: str, count: int = 5, target: str | None = None
) -> DataFrame:
    """Return each loan's borrower segment and its distance to the segment mean."""
    fact = read_table(spark, folder, FACT)
    return segments.segment_borrowers(fact, open_target(spark, target), count)
