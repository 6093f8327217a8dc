"""Score unseen loans with the saved risk and pricing models."""

from pyspark.sql import DataFrame

from lendkit.models import at_risk, pricing
from lendkit.operators.joins import broadcast_if_small
from lendkit.operators.lineage import materialize_as_parquet
from lendkit.plans.feed import get_latest_states
from lendkit.schema import GRADE, OWNERSHIP, PURPOSE
from lendkit.sources.warehouse import Warehouse
from lendkit.star import Star

SCORES_TABLE = "new_loan_scores"

# The only dimensions and columns the two models use.
_DIMENSIONS = (GRADE, PURPOSE, OWNERSHIP)
_INPUT_COLUMNS = (
    "term_months",
    "int_rate",
    "dti",
    "delinq_2yrs",
    "loan_to_income_pct",
    "revol_util",
)


def fit_and_save(star: Star, model_store: Warehouse) -> None:
    """Fit both models on the stored loans and publish them."""
    at_risk.train(star.loans()).save(model_store)
    pricing.fit_rate_model(star.loans([GRADE]), model_store)


def score_new_loans(star: Star, feed: DataFrame, model_store: Warehouse) -> DataFrame:
    """Predict ``expected_rate`` and at-risk ``probability`` for feed loans not in the fact table.

    Each loan is scored on its latest valid state. A loan with an unknown grade gets a null expected
    rate, but still gets a probability from its other features.
    """
    keys = [dimension.key for dimension in _DIMENSIONS]
    incoming = materialize_as_parquet(
        get_latest_states(feed).select("loan_id", *keys, *_INPUT_COLUMNS)
    )
    incoming_ids = broadcast_if_small(incoming.select("loan_id"))
    existing_ids = star.fact.select("loan_id").join(incoming_ids, "loan_id")
    new_loans = star.look_up(
        incoming.join(existing_ids, "loan_id", "left_anti"), _DIMENSIONS
    )
    priced_loans = pricing.with_expected_rate(
        new_loans, model_store.read(pricing.COEFFICIENTS_TABLE)
    )
    probability = at_risk.RiskModel.load(model_store).probability().alias("probability")
    return priced_loans.select(
        "loan_id", "sub_grade", "int_rate", "expected_rate", probability
    )
