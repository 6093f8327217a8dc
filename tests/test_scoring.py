import math

import pytest

from lendkit import Warehouse
from lendkit.models import queries
from lendkit.models.at_risk import RiskModel
from tests.builders import A1, CURRENT, G5, LATE, UNKNOWN_KEY, delivery, loans
from tests.comparing import collect_as_dict


def test_scores_only_new_loans_using_latest_state(spark, make_warehouse, target):
    # Each loan's interest rate is its grade's base rate plus half its debt-to-income ratio.
    existing_loans = loans(
        *(
            {
                "grade_key": grade_key,
                "dti": n % 7,
                "int_rate": base_rate + n % 7 / 2,
                "status_key": LATE if n % late_interval == 0 else CURRENT,
            }
            for grade_key, base_rate, late_interval in [(A1, 5, 13), (G5, 20, 3)]
            for n in range(150)
        )
    )
    feed_rows = [
        delivery(1, 1),
        delivery(2, 901, day=2, grade_key=G5, dti=4, date_key=UNKNOWN_KEY),
        delivery(3, 901, day=1),
        delivery(4, 902, dti=4, revol_util=None),
        delivery(5, 903, grade_key=UNKNOWN_KEY, purpose_key=UNKNOWN_KEY),
        delivery(6, 904, dti=None),
        delivery(7, None),
    ]
    warehouse_dir = make_warehouse(
        fact_loans=existing_loans, loan_feed=feed_rows * 2
    ).root
    scores_df = queries.score_new_loans(spark, warehouse_dir, target.root)

    rates = collect_as_dict(scores_df, "loan_id", "expected_rate")
    assert rates == {901: pytest.approx(22), 902: pytest.approx(7), 903: None}
    assert scores_df.count() == 3

    probabilities = collect_as_dict(scores_df, "loan_id", "probability")
    log_odds = {loan_id: math.log(p / (1 - p)) for loan_id, p in probabilities.items()}
    grade_coefficient = RiskModel.load(Warehouse(spark, target.root)).slopes["grade"]
    assert log_odds[901] - log_odds[902] == pytest.approx(grade_coefficient)
    assert probabilities[902] < probabilities[903] < probabilities[901]


def test_empty_fact_table_and_feed_produce_no_scores(spark, empty_folder):
    assert queries.score_new_loans(spark, empty_folder).isEmpty()
