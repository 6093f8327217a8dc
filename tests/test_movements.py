"""Test the jobs that compare the feed with stored loans, using hand-calculated results."""

from datetime import date

import pytest

from lendkit.quality.previews import feed_change_summary
from lendkit.reports.movements import book_by_month, status_transitions
from lendkit.schema import FACT, FEED
from tests.builders import GRACE, LATE, UNKNOWN_KEY, delivery, loans
from tests.comparing import rows_of

pytestmark = pytest.mark.usefixtures("either_join")


@pytest.fixture
def warehouse(make_warehouse):
    """Loan 1 becomes delinquent in January and is current by April. Loan 3 has no feed updates."""
    feed = [
        delivery(10, 1, day=3, status_key=GRACE),
        delivery(11, 1, day=30.99, status_key=LATE, total_pymnt=3_100),
        delivery(12, 1, day=91, total_pymnt=4_000, out_prncp=7_000, revol_util=None),
        delivery(13, 2, day=31, status_key=LATE, total_pymnt=2_990),
        delivery(14, 2, day=70, dti=None),
        delivery(15, 4, day=40, status_key=UNKNOWN_KEY, total_pymnt=50),
    ]
    return make_warehouse(fact_loans=loans({}, {}, {}), loan_feed=feed * 2)


def test_monthly_snapshot_counts_each_loan_once_in_latest_state(warehouse):
    snapshots = book_by_month(warehouse.star(), warehouse.read(FEED))
    assert rows_of(snapshots.drop("at_risk_pct")) == [
        (date(2024, 1, 1), 3, 1, 22_500, 100),
        (date(2024, 2, 1), 4, 2, 30_000, 40),
        (date(2024, 4, 1), 4, 1, 29_500, 900),
    ]


def test_transitions_compare_stored_status_with_latest_valid_status(warehouse):
    assert rows_of(status_transitions(warehouse.star(), warehouse.read(FEED))) == [
        ("Current", "Current", 1, 7_000, 50),
        ("Current", "Late", 1, 7_500, 50),
    ]


def test_change_summary_reports_nulled_values_and_decreased_totals(warehouse):
    summary = feed_change_summary(warehouse.read(FACT), warehouse.read(FEED))
    assert rows_of(summary.where("changed_loans > 0")) == [
        ("status_key", 2, 1, 0, None),
        ("out_prncp", 2, 1, 0, 1),
        ("total_pymnt", 2, 2, 0, 1),
        ("revol_util", 2, 1, 1, 0),
    ]
