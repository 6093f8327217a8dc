"""Compare all measures with a per-cell Python reference, using edge-case axes and slicers."""

import statistics
from bisect import bisect_left
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lendkit import read_star
from lendkit.dashboards import queries
from lendkit.dashboards.charts import evaluate, evaluate_selections
from lendkit.dashboards.measures import MEASURES
from lendkit.dashboards.slicers import all_except
from lendkit.functions.bands import INCOME_BANDS
from lendkit.operators.concurrency import map_concurrently
from tests.builders import B1, C1, JULY, LATE, MORTGAGE, OCTOBER, OWN, loans
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    settings,
    sorted_rows,
    collect_as_dict,
)

INCOME_RANKS = {label: rank for rank, label in enumerate(INCOME_BANDS.labels, 1)}


class Cell:
    """A chart cell holding the loans that match all (origin, column, allowed values) filters."""

    def __init__(self, book: list[dict], filters: list[tuple]) -> None:
        self.book = book
        self.filters = filters
        self.loans = [
            loan
            for loan in book
            if all(loan[column] in values for _, column, values in filters)
        ]
        self.count = len(self.loans) or None

    def keeping(self, predicate) -> "Cell":
        return Cell(
            self.book, [entry for entry in self.filters if predicate(*entry[:2])]
        )

    def replacing(self, column: str, *values) -> "Cell":
        other_filters = [entry for entry in self.filters if entry[1] != column]
        return Cell(
            self.book,
            [*other_filters, ("measure", column, values)] if values else other_filters,
        )

    def values(self, column: str) -> list:
        return [loan[column] for loan in self.loans]

    def sum(self, column: str) -> Decimal | None:
        return sum(self.values(column)) if self.loans else None

    def mean(self, column: str) -> float | None:
        return float(self.sum(column) / self.count) if self.loans else None

    def only(self, column: str) -> str | None:
        distinct = set(self.values(column))
        return distinct.pop() if len(distinct) == 1 else None


def divide(numerator, denominator) -> float | None:
    if not denominator:
        return 0.0
    return None if numerator is None else float(numerator / denominator)


def null_safe_subtract(left, right):
    return None if left is None and right is None else (left or 0) - (right or 0)


def format_number(value, divisor, places: int) -> str:
    rounded = (Decimal(value) / divisor).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
    return f"{rounded:z,}"


def percent(numerator, denominator) -> str:
    if not denominator:
        return "0.0%"
    return (
        ""
        if numerator is None
        else f"{format_number(100 * numerator, denominator, 1)}%"
    )


def format_money_card(total) -> str:
    return (
        ""
        if total is None
        else f"${format_number(total, 10**6, 1)}M".replace("$-", "-$")
    )


def format_page_title(page: str, selected: str | None, default_label: str) -> str:
    return f"{page} — {default_label if selected is None else selected}"


def expected_measures(cell: Cell) -> dict:
    at_risk = cell.replacing("is_risk", 1)
    good_standing = cell.replacing("is_risk", 0)
    rate = divide(at_risk.count, cell.count)
    rate_text = percent(at_risk.count, cell.count)
    grade = cell.only("grade")
    across_statuses = cell.keeping(
        lambda origin, column: (origin, column) != ("axis", "loan_status")
    )
    homeowner_share = divide(
        cell.replacing("home_ownership", "Own", "Mortgage").count, cell.count
    )
    band = cell.only("income_band")
    interest = cell.sum("total_rec_int")

    latest_quarter = max(cell.values("issue_quarter"), default="")
    earlier_quarters = [
        loan["issue_quarter"]
        for loan in cell.book
        if loan["issue_quarter"] < latest_quarter
    ]
    prior_payments = cell.replacing(
        "issue_quarter", max(earlier_quarters, default=None)
    ).sum("total_pymnt")
    quarter_cell = cell.keeping(lambda _, column: column == "issue_quarter")

    return {
        "total_loans": cell.count,
        "at_risk_loans": at_risk.count,
        "good_standing_loans": good_standing.count,
        "at_risk_rate": rate,
        "total_originated": cell.sum("loan_amnt"),
        "avg_loan_amount": cell.mean("loan_amnt"),
        "avg_interest_rate": cell.mean("int_rate"),
        "avg_dti": cell.mean("dti"),
        "total_payments": cell.sum("total_pymnt"),
        "total_interest": interest,
        "total_principal": cell.sum("total_rec_prncp"),
        "total_outstanding": cell.sum("out_prncp"),
        "total_recoveries": cell.sum("recoveries"),
        "total_collection_fees": cell.sum("collection_recovery_fee"),
        "avg_repayment_progress": cell.mean("repayment_progress_pct"),
        "at_risk_rate_by_grade": rate,
        "risk_flag": ["Low Risk", "Moderate", "High Risk"][
            bisect_left([0.05, 0.1], rate or 0)
        ],
        "status_share": divide(cell.count, across_statuses.count),
        "avg_rate_at_risk": at_risk.mean("int_rate"),
        "avg_rate_current": good_standing.mean("int_rate"),
        "rate_spread": null_safe_subtract(
            at_risk.mean("int_rate"), good_standing.mean("int_rate")
        ),
        "selected_grade_rate": f"{rate_text}  ({grade + ' grade' if grade else 'all grades'})",
        "risk_tooltip": f"At-risk: {at_risk.count or ''} loans ({rate_text})",
        "total_borrowers": cell.count,
        "avg_annual_income": cell.mean("annual_inc_capped"),
        "median_annual_income": cell.count
        and float(statistics.median(cell.values("annual_inc_capped"))),
        "avg_loan_to_income": cell.mean("loan_to_income_pct"),
        "homeowner_share": homeowner_share,
        "renter_share": 1.0 - (homeowner_share or 0),
        "income_band_rank": INCOME_RANKS.get(band, 0),
        "borrower_share": divide(cell.count, len(cell.book)),
        "borrower_tooltip": (
            f"{cell.count or ''} borrowers ({percent(cell.count, len(cell.book))} of portfolio)"
        ),
        "principal_recovery_rate": divide(
            cell.sum("total_rec_prncp"), cell.sum("loan_amnt")
        ),
        "net_yield": divide(interest, cell.sum("loan_amnt")),
        "at_risk_value": at_risk.sum("loan_amnt"),
        "at_risk_recovery_rate": divide(
            at_risk.sum("recoveries"), at_risk.sum("loan_amnt")
        ),
        "payments_qoq_change": null_safe_subtract(
            quarter_cell.sum("total_pymnt"), prior_payments
        ),
        "consistent_qoq_change": null_safe_subtract(
            cell.sum("total_pymnt"), prior_payments
        ),
        "interest_share": divide(
            interest, cell.replacing("grade").sum("total_rec_int")
        ),
        "portfolio_progress": cell.mean("repayment_progress_pct"),
        "originated_label": f"{format_money_card(cell.sum('loan_amnt'))} originated",
        "interest_label": f"${'' if interest is None else format_number(interest, 10**6, 2)}M earned",
        "outstanding_label": f"{format_money_card(cell.sum('out_prncp'))} outstanding",
        "risk_title": format_page_title("Risk Analysis", grade, "All Grades"),
        "borrower_title": format_page_title(
            "Borrower Profile", cell.only("home_ownership"), "All Borrowers"
        ),
        "repayment_title": format_page_title(
            "Repayment & Financial", cell.only("term_label"), "All Terms"
        ),
    }


def expected_rows(book: list[dict], by: tuple, selections: dict) -> list[tuple]:
    rows = []
    for name, slicers in selections.items():
        slicer_filters = [
            ("slicer", column, values) for column, values in slicers.items()
        ]
        categories = {
            tuple(loan[axis] for axis in by)
            for loan in Cell(book, slicer_filters).loans
        }
        for category in categories if by else [()]:
            axis_filters = [
                ("axis", axis, [value]) for axis, value in zip(by, category)
            ]
            measures = expected_measures(Cell(book, slicer_filters + axis_filters))
            rows.append((name, *category, *(measures[measure] for measure in MEASURES)))
    return rows


SELECTIONS = {
    "all": {},
    "nothing": {"purpose": ["No Such Purpose"]},
    "no such owner": {"home_ownership": ["Castle"]},
    "overridden": {
        "is_risk": [0],
        "home_ownership": ["Rent", "Own"],
        "grade": ["A", "B"],
    },
    "late": {
        "issue_quarter": ["2023Q3", "2023Q4"],
        "loan_status": ["Late", "Grace Window"],
    },
    "tenure": {"emp_length": [None, "3 years"], "term_months": [36]},
}


@pytest.mark.parametrize(
    "by",
    [
        (),
        ("issue_quarter", "grade"),
        ("is_risk", "home_ownership", "loan_status"),
        ("emp_length", "int_rate"),
        ("income_band",),
    ],
    ids=",".join,
)
def test_all_measures_match_reference_implementation(spark, awkward_folder, by):
    book = [row.asDict() for row in read_star(spark, awkward_folder).detail().collect()]
    actual = queries.measures_for_any_selection(
        spark, awkward_folder, by=by, selections=SELECTIONS
    )
    assert actual.columns == ["selection", *by, *MEASURES]
    assert_same_rows(rows_of(actual), expected_rows(book, by, SELECTIONS))


def test_homeowner_share_numerator_overrides_ownership_slicer(make_star):
    owners = [{"ownership_key": key} for key in (MORTGAGE, MORTGAGE, OCTOBER, OWN)]
    star = make_star(loans({}, {}, *owners))
    shares = evaluate(
        star, ["homeowner_share", "renter_share"], slicers={"home_ownership": "Rent"}
    )
    assert rows_of(shares) == [(1.5, -0.5)]


def test_qoq_change_skips_missing_quarters_and_filters_only_prior_quarter(make_star):
    q1_loans = [{"total_pymnt": 40}, {"total_pymnt": 60, "term_months": 60}]
    q3_loans = [{"total_pymnt": 60}, {"total_pymnt": 90, "term_months": 60}]
    star = make_star(
        loans(*q1_loans, *({**loan, "date_key": JULY} for loan in q3_loans))
    )
    measures = ["payments_qoq_change", "consistent_qoq_change"]
    changes = evaluate(star, measures, ["issue_quarter"], {"term_months": 36})
    assert sorted_rows(changes) == [("2023Q1", 100, 40), ("2023Q3", 110, 20)]


def test_prior_quarter_is_resolved_from_unfiltered_portfolio(make_star):
    earlier_loans = [
        {"total_pymnt": 100},
        {"total_pymnt": 20, "date_key": JULY, "term_months": 60},
    ]
    star = make_star(loans(*earlier_loans, {"total_pymnt": 7, "date_key": OCTOBER}))
    slicers = {"term_months": 36, "issue_quarter": "2023Q4"}
    for measure in ("payments_qoq_change", "consistent_qoq_change"):
        assert rows_of(evaluate(star, [measure], ["issue_quarter"], slicers)) == [
            ("2023Q4", 7)
        ]


def test_individual_measures_and_selections_match_batch_evaluation(
    spark, awkward_folder
):
    star = read_star(spark, awkward_folder)
    by = ["issue_quarter"]
    sparse = {
        "sparse": {"loan_id": lambda ids: ids % 97 == 0, "grade": all_except("B")}
    }
    selections = SELECTIONS | sparse
    batch_rows = evaluate_selections(star, MEASURES, by, selections).collect()

    def assert_matches_batch(request: tuple[str, tuple[str, ...]]) -> None:
        selection, measures = request
        expected = [row for row in batch_rows if row.selection == selection]
        actual = evaluate(star, measures, by, selections[selection])
        assert_same_rows(
            rows_of(actual), [tuple(row[c] for c in actual.columns) for row in expected]
        )

    selection_requests = [(selection, tuple(MEASURES)) for selection in selections]
    map_concurrently(
        spark,
        assert_matches_batch,
        selection_requests + [("sparse", (name,)) for name in MEASURES],
    )


def test_rollup_totals_join_to_cells_across_partitions(
    spark, awkward_folder, either_join
):
    star = read_star(spark, awkward_folder)
    measures = ["borrower_share", "payments_qoq_change"]
    expected = rows_of(evaluate(star, measures, ["loan_id"]))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = evaluate(star, measures, ["loan_id"])
        assert ("_salt" in get_physical_plan(actual)) == (either_join == "shuffled")
        assert_same_rows(rows_of(actual), expected)


def test_risk_flag_thresholds_are_exclusive(make_star):
    def make_grade_rows(key: int, at_risk_count: int) -> list[dict]:
        return [{"grade_key": key, "status_key": LATE}] * at_risk_count + [
            {"grade_key": key}
        ] * (20 - at_risk_count)

    flags = evaluate(
        make_star(loans({}, *make_grade_rows(B1, 1), *make_grade_rows(C1, 2))),
        ["risk_flag"],
        ["grade"],
    )
    assert collect_as_dict(flags, "grade", "risk_flag") == {
        "A": "Low Risk",
        "B": "Low Risk",
        "C": "Moderate",
    }


def test_slicers_support_exclusions_and_predicates(make_star):
    star = make_star(
        loans({}, {"emp_length": None}, {"emp_length": "1 year", "dti": 40})
    )

    def count_loans(**slicers) -> int | None:
        return evaluate(star, ["total_loans"], slicers=slicers).first()[0]

    assert count_loans(emp_length=all_except("3 years")) == 2
    assert count_loans(emp_length=all_except("3 years", None)) == 1
    assert count_loans(dti=lambda dti: dti.between(10, 20)) == 2
    assert count_loans(grade=[]) is None


def test_slicer_is_pushed_down_unless_overridden_by_measure(make_star):
    slicers = {"term_months": 36, "home_ownership": "Rent"}
    plan = get_physical_plan(
        evaluate(make_star(loans({})), ["homeowner_share"], ["grade"], slicers)
    )
    assert "EqualTo(term_months,36)" in plan and "EqualTo(home_ownership" not in plan
    assert plan.count("fact_loans") == 1


def test_evaluate_rejects_unknown_measure_and_median_on_rollup(make_star):
    star = make_star(loans({}))
    with pytest.raises(ValueError, match="no_such_measure"):
        evaluate(star, ["no_such_measure"])
    with pytest.raises(ValueError, match="median"):
        evaluate(star.rollup(["grade"]), ["median_annual_income"], ["grade"])
