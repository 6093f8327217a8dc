"""Validate the models against brute-force Python fits and held-out loans."""

from collections import Counter
from decimal import Decimal, localcontext
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lendkit import Star, read_star
from lendkit.models import (
    at_risk,
    implied_rate,
    pricing,
    queries,
    risk_factors,
    rules,
    segments,
)
from lendkit.schema import FACT, GRADE, STATUS
from tests.builders import A1, B1, CAR, E1, G5, LATE, TUITION, loans
from tests.comparing import (
    assert_same_rows,
    run_duckdb_query,
    rows_of,
    sorted_rows,
    collect_as_dict,
)

AT_RISK = {"status_key": LATE}

RISK_CELLS_SQL = """
    SELECT grade, 1 + (dti >= 10)::INT + (dti >= 20)::INT + (dti >= 30)::INT, purpose,
        count(*), count(*) FILTER (is_risk = 1)
    FROM fact_loans JOIN dim_grade USING (grade_key) JOIN dim_purpose USING (purpose_key)
        JOIN dim_status USING (status_key)
    GROUP BY ALL
"""


def collect_matrix(df, *columns: str) -> np.ndarray:
    """Collect the given columns into a float matrix, ordered by ``loan_id``."""
    rows = [row[1:] for row in sorted_rows(df, "loan_id", *columns)]
    return np.array(rows, dtype=float).reshape(-1, len(columns))


def solve_rate_by_bisection(
    amount: Decimal, installment: Decimal, months: int
) -> float | None:
    if min(amount, installment, months) <= 0 or installment * months <= amount:
        return None
    with localcontext(prec=60):
        low, high = Decimal(0), installment / amount
        for _ in range(120):
            rate = (low + high) / 2
            too_low = installment * (1 - (1 + rate) ** -months) / rate > amount
            low, high = (rate, high) if too_low else (low, rate)
        return float(1200 * low)


def test_implied_rate_matches_bisection_across_full_range(make_star):
    amounts = ["0", "0.01", "359.99", "10000", "99999999.99"]
    installments = [
        "-1",
        "0.01",
        "10",
        "80",
        "170",
        "322.67",
        "900",
        "787401.58",
        "99999999.99",
    ]
    terms = [-5, 0, 1, 2, 36, 60, 127]
    cases = [
        {
            "loan_amnt": Decimal(amount),
            "installment": Decimal(installment),
            "term_months": months,
        }
        for amount, installment, months in product(amounts, installments, terms)
    ]
    result = implied_rate.check_implied_rate(make_star(loans(*cases)).fact)
    rates = [solve_rate_by_bisection(*case.values()) for case in cases]
    assert_same_rows(
        rows_of(result),
        [
            (n, 10, rate, rate is None or abs(rate - 10) > 0.25)
            for n, rate in enumerate(rates, 1)
        ],
    )


def compute_rates_iteratively(cells: list[tuple]) -> list[tuple]:
    rates = dict.fromkeys(cells, 1.0)

    def compute_marginals(axis: int) -> tuple[Counter, Counter]:
        observed, expected = Counter(), Counter()
        for cell, rate in rates.items():
            observed[cell[axis]] += cell[4]
            expected[cell[axis]] += cell[3] * rate
        return observed, expected

    for _ in range(200):
        for axis in range(3):
            observed, expected = compute_marginals(axis)
            for cell in cells:
                value = cell[axis]
                rates[cell] *= observed[value] and observed[value] / expected[value]
        if all(
            abs(expected[value] - observed[value]) <= 1e-9 * observed[value]
            for observed, expected in map(compute_marginals, range(3))
            for value in observed
        ):
            break
    return [(*cell, rate) for cell, rate in rates.items()]


def test_risk_factors_match_iterative_proportional_fitting(spark, any_folder):
    cells = run_duckdb_query(any_folder, RISK_CELLS_SQL).to_pylist()
    expected = compute_rates_iteratively([tuple(cell.values()) for cell in cells])
    assert_same_rows(rows_of(queries.risk_factor_fit(spark, any_folder)), expected)


def test_risk_factors_recover_multiplicative_rates(make_star):
    grade_factors = {A1: 0, B1: 1, G5: 2}
    dti_factors = {5: 1, 35: 3}
    purpose_factors = {CAR: 1, TUITION: 2}
    book = [
        {"grade_key": grade, "dti": dti, "purpose_key": purpose}
        | (
            AT_RISK
            if n < grade_factors[grade] * dti_factors[dti] * purpose_factors[purpose]
            else {}
        )
        for grade, dti, purpose, n in product(
            grade_factors, dti_factors, purpose_factors, range(20)
        )
    ]
    cells = risk_factors.fit_risk_factors(make_star(loans(*book))).collect()
    assert len(cells) == 12 and {cell.dti_level for cell in cells} == {1, 4}
    assert [cell.fitted_rate for cell in cells] == pytest.approx(
        [cell.at_risk_count / 20 for cell in cells]
    )


def check_least_squares(spark, folder):
    loans_df = read_star(spark, folder).loans([GRADE])
    grades = np.array(
        [grade for _, grade in sorted_rows(loans_df, "loan_id", "sub_grade")]
    )
    design = np.column_stack(
        [
            grades[:, None] == np.unique(grades),
            collect_matrix(loans_df, *pricing.FEATURES),
        ]
    )
    expected = design @ np.linalg.lstsq(design, collect_matrix(loans_df, "int_rate"))[0]
    actual = collect_matrix(queries.rate_pricing_model(spark, folder), "expected_rate")
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-8)


def test_expected_rates_match_least_squares_on_full_design_matrix(spark, any_folder):
    check_least_squares(spark, any_folder)


@pytest.mark.parametrize(
    "terms",
    [
        lambda n: {"dti": "0.1"},
        lambda n: {"term_months": 36 + 24 * (n % 2), "dti": n % 7},
        lambda n: {
            "term_months": 12 * (n % 5),
            "delinq_2yrs": n % 5,
            "dti": n % 5 / 10 + n % 2,
        },
    ],
    ids=["constant", "fixed_by_grade", "collinear"],
)
def test_expected_rates_match_least_squares_on_rank_deficient_inputs(
    spark, make_warehouse, terms
):
    book = [
        {"grade_key": [A1, B1][n % 2], "int_rate": n * n % 23, **terms(n)}
        for n in range(40)
    ]
    check_least_squares(
        spark, make_warehouse(fact_loans=loans(*book, {"grade_key": G5})).root
    )


def test_saved_coefficients_price_new_loans(make_star, target):
    training_star = make_star(
        loans({"dti": 10, "int_rate": 6}, {"dti": 20, "int_rate": 7})
    )
    pricing.fit_rate_model(training_star.loans(), target)
    new_loans_df = make_star(loans({"dti": 50}, {"grade_key": G5})).loans()
    priced = pricing.with_expected_rate(
        new_loans_df, target.read(pricing.COEFFICIENTS_TABLE)
    )
    assert collect_as_dict(priced, "sub_grade", "expected_rate") == {
        "A1": pytest.approx(10),
        "G5": None,
    }


def impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean())


def test_rules_cover_each_loan_once_and_are_no_worse_than_single_grade_split(
    spark, any_folder
):
    loans_df = read_star(spark, any_folder).loans([GRADE, STATUS])
    grade, dti, labels = collect_matrix(loans_df, "grade_num", "dti", "is_risk").T
    is_risk = labels == 1
    learned_rules = sorted_rows(queries.underwriting_rule_learning(spark, any_folder))
    assert [rule[0] for rule in learned_rules] == list(
        range(1, 9 if len(is_risk) else 1)
    )

    masks = []
    for _, *bounds, loan_count, at_risk_count in learned_rules:
        min_grade, max_grade, dti_lower, dti_upper = np.array(bounds, dtype=float)
        masks.append(
            ~(
                (grade < min_grade)
                | (grade > max_grade)
                | (dti <= dti_lower)
                | (dti > dti_upper)
            )
        )
        assert (loan_count, at_risk_count) == (
            masks[-1].sum(),
            is_risk[masks[-1]].sum(),
        )
        assert loan_count >= len(is_risk) / 100
    assert (sum(masks, np.zeros(len(is_risk))) == 1).all()
    rates = [is_risk[mask].mean() for mask in masks]
    assert rates == sorted(rates, reverse=True)
    for threshold in np.unique(grade)[:-1]:
        split_impurity = impurity(is_risk[grade <= threshold]) + impurity(
            is_risk[grade > threshold]
        )
        assert sum(impurity(is_risk[mask]) for mask in masks) <= split_impurity


@pytest.mark.parametrize(
    "cut", [Decimal(cut) for cut in ("25", "25.5", "140.25", "-0.5")]
)
def test_rule_learning_recovers_known_rule_without_extra_splits(make_star, cut):
    dti_values = [-1, cut - Decimal("0.01"), cut, cut + Decimal("0.01"), 999]
    book = [
        {"grade_key": grade, "dti": dti}
        | (AT_RISK if grade >= E1 and dti > cut else {})
        for grade, dti in product([A1, B1, E1, G5], dti_values)
    ]
    learned_rules = sorted_rows(rules.learn_rules(make_star(loans(*book))))
    assert len(learned_rules) == 3 and learned_rules[0] == (1, 3, None, cut, None, 4, 4)


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def test_risk_model_is_calibrated_and_outperforms_grade_on_holdout(
    spark, samples, target
):
    loans_df = read_star(spark, str(samples / "sf0.01")).loans()
    at_risk.train(loans_df).save(target)
    model = at_risk.RiskModel.load(target)

    scored = loans_df.withColumns(
        {"p": model.probability(), "held_out": at_risk.is_held_out()}
    )
    probability, grade, labels, held_out = collect_matrix(
        scored, "p", "grade_num", "is_risk", "held_out"
    ).T
    test_mask = held_out == 1
    assert probability[~test_mask].mean() == pytest.approx(
        labels[~test_mask].mean(), abs=1e-4
    )
    auc = pairwise_auc(probability[test_mask], labels[test_mask])
    assert auc == pytest.approx(model.held_out_auc, abs=1e-3)
    assert auc > pairwise_auc(grade[test_mask], labels[test_mask]) + 0.02


def test_risk_model_detects_high_risk_in_rarest_of_150_purposes(make_star):
    book = [
        {"purpose_key": key} | (AT_RISK if n == 0 or key == 150 else {})
        for key in range(1, 151)
        for n in range(30 if key == 150 else 41)
    ]
    star = make_star(
        loans(*book), dim_purpose=[(key, f"Purpose {key}") for key in range(1, 151)]
    )
    scored = star.loans().withColumn("p", at_risk.train(star.loans()).probability())
    probabilities = collect_as_dict(scored.select("purpose", "p"), "purpose", "p")
    assert probabilities.pop("Purpose 150") > 0.5 and max(probabilities.values()) < 0.05


def test_risk_model_learns_outlier_limits_from_data(make_star):
    book = [
        {"dti": 100 + n % 101} | (AT_RISK if n % 101 > 70 else {}) for n in range(1000)
    ]
    star = make_star(loans(*book, {"dti": 9999}))
    model = at_risk.train(star.loans())
    assert model.limits == {"dti": pytest.approx([100, 150, 200], abs=2)}
    assert model.held_out_auc == pytest.approx(1)


def test_payments_and_holdout_labels_do_not_leak_into_risk_model(spark, sample_folder):
    star = read_star(spark, sample_folder)
    at_risk_key = star.table(STATUS).where("is_risk = 1").first().status_key
    changes = {
        name: f"{name} * 0" for name in ("total_pymnt", "recoveries", "out_prncp")
    }
    changes["status_key"] = f"if(loan_id % 5 = 0, {at_risk_key}, status_key)"
    modified_fact = star.fact.withColumns(
        {name: expr(sql) for name, sql in changes.items()}
    )
    modified_star = Star(
        lambda table: modified_fact if table == FACT else star.table(table)
    )
    original_scores, modified_scores = (
        collect_matrix(
            star.loans().withColumn("p", at_risk.train(source.loans()).probability()),
            "p",
        )
        for source in (star, modified_star)
    )
    np.testing.assert_allclose(original_scores, modified_scores, rtol=1e-9)


@pytest.mark.parametrize(
    ("book", "expected"),
    [
        ([], []),
        ([{"loan_id": 5, **AT_RISK}], [0.5]),
        ([{}, {"revol_util": None}], [0, 0]),
        ([AT_RISK, {"loan_id": 10}], [1, 1]),
        ([{}, AT_RISK, {}, {}], [0.25] * 4),
    ],
    ids=["no_loans", "all_held_out", "none_at_risk", "all_at_risk", "identical_loans"],
)
def test_risk_model_handles_degenerate_training_data(
    spark, make_warehouse, book, expected
):
    scores = queries.at_risk_probability_model(
        spark, make_warehouse(fact_loans=loans(*book)).root
    )
    assert collect_matrix(scores, "probability").ravel().tolist() == pytest.approx(
        expected, abs=1e-3
    )


def test_risk_model_scores_all_edge_case_loans(spark, awkward_folder):
    scores = queries.at_risk_probability_model(spark, awkward_folder)
    probability, labels, held_out = collect_matrix(
        scores, "probability", "is_risk", "held_out"
    ).T
    assert len(probability) == read_star(spark, awkward_folder).detail().count()
    assert ((probability >= 0) & (probability <= 1)).all()
    assert (probability - (labels == 1))[held_out == 0].mean() == pytest.approx(
        0, abs=1e-4
    )


def check_segments(fact, target, expected_count: int) -> float:
    """Validate the segments and return the ratio of within-cluster to total sum of squares."""
    raw = collect_matrix(fact, *segments.FEATURES)
    raw = np.where(np.isnan(raw), np.ma.masked_invalid(raw).mean(axis=0).filled(0), raw)
    scaled = (raw - raw.mean(axis=0)) / np.where(
        np.ptp(raw, axis=0) > 0, raw.std(axis=0), np.inf
    )
    segment, distance = collect_matrix(
        segments.segment_borrowers(fact, target), "segment", "distance"
    ).T

    masks = [segment == segment_id for segment_id in range(1, expected_count + 1)]
    sizes = [mask.sum() for mask in masks]
    assert (
        sum(sizes) == len(scaled)
        and sizes == sorted(sizes, reverse=True)
        and sizes[-1] > 0
    )
    centroid_distances = np.array(
        [np.linalg.norm(scaled - scaled[m].mean(axis=0), axis=1) for m in masks]
    )
    np.testing.assert_allclose(
        distance, (centroid_distances * masks).sum(axis=0), atol=1e-9
    )
    assert (distance <= centroid_distances.min(axis=0) + 1e-9).mean() >= 0.98

    profiles = [[n, m.sum(), *raw[m].mean(axis=0)] for n, m in enumerate(masks, 1)]
    np.testing.assert_allclose(
        sorted_rows(target.read(segments.PROFILES_TABLE)), profiles, atol=1e-6
    )
    return (distance**2).sum() / max((scaled**2).sum(), 1)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_five_converged_segments_explain_sufficient_variance(
    spark, target, request, tables
):
    assert (
        check_segments(
            read_star(spark, request.getfixturevalue(tables)).fact, target, 5
        )
        < 0.55
    )


@pytest.mark.parametrize(
    ("book", "expected_count"),
    [
        ([{"emp_length_num": None, "loan_amnt": "0.10"}] * 3, 1),
        ([{}, {}, {"total_acc": 40}, {"emp_length_num": 9}], 3),
        (
            [
                {"loan_amnt": amount}
                for amount in [1] * 50 + ["1.01", "1.02", "1.03", 10**7]
            ],
            5,
        ),
    ],
    ids=["all_equal", "three_kinds", "four_of_five_kinds_nearly_equal"],
)
def test_segment_count_is_limited_by_distinct_points(
    make_star, target, book, expected_count
):
    assert check_segments(make_star(loans(*book)).fact, target, expected_count) < 1e-12


def test_segmentation_raises_when_not_converged(spark, sample_folder, target):
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.segment_borrowers(
            read_star(spark, sample_folder).fact, target, 12, max_passes=0
        )
    assert not target.holds(segments.PROFILES_TABLE)


def test_empty_input_produces_no_segments(spark, empty_folder):
    assert queries.borrower_segments(spark, empty_folder).collect() == []
