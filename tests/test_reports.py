"""Tests for report results against hand-computed values, sort order and execution plans."""

import re
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from lendkit import read_star
from lendkit.catalog import get_package_queries
from lendkit.operators import joins
from lendkit.reports import borrowers, crosscheck, pack, repayment, risk
from tests.builders import A1, B1, JANUARY, JULY, LATE, OCTOBER, UNKNOWN_KEY, loans
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    rows_of,
    settings,
    sorted_rows,
    collect_as_dict,
)

AT_RISK = {"status_key": LATE}


def test_report_drops_only_loans_unmatched_in_joined_dimensions(make_star):
    star = make_star(
        loans({}, {"purpose_key": UNKNOWN_KEY}, {"status_key": UNKNOWN_KEY})
    )
    assert repayment.repayment_by_grade(star).first().loan_count == 3
    assert risk.risk_by_grade(star).first().loan_count == 2
    assert risk.risk_by_purpose(star).first().loan_count == 1
    assert rows_of(star.detail(), "loan_id") == [(1,)]


def test_mean_is_rounded_once(make_star):
    midpoint_loans = [{"int_rate": "1.00"}, {"int_rate": "1.01"}]
    rates = ["0.01"] * 10_000 + ["0.00"] * 10_001
    below_midpoint_loans = [{"grade_key": B1, "int_rate": rate} for rate in rates]
    report_df = risk.risk_by_grade(
        make_star(loans(*midpoint_loans, *below_midpoint_loans))
    )
    assert collect_as_dict(report_df, "grade", "avg_int_rate") == {
        "A": Decimal("1.01"),
        "B": 0,
    }


def test_crosstab_distinguishes_empty_cells_from_zero_risk(make_star):
    star = make_star(
        loans(
            {},
            {"dti_band": "High (20–30)", **AT_RISK},
            {"dti_band": "Low (0-10)", **AT_RISK},
        )
    )
    assert rows_of(risk.grade_dti_crosstab(star)) == [("A", None, 0, 100, None)]


def test_rate_spread_is_computed_before_rounding(make_star):
    performing_loans = [{"int_rate": rate} for rate in ("1.00", "1.00", "1.01")]
    at_risk_loans = [{"int_rate": rate, **AT_RISK} for rate in ("1.00", "1.01")]
    report_df = risk.rate_spread_by_grade(
        make_star(loans(*performing_loans, *at_risk_loans, {"grade_key": B1}))
    )
    assert rows_of(report_df) == [("A", 1, Decimal("1.01"), 0), ("B", 10, None, None)]


def test_top_risk_loans_breaks_ties_by_lowest_id(make_star):
    star = make_star(loans(*[AT_RISK] * 11, {"int_rate": 30}, {"dti": 999, **AT_RISK}))
    assert rows_of(risk.top_risk_loans(star, 4), "loan_id") == [(13,), (1,), (2,), (3,)]


def test_alert_requires_drop_exceeding_threshold_and_skips_empty_quarters(make_star):
    payments = {JANUARY: 100_000, JULY: 80_000, OCTOBER: "63999.99"}
    star = make_star(
        loans(*({"date_key": k, "total_pymnt": v} for k, v in payments.items()))
    )
    overall_df = repayment.quarterly_payment_drop_alert(star).where("grade IS NULL")
    assert sorted_rows(overall_df, "quarter_num", "change_pct", "alert") == [
        (1, None, False),
        (3, -20, False),
        (4, -20, True),
    ]


def make_label_sort_key(*labels: str):
    return lambda row: labels.index(row[0]) if row[0] in labels else len(labels)


REPORT_SORT_KEYS = {
    risk.risk_by_grade: lambda row: row.grade_num,
    risk.grade_risk: lambda row: row.grade,
    risk.risk_by_purpose: lambda row: -row.loan_count,
    risk.purpose_risk_ranking: lambda row: -row.at_risk_pct,
    risk.risk_by_dti: lambda row: row.sort_order,
    risk.dti_risk_profile: make_label_sort_key(
        "Low (0–10)", "Medium (10–20)", "High (20–30)", "Very High (30+)"
    ),
    risk.grade_dti_crosstab: lambda row: row.grade,
    risk.status_breakdown: lambda row: (-row.is_risk, -row.loan_count),
    risk.ownership_risk: lambda row: -row.at_risk_pct,
    risk.delinquency_risk: lambda row: row.delinq_bucket,
    risk.rate_spread_by_grade: lambda row: row.grade,
    borrowers.borrower_profile: lambda row: (row.sort_order, row.home_ownership),
    borrowers.income_distribution: make_label_sort_key(
        "Under 30K", "30–50K", "50–75K", "75–100K"
    ),
    borrowers.ownership_breakdown: lambda row: -row.borrower_count,
    borrowers.employment_distribution: lambda row: (row[1] is not None, row[1]),
    borrowers.purpose_volume: lambda row: -row.loan_count,
    borrowers.loan_size_distribution: make_label_sort_key(
        "Small (<5K)", "Medium (5–10K)", "Large (10–20K)"
    ),
    repayment.repayment_by_grade: lambda row: row.grade_num,
    repayment.interest_by_grade: lambda row: row.grade_num,
    repayment.repayment_by_quarter: lambda row: (row.year, row.quarter_num),
    repayment.quarterly_trend: lambda row: row.quarter_label,
    repayment.progress_distribution: lambda row: row.progress_bucket,
    repayment.yield_by_grade: lambda row: row.grade_num,
}


@pytest.mark.parametrize("report", REPORT_SORT_KEYS, ids=lambda report: report.__name__)
def test_report_rows_are_sorted(spark, sample_folder, report):
    sort_keys = [
        REPORT_SORT_KEYS[report](row)
        for row in report(read_star(spark, sample_folder)).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_approx_quartiles_are_within_rank_error_bound_per_group(make_star):
    groups = {
        ("A", "2023Q1"): (A1, JANUARY),
        ("A", "2023Q3"): (A1, JULY),
        ("B", "2023Q1"): (B1, JANUARY),
    }
    incomes_by_group = {
        group: sorted(n * n % modulus for n in range(size))
        for group, size, modulus in zip(
            groups, [40_000, 5_000, 3], [240_007, 90_001, 7]
        )
    }
    loan_rows = [
        {"grade_key": grade_key, "date_key": date_key, "annual_inc_capped": income}
        for group, (grade_key, date_key) in groups.items()
        for income in incomes_by_group[group]
    ]
    loan_rows.sort(key=lambda loan: loan["annual_inc_capped"] % 101)
    results = borrowers.approx_income_quantiles(make_star(loans(*loan_rows))).collect()
    assert len(results) == len(groups)
    for result in results:
        incomes = incomes_by_group[result.grade, result.issue_quarter]
        assert result.borrower_count == len(incomes)
        for column, quantile in borrowers.QUARTILES.items():
            assert bisect_left(incomes, result[column]) <= (quantile + 0.001) * len(
                incomes
            )
            assert bisect_right(incomes, result[column]) >= (quantile - 0.001) * len(
                incomes
            )


def test_report_pack_matches_standalone_reports(spark, awkward_folder, target):
    star = read_star(spark, awkward_folder)
    written_reports = pack.write_report_pack(star, target)
    assert len(written_reports) == 22
    report_fns = vars(risk) | vars(borrowers) | vars(repayment)
    expected = {name: sorted_rows(report_fns[name](star)) for name in written_reports}
    assert {
        name: sorted_rows(target.read(name)) for name in written_reports
    } == expected
    counts_df = pack.combine_reports(written_reports).groupBy("report").count()
    assert collect_as_dict(counts_df, "report", "count") == {
        n: len(rows) for n, rows in expected.items()
    }


def test_rollup_rejects_missing_columns(make_star):
    rollup = make_star(loans({}, AT_RISK)).rollup(["grade"], ["loan_amnt"])
    assert rollup.where(col("is_risk") == 1).totals("grade").first().loan_amnt == 10_000
    with pytest.raises(ValueError, match="purpose"):
        rollup.rollup(["purpose"], ["loan_amnt"])


@pytest.mark.parametrize(
    "name", sorted(set(get_package_queries("reports")) - {"analysis_report_pack"})
)
def test_report_avoids_shuffle_joins(spark, sample_folder, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            get_package_queries("reports")[name](spark, sample_folder)
        )
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian|Python", plan
    )


def test_report_prunes_unused_columns(spark, sample_folder):
    plan = get_physical_plan(risk.risk_by_dti(read_star(spark, sample_folder)))
    assert (
        "ReadSchema: struct<status_key:bigint,dti:decimal(6,2),dti_band:string>" in plan
    )
    assert plan.count("fact_loans") == 1


def test_large_dimension_is_not_broadcast(spark, awkward_folder, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = risk.risk_by_grade(read_star(spark, awkward_folder))
        assert "Broadcast" not in get_physical_plan(report_df)
        assert_matches_sql(report_df, awkward_folder, crosscheck.RISK_BY_GRADE)
