"""Test data quality checks and repairs. The mojibake labels are synthetic test data."""

import pytest
from pyspark.sql.functions import col

from lendkit import Warehouse
from lendkit.quality import queries, repair, star_checks
from lendkit.reports.risk import portfolio_kpis
from lendkit.schema import EXPORT, FACT, STATUS, VERSIONED_FACT
from tests.builders import GRACE, LATE, UNKNOWN_KEY, loans
from tests.comparing import run_duckdb_query, get_physical_plan, rows_of, sorted_rows

MOJIBAKE_LABELS = {
    "dti_band": 'Medium (10â€"20)',
    "income_band": "30â€“50K",
    "loan_size_band": 'â€"',
}


def test_repair_updates_only_targeted_labels_and_is_idempotent(make_warehouse):
    warehouse = make_warehouse(
        fact_loans=loans(MOJIBAKE_LABELS, {"loan_size_band": 'â€"'})
    )
    source = warehouse.read(FACT)
    repaired = repair.repair_band_labels(warehouse, warehouse, dash="–")
    assert sorted_rows(repaired, "loan_id", "changed") == [(1, True), (2, False)]
    repaired_row, unchanged_row = sorted_rows(repaired, *FACT.columns[1:])
    assert repaired_row == unchanged_row
    assert source.where("loan_id = 1").first().dti_band == MOJIBAKE_LABELS["dti_band"]

    counts = warehouse.read("label_counts").where("column_name = 'income_band'")
    assert sorted_rows(counts, "stage", "label", "loan_count") == [
        ("after", "30–50K", 2),
        ("before", "30â€“50K", 1),
        ("before", "30–50K", 1),
    ]
    rerun_df = repair.repair_band_labels(warehouse, warehouse, dash="–")
    assert rerun_df.where("changed").isEmpty()


def test_repair_is_not_published_on_row_count_mismatch(
    make_warehouse, target, monkeypatch
):
    original_write = repair._write_updated
    monkeypatch.setattr(
        repair,
        "_write_updated",
        lambda fact, *args: original_write(fact.limit(1), *args),
    )
    with pytest.raises(RuntimeError, match="read 2 loans but wrote 1"):
        repair.repair_band_labels(make_warehouse(fact_loans=loans({}, {})), target)
    assert not target.holds(FACT.name)


def test_remap_skips_loans_missing_from_detail_view(make_warehouse, target):
    source = make_warehouse(
        fact_loans=loans({}, {"purpose_key": UNKNOWN_KEY}, {"emp_length": None})
    )
    updated = repair.remap_labels_in_detail(
        source, target, "emp_length", {"3 years": "3 yrs"}
    )
    assert sorted_rows(updated, "loan_id", "emp_length", "changed") == [
        (1, "3 yrs", True),
        (2, "3 years", False),
        (3, None, False),
    ]
    assert updated.columns == [*VERSIONED_FACT.columns, "changed"]


@pytest.mark.parametrize(("above", "expected"), [(1, [15, 7, 15]), (3, [15, 15, 15])])
def test_update_first_match_updates_lowest_matching_id_if_any(
    make_warehouse, target, above, expected
):
    source = make_warehouse(fact_loans=loans({}, {}, {})[::-1])
    updated = repair.update_first_match(
        source, target, col("loan_id") > above, {"dti": 7}
    )
    assert [dti for _, dti in sorted_rows(updated, "loan_id", "dti")] == expected
    assert updated.drop("changed").dtypes == source.read(VERSIONED_FACT).dtypes


def test_reports_reflect_reclassified_status_without_rewriting_fact_table(
    make_warehouse,
):
    warehouse = make_warehouse(
        fact_loans=loans({"status_key": GRACE}, {"status_key": LATE})
    )
    fact_path = warehouse.path(FACT.name)
    repair.reclassify_status(
        warehouse.star(), warehouse, " GRACE window ", at_risk=False
    )
    assert sorted_rows(warehouse.read(STATUS))[-1] == (
        GRACE,
        "Grace Window",
        0,
        "Good Standing",
    )
    assert portfolio_kpis(warehouse.star()).first().at_risk_loans == 1
    assert warehouse.path(FACT.name) == fact_path


def test_audit_reports_incorrect_values_and_ignores_mojibake_dashes(make_star):
    inconsistent_loan = {"dti": 30, "loan_to_income_pct": "0.5"}
    star = make_star(
        loans(
            {"dti_band": MOJIBAKE_LABELS["dti_band"], "annual_inc_capped": 0},
            inconsistent_loan,
        )
    )
    assert sorted_rows(star_checks.audit_derived_columns(star.fact)) == [
        (2, "dti_band", "Medium (10–20)", "Very High (30+)"),
        (2, "loan_to_income_pct", "0.50", "25.00"),
    ]


def test_find_loans_pushes_down_filter_and_accepts_prefix_or_exact_match(make_star):
    fact = make_star(loans({}, {"income_band": "3%"})).fact
    prefix_matches = star_checks.find_loans(fact, "income_band", prefix="3%")
    assert "StringStartsWith(income_band,3%)" in get_physical_plan(prefix_matches)
    assert rows_of(prefix_matches) == [("prefix", 2, "3%")]
    assert rows_of(
        star_checks.find_loans(fact, "income_band", exact="30–50K"), "loan_id"
    ) == [(1,)]


def check_cardinalities(spark, folder):
    count_exprs = ", ".join(
        f"[count({name}), count(DISTINCT {name})]" for name in EXPORT.columns
    )
    (exact_counts,) = run_duckdb_query(
        folder, f"SELECT {count_exprs} FROM loan_export"
    ).to_pylist()
    row_count = Warehouse(spark, folder).read(EXPORT).count()
    assert rows_of(queries.approx_column_cardinality(spark, folder)) == [
        (
            name,
            row_count,
            row_count - non_null_count,
            pytest.approx(distinct_count, rel=0.03),
        )
        for name, (non_null_count, distinct_count) in zip(
            EXPORT.columns, exact_counts.values()
        )
    ]


def test_approx_cardinality_is_within_tolerance_on_small_tables(spark, any_folder):
    check_cardinalities(spark, any_folder)


def test_approx_cardinality_is_within_tolerance_on_large_table(spark, samples):
    check_cardinalities(spark, str(samples / "sf0.1"))
