import pytest

from lendkit import Warehouse
from lendkit.dashboards import calls, extracts, pages, queries
from tests.builders import B1, E1, JULY, LATE, OWN, TUITION, loans
from tests.comparing import get_physical_plan, rows_of, sorted_rows


@pytest.fixture
def star(make_star):
    return make_star(
        loans(
            {"ownership_key": OWN},
            {"grade_key": E1, "status_key": LATE},
            {"grade_key": B1},
            {"grade_key": B1, "status_key": LATE, "term_months": 60},
        )
    )


def test_text_filter_is_trimmed_case_insensitive_and_ignored_when_blank(star):
    rollup = calls.risk_rollup(star)
    counts = {
        grade: calls.risk_dashboard(rollup, grade)["kpis"].first().total_loans
        for grade in (None, "", "  ", "E", " e ")
    }
    assert counts == {None: 4, "": 4, "  ": 4, "E": 1, " e ": 1}


def test_unknown_grade_empties_only_grade_filtered_result_sets(star):
    result_sets = calls.risk_dashboard(star, "Z")
    assert rows_of(result_sets["kpis"]) == [(0, None, None, None, None, None)]
    assert rows_of(result_sets["by_grade"]) == []
    assert rows_of(result_sets["by_dti"]) == [("Medium (10–20)", 4, 2, 50)]
    assert rows_of(result_sets["by_purpose"]) == [("Car", 4, 2, 50, 10)]


def test_ownership_filter_applies_to_kpis_but_not_ownership_breakdown(star):
    result_sets = calls.borrower_dashboard(star, "rent")
    assert rows_of(result_sets["kpis"], "total_borrowers", "homeowner_share_pct") == [
        (3, 0)
    ]
    shares = rows_of(result_sets["by_ownership"], "home_ownership", "pct_of_portfolio")
    assert shares == [("Rent", 75), ("Own", 25)]


def test_term_filter_applies_only_to_repayment_kpis(star):
    result_sets = calls.repayment_dashboard(star, "B", 36)
    assert rows_of(result_sets.pop("exposure"), "at_risk_count") == [(1,)]
    originated_totals = {
        name: df.first().total_originated for name, df in result_sets.items()
    }
    assert originated_totals == {
        "kpis": 10_000,
        "by_grade": 20_000,
        "by_quarter": 40_000,
    }


def test_result_sets_do_not_rescan_fact_table(star):
    assert not any(
        "Scan parquet" in get_physical_plan(df)
        for df in calls.risk_dashboard(star).values()
    )


def test_page_returns_cards_when_selection_matches_no_rows(star):
    page_df = pages.page_dataset(star, pages.RISK_PAGE, {"none": {"grade": "Z"}})
    assert sorted_rows(page_df, "visual", "measure", "value") == [
        ("cards", "at_risk_loans", None),
        ("cards", "at_risk_rate", 0),
        ("cards", "avg_interest_rate", None),
        ("cards", "total_loans", None),
    ]


def test_page_supports_filtering_and_grouping_by_numeric_column(make_star):
    star = make_star(
        loans({"int_rate": 5}, {"int_rate": 5}, {"int_rate": 20}, {"int_rate": 8})
    )
    page = (pages.chart("int_rate", "total_loans", "avg_interest_rate"),)
    page_df = pages.page_dataset(
        star, page, {"cheap": {"int_rate": lambda rate: rate < 9}}
    )
    assert sorted_rows(page_df, "category", "measure", "value") == [
        ("5.00", "avg_interest_rate", 5),
        ("5.00", "total_loans", 2),
        ("8.00", "avg_interest_rate", 8),
        ("8.00", "total_loans", 1),
    ]


def test_export_overwrites_previous_extract(spark, star, make_star, target):
    for source in (star, make_star(loans({}))):
        extracts.export_loan_detail(source, target)
        extracts.export_slicer_summary(source, target)
    reopened = Warehouse(spark, target.root)
    assert reopened.read("loan_detail").count() == 1
    assert rows_of(reopened.read("slicer_summary"), "loan_count") == [(1,)] * 16


def test_selection_label_reflects_filter_arguments(spark, make_warehouse):
    folder = make_warehouse(fact_loans=loans({})).root
    for result_df, expected in [
        (queries.risk_dashboard_call(spark, folder, None), ["all"]),
        (queries.borrower_dashboard_call(spark, folder, " "), ["all"]),
        (queries.repayment_dashboard_call(spark, folder, None, None), ["all"]),
        (
            queries.repayment_dashboard_call(spark, folder, " A ", None),
            ["A/all", "all"],
        ),
    ]:
        kpi_rows = result_df.where("result_set = 'kpis'").collect()
        assert sorted(row.selection for row in kpi_rows) == expected


def test_layouts_define_page_titles_and_category_order(spark, make_warehouse):
    loan_rows = loans(
        {"income_band": "Over 100K", "emp_length": "10+ years", "emp_length_num": 10},
        {
            "income_band": "Under 30K",
            "grade_key": E1,
            "purpose_key": TUITION,
            "date_key": JULY,
        },
        {
            "income_band": "30-50K",
            "emp_length": None,
            "emp_length_num": None,
            "ownership_key": OWN,
        },
        *[{"purpose_key": TUITION}] * 2,
    )
    layout = queries.page_layouts(
        spark, make_warehouse(fact_loans=loan_rows).root
    ).collect()

    def get_category_order(page: str, visual: str) -> list[str]:
        visual_rows = [
            x
            for x in layout
            if (x.page, x.selection, x.visual) == (page, "all", visual)
        ]
        return [
            row.category for row in sorted(visual_rows, key=lambda row: row.position)
        ]

    assert get_category_order("borrower", "income_band") == [
        "Under 30K",
        "30–50K",
        "Over 100K",
        "30-50K",
    ]
    assert get_category_order("borrower", "emp_length") == [
        "3 years",
        "10+ years",
        None,
    ]
    assert get_category_order("risk", "purpose") == ["Tuition, Books", "Car"]
    assert get_category_order("repayment", "issue_quarter") == ["2023Q1", "2023Q3"]
    assert {
        (row.selection, row.title) for row in layout if row.page != "repayment"
    } == {
        ("all", "Risk Analysis — All Grades"),
        ("E", "Risk Analysis — E"),
        ("all", "Borrower Profile — All Borrowers"),
        ("Rent", "Borrower Profile — Rent"),
    }


def test_each_chart_category_has_exactly_one_layout_position(spark, any_folder):
    keys = ("selection", "visual", "category")
    layout = rows_of(
        queries.page_layouts(spark, any_folder).where("page = 'borrower'"), *keys
    )
    charts_df = queries.borrower_page_dataset(spark, any_folder).where(
        "visual != 'cards'"
    )
    assert len(set(layout)) == len(layout) and set(rows_of(charts_df, *keys)) <= set(
        layout
    )
