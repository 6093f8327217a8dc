from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date
from decimal import Decimal

from lendkit import Warehouse
from lendkit.functions.bands import DTI_BANDS
from lendkit.plans import queries
from lendkit.plans.build import build_star
from lendkit.plans.dimensions import extend_dimensions
from lendkit.quality.star_checks import audit_derived_columns, find_orphan_keys
from lendkit.schema import DATE, EXPORT, FACT, GRADE, PURPOSE, STAR_TABLES, STATUS
from tests.builders import DEFAULT_LOAN, export_rows
from tests.comparing import sorted_rows, collect_as_dict


def test_build_derives_all_columns_and_records_reject_reasons(make_export, target):
    export_df = make_export(
        {},
        {
            "sub_grade": " b2 ",
            "purpose": " boat",
            "loan_status": "Late",
            "annual_inc": 900_000,
        },
        {"loan_id": 2, "purpose": "Only In A Repeat"},
        {"loan_id": 5, "sub_grade": "H2"},
        {"purpose": "BOAT", "emp_length": " "},
        {"purpose": "  "},
        {"loan_amnt": 0},
        {"term_label": "360 months"},
        {"home_ownership": "x" * 21},
    )
    star = build_star(export_df, target, cap_percentile=50)

    first, second, fifth = (
        row.asDict() for row in star.fact.orderBy("loan_id").collect()
    )
    assert first == DEFAULT_LOAN | {"grade_key": 1, "purpose_key": 2}
    assert (second["annual_inc_capped"], second["annual_inc_flagged"]) == (40_000, 1)
    assert (second["income_band"], second["loan_to_income_pct"]) == ("Over 100K", 25)
    assert (fifth["purpose_key"], fifth["emp_length"], fifth["emp_length_num"]) == (
        1,
        None,
        None,
    )

    january_row = (20230101, date(2023, 1, 1), 2023, 1, "2023Q1", 1, "Jan")
    assert sorted_rows(star.table(DATE)) == [january_row]
    assert sorted_rows(star.table(GRADE)) == [(1, "A1", "A", 1), (2, "B2", "B", 2)]
    assert sorted_rows(star.table(PURPOSE)) == [(1, "boat"), (2, "Car")]
    assert sorted_rows(star.table(STATUS)) == [
        (1, "Current", 0, "Good Standing"),
        (2, "Late", 1, "At Risk"),
    ]
    assert collect_as_dict(
        target.read("rejected_export_rows"), "row_no", "reject_reason"
    ) == {
        4: "sub_grade: not A1 to G5",
        6: "purpose: missing",
        7: "loan_amnt: not positive",
        8: "term_label: no usable number of months",
        9: "home_ownership: too long",
    }


def test_rebuild_overwrites_star_schema_with_valid_tables(
    spark, awkward_folder, make_export, target
):
    build_star(make_export({"purpose": "From The First Build"}), target)
    star = build_star(Warehouse(spark, awkward_folder).read(EXPORT), target)
    assert star.fact.count() == star.detail().count() > 20
    assert star.table(PURPOSE).where("purpose LIKE 'From%'").isEmpty()
    assert (
        find_orphan_keys(star).isEmpty() and audit_derived_columns(star.fact).isEmpty()
    )
    for table in STAR_TABLES:
        assert target.read(table.name).dtypes == [
            (f.name, f.type) for f in table.fields
        ]


def test_extend_dimensions_preserves_keys_and_is_idempotent(make_warehouse):
    rows = export_rows(
        {"purpose": "Zoo", "loan_status": "Holiday"},
        {"purpose": " CAFÉ "},
        {"purpose": "Cafe"},
        {"purpose": "zoo"},
    )
    warehouse = make_warehouse(loan_export=rows, dim_status=[])
    for expected_new_count in (4, 0):
        members_df = extend_dimensions(
            warehouse.star(), warehouse.read(EXPORT), warehouse
        )
        assert members_df.where("is_new").count() == expected_new_count
        assert sorted_rows(warehouse.read(PURPOSE))[2:] == [
            (3, "Café"),
            (4, "Zoo"),
            (5, "Cafe"),
        ]
        assert sorted_rows(warehouse.read(STATUS)) == [
            (1, "Holiday", 1, "At Risk"),
            (2, "Current", 0, "Good Standing"),
        ]
    assert not warehouse.holds(FACT.name)


def test_approx_income_cap_is_observed_value_near_percentile(spark, make_warehouse):
    incomes = [Decimal(n * n % 99_999_989) / 100 for n in range(60_000)]
    rows = export_rows(*({"annual_inc": income} for income in [*incomes, None]))
    result = sorted_rows(
        queries.approx_income_cap(spark, make_warehouse(loan_export=rows).root)
    )
    cap = result[0][2]
    sorted_incomes = sorted(incomes)
    assert cap in incomes
    assert bisect_left(sorted_incomes, cap) <= 0.9905 * len(incomes)
    assert bisect_right(sorted_incomes, cap) >= 0.9895 * len(incomes)
    assert [row[1:] for row in result] == [
        *((income, cap, min(income, cap), int(income > cap)) for income in incomes),
        (None, cap, None, None),
    ]


def test_income_cap_is_null_when_all_incomes_are_null(spark, make_warehouse):
    folder = make_warehouse(loan_export=export_rows({"annual_inc": None})).root
    assert sorted_rows(queries.approx_income_cap(spark, folder)) == [
        (1, None, None, None, None)
    ]


def test_build_accepts_custom_good_statuses_and_band_boundaries(make_export, target):
    export_df = make_export(
        {"dti": 14}, {"loan_status": "fully PAID"}, {"loan_status": "Late"}
    )
    custom_bands = replace(DTI_BANDS, cuts=(15,), labels=("Light", "Heavy"))
    star = build_star(
        export_df, target, good_statuses=["Current", "Fully Paid"], bands=[custom_bands]
    )
    assert sorted_rows(
        star.detail(), "loan_id", "is_risk", "dti_band", "income_band"
    ) == [
        (1, 0, "Light", "30–50K"),
        (2, 0, "Heavy", "30–50K"),
        (3, 1, "Heavy", "30–50K"),
    ]
