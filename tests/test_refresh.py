"""Test loading the star schema from CSV files. The invalid lines are synthetic test data."""

import bz2

import pytest

from lendkit import Warehouse
from lendkit.plans.refresh import create_tables
from lendkit.plans.setup import set_up_warehouse, verify_load
from lendkit.quality.star_checks import table_row_counts
from lendkit.schema import FACT, PURPOSE, STAR_TABLES
from tests.builders import (
    LATE,
    UNKNOWN_KEY,
    make_dimension_files,
    make_fact_csv_lines,
    loans,
    write_csv_files,
)
from tests.comparing import rows_of, sorted_rows, collect_as_dict


@pytest.fixture
def delivery_folder(tmp_path):
    files = make_dimension_files()
    files["dim_purpose.csv"] += ["1,Repeated Key", "4,CAR", "5,"]
    files["fact_loans_2.csv"] = make_fact_csv_lines(
        loans({"loan_amnt": 1}, {"loan_amnt": 2})
    )
    first_file_rows = loans(
        {"status_key": LATE}, {"dti": "?"}, {"grade_key": UNKNOWN_KEY}
    )
    files["fact_loans_1.csv"] = [
        *make_fact_csv_lines(first_file_rows, sorted(FACT.columns)),
        "",
        "cut,short",
    ]
    return write_csv_files(tmp_path / "delivery", files)


def test_create_tables_applies_schema_and_truncates_only_on_replace(make_warehouse):
    warehouse = make_warehouse()
    create_tables(warehouse)
    assert rows_of(table_row_counts(warehouse.star())) == [(0, 5, 6, 3, 4, 3)]
    create_tables(warehouse, replace=True)
    assert rows_of(table_row_counts(warehouse.star())) == [(0,) * 6]
    for table in STAR_TABLES:
        assert warehouse.read(table.name).dtypes == [
            (f.name, f.type) for f in table.fields
        ]


def test_setup_loads_first_valid_row_per_key_and_reconciles_counts(
    spark, delivery_folder, target
):
    grade_summary = set_up_warehouse(spark, delivery_folder, target.root)
    assert rows_of(grade_summary) == [("A", 1, 2, 1, 10_002, 1_000)]
    assert spark.table("vw_loan_detail").count() == 2

    warehouse = Warehouse(spark, target.root)
    assert collect_as_dict(warehouse.read(FACT), "loan_id", "loan_amnt") == {
        1: 10_000,
        2: 2,
        3: 10_000,
    }
    assert sorted_rows(warehouse.read(PURPOSE)) == [
        (1, "Car"),
        (2, "Tuition, Books"),
        (3, "Café"),
    ]
    report = sorted_rows(warehouse.read("load_report"))
    assert {("dim_purpose", 6, 1, 2, 3), ("fact_loans", 6, 2, 1, 3)} < set(report)
    assert sorted_rows(
        warehouse.read("rejected_lines"), "file_name", "line_no", "reject_reason"
    ) == [
        ("dim_purpose.csv", 7, "purpose: missing"),
        ("fact_loans_1.csv", 3, "dti: wrong type"),
        ("fact_loans_1.csv", 6, "malformed line"),
    ]
    assert rows_of(
        warehouse.read("load_check"), "total_loans", "at_risk", "interest_earned"
    ) == [(3, 1, 1_500)]

    warehouse.replace(FACT.name, warehouse.read(FACT).limit(1))
    with pytest.raises(RuntimeError, match="recorded"):
        verify_load(warehouse)


def test_interrupted_load_leaves_tables_unchanged_and_rerun_succeeds(
    spark, delivery_folder, make_warehouse, stop_after_writing
):
    root = make_warehouse(fact_loans=loans({}), dim_purpose=[(9, "Old")]).root
    with stop_after_writing(FACT.name), pytest.raises(InterruptedError):
        set_up_warehouse(spark, delivery_folder, root)
    assert rows_of(table_row_counts(Warehouse(spark, root).star())) == [
        (1, 5, 6, 1, 4, 3)
    ]

    set_up_warehouse(spark, delivery_folder, root)
    assert rows_of(table_row_counts(Warehouse(spark, root).star())) == [
        (3, 5, 6, 3, 4, 3)
    ]


TWO_LOANS_CSV = "\n".join(make_fact_csv_lines(loans({}, {}))).encode()


@pytest.mark.parametrize(
    "fact_files",
    [
        {"fact_loans.CSV": TWO_LOANS_CSV},
        {"fact_loans.parquet": b"PAR1"},
        {"fact_loans_1.csv": TWO_LOANS_CSV, "Fact_Loans_2.csv": TWO_LOANS_CSV},
        {"fact_loans_1.csv": TWO_LOANS_CSV, "fact_loans_2.csv.xz": b"?"},
        {"fact_loans.csv": TWO_LOANS_CSV, "dim_grade_2.csv": b"grade_key"},
        {"fact_loans.csv": b""},
        {"fact_loans.csv": TWO_LOANS_CSV.partition(b"\n")[2]},
    ],
    ids=[
        "capitals",
        "parquet",
        "misnamed",
        "unknown_packing",
        "extra_part",
        "empty",
        "no_header",
    ],
)
def test_invalid_input_file_fails_load_and_preserves_existing_data(
    spark, make_warehouse, tmp_path, fact_files
):
    root = make_warehouse(fact_loans=loans({})).root
    for name, content in fact_files.items():
        (tmp_path / name).write_bytes(content)
    with pytest.raises(
        (ValueError, FileNotFoundError), match="can't be loaded|with a header"
    ):
        set_up_warehouse(spark, write_csv_files(tmp_path, make_dimension_files()), root)
    assert Warehouse(spark, root).read(FACT).count() == 1


def test_loads_all_rows_from_bzip2_file(spark, tmp_path, target):
    folder = write_csv_files(tmp_path / "delivery", make_dimension_files())
    (tmp_path / "delivery" / "fact_loans.csv.bz2").write_bytes(
        bz2.compress(TWO_LOANS_CSV)
    )
    assert set_up_warehouse(spark, folder, target.root).first().loan_count == 2
