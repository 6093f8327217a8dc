"""Tests for reading CSV lines and files. Malformed lines and edge-case values are synthetic."""

import csv
import gzip
from decimal import Decimal
from random import Random

import pytest

from lendkit import read_star
from lendkit.plans.refresh import full_refresh
from lendkit.quality.delivery_checks import column_violations, duplicate_keys
from lendkit.schema import FACT, FACT_LINES, STAR_TABLES
from lendkit.sources.csv_files import open_delivery, write_star_csv
from lendkit.sources.csv_parsing import parse_lines, reject_reason, parse_typed_rows
from tests.builders import (
    UNKNOWN_KEY,
    format_csv_line,
    make_dimension_files,
    make_fact_csv_lines,
    files_to_line_rows,
    loans,
    write_csv_files,
)
from tests.comparing import settings, sorted_rows


@pytest.fixture
def make_lines(make_warehouse):
    return lambda files: make_warehouse(fact_csv_lines=files_to_line_rows(files)).read(
        FACT_LINES
    )


@pytest.mark.parametrize(
    ("column", "expected"),
    [
        (
            "int_rate",
            {" 1.005 ": "1.01", "-1.005": "-1.01", "+.5": "0.50", "999.994": "999.99"},
        ),
        (
            "int_rate",
            dict.fromkeys(["999.995", "1e2", "12.50%", "1,5", "-", "null", " NA", "٣"]),
        ),
        (
            "term_months",
            {"3.0": "3", "-128": "-128", "007.": "7", "3.5": None, "128": None},
        ),
        ("loan_id", {str(2**63 - 1): str(2**63 - 1), str(2**63): None, "LN-7": None}),
    ],
)
def test_parses_valid_numbers_and_counts_invalid_values(make_lines, column, expected):
    lines_df = make_lines(
        {"a.csv": make_fact_csv_lines(loans(*({column: text} for text in expected)))}
    )
    assert sorted_rows(
        parse_typed_rows(lines_df, FACT), "line_no", column, "bad_values"
    ) == [
        (line_no, value and Decimal(value), int(value is None))
        for line_no, value in enumerate(expected.values(), 2)
    ]


def test_maps_columns_using_each_file_header(make_lines):
    lines_df = make_lines(
        {
            "a.csv": ["loan_id,term_label,dti", '1," say ""hi"", ok ",NA'],
            "b.csv": ['remark,"dti",loan_id', "", 'x,"2.5","2"', 'x,"N/A",3'],
        }
    )
    assert sorted_rows(
        parse_typed_rows(lines_df, FACT), "loan_id", "term_label", "dti", "bad_values"
    ) == [
        (1, ' say "hi", ok ', None, 0),
        (2, None, Decimal("2.5"), 0),
        (3, None, None, 0),
    ]


def test_flags_invalid_quoting_wrong_field_count_or_missing_header_as_malformed(
    make_lines,
):
    malformed_lines = [
        "1",
        "1,a,b",
        '1,"open',
        '1,mid"dle',
        '1,"a"b',
        '1, "a"',
        "1,a\rb",
    ]
    lines_df = make_lines(
        {
            "a.csv": ["loan_id,term_label", *malformed_lines],
            "blank_header.csv": ["", "1,a"],
            "broken_header.csv": ['loan_id,"term_label', "1,a"],
        }
    )
    typed_df = parse_typed_rows(lines_df, FACT)
    actual = sorted_rows(typed_df, "malformed", "loan_id", "term_label", "bad_values")
    assert actual == [(True, None, None, 0)] * (len(malformed_lines) + 2)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_python_csv_writer_output_round_trips(make_lines, quoting):
    rng = Random(0)
    columns = ["term_label", "emp_length", "dti_band"]
    rows = [
        ["".join(rng.choices('",, \\é𝒳a', k=rng.randrange(6))) for _ in columns]
        for _ in range(1000)
    ]
    lines_df = make_lines(
        {"a.csv": [format_csv_line(fields, quoting) for fields in [columns, *rows]]}
    )
    assert sorted_rows(parse_typed_rows(lines_df, FACT), "line_no", *columns) == [
        (line_no, *(text or None for text in fields))
        for line_no, fields in enumerate(rows, 2)
    ]


def test_large_quoted_field_is_not_truncated(make_lines):
    text = 'a,"b" é' * 100_000
    invalid_number = "1" * 100_000 + "x"
    lines_df = make_lines(
        {
            "a.csv": make_fact_csv_lines(
                loans({"term_label": text, "dti": invalid_number})
            )
        }
    )
    assert sorted_rows(
        parse_typed_rows(lines_df, FACT), "term_label", "bad_values"
    ) == [(text, 1)]


def test_each_violation_is_reported_and_counted_once(make_lines):
    invalid_row = {
        "loan_id": None,
        "term_label": "x" * 13,
        "int_rate": 1000,
        "revol_util": "high",
    }
    valid_row = {"emp_length": None, "term_label": "é" * 12}
    lines_df = make_lines(
        {"a.csv": [*make_fact_csv_lines(loans(invalid_row, valid_row)), "cut short"]}
    )
    reasons_df = parse_lines(lines_df, FACT.fields).select(
        "line_no", reject_reason(FACT).alias("reason")
    )
    expected_reason = "loan_id: missing; term_label: too long; int_rate: out of range; revol_util: wrong type"
    assert sorted_rows(reasons_df) == [
        (2, expected_reason),
        (3, None),
        (4, "malformed line"),
    ]
    assert [
        row for row in sorted_rows(column_violations(lines_df, FACT)) if any(row[2:])
    ] == [
        ("int_rate", 2, 0, 0, 1, 0),
        ("loan_id", 2, 1, 0, 0, 0),
        ("revol_util", 2, 0, 1, 0, 0),
        ("term_label", 2, 0, 0, 0, 1),
    ]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "fact_loans_1.csv": [
            "loan_id",
            *(f"line {n}" if n % 7 else "" for n in range(3000)),
        ],
        "fact_loans 2+3%é.csv": ["only"],
    }
    folder = write_csv_files(
        tmp_path / "a b+c%é", {**files, "notes.csv": ["not a table"]}
    )
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}),
        open_delivery(spark, folder, required=[FACT]) as delivery,
    ):
        assert sorted_rows(delivery.fact_lines) == sorted(files_to_line_rows(files))


def test_supports_bom_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "fact_loans_1.csv").write_bytes("﻿loan_id\r\n7\r\n".encode())
    (tmp_path / "fact_loans_2.csv.gz").write_bytes(gzip.compress(b"dti,loan_id\n1, 7 "))
    with open_delivery(spark, str(tmp_path), required=[FACT]) as delivery:
        duplicates = sorted_rows(duplicate_keys(delivery))
    assert duplicates == [("fact_loans", "loan_id", "7", 2, "fact_loans_1.csv", 2)]


def test_missing_required_file_raises_error(spark, tmp_path):
    folder = write_csv_files(tmp_path, make_dimension_files())
    with (
        pytest.raises(FileNotFoundError, match="fact_loans"),
        open_delivery(spark, folder),
    ):
        pass


def test_star_schema_round_trips_through_csv(spark, make_star, tmp_path, target):
    star = make_star(
        loans(
            {
                "term_label": " 36 months ",
                "dti_band": 'Low (0â€"10)',
                "income_band": "a,\\b",
            },
            {
                "emp_length": None,
                "revol_util": None,
                "grade_key": UNKNOWN_KEY,
                "dti": "-0.01",
            },
            {"loan_id": 2**62, "annual_inc": "9999999999.99"},
        )
    )
    write_star_csv(star, str(tmp_path / "csv"))
    with open_delivery(spark, str(tmp_path / "csv")) as delivery:
        full_refresh(delivery, target)
    loaded_star = read_star(spark, target.root)
    for table in STAR_TABLES:
        assert sorted_rows(loaded_star.table(table)) == sorted_rows(star.table(table))


def test_minimal_and_full_quoting_parse_identically(make_lines):
    rows = loans({}, {"emp_length": None, "dti": "x"})
    quote_minimal_rows, quote_all_rows = (
        sorted_rows(
            parse_typed_rows(
                make_lines({"a.csv": make_fact_csv_lines(rows, quoting=quoting)}), FACT
            )
        )
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    )
    assert quote_minimal_rows == quote_all_rows
