"""Builders for small test tables. All loans and labels are synthetic."""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendkit.schema import (
    DIMENSION_LINES,
    EXPORT,
    FACT,
    FACT_LINES,
    FEED,
    STAR_TABLES,
    Table,
)

TABLES = {
    table.name: table
    for table in (*STAR_TABLES, FEED, EXPORT, FACT_LINES, DIMENSION_LINES)
}

JANUARY = 20230101
FEBRUARY = 20230201
APRIL = 20230401
JULY = 20230701
OCTOBER = 20231001
A1, A2, B1, C1, E1, G5 = 11, 12, 21, 31, 51, 75
CAR, TUITION, CAFE = 1, 2, 3
RENT, OWN, MORTGAGE, FAMILY = 1, 2, 3, 4
CURRENT, LATE, GRACE = 1, 2, 3
UNKNOWN_KEY = 999

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def make_month_row(key: int) -> tuple:
    day = date(key // 10_000, key // 100 % 100, 1)
    quarter = (day.month + 2) // 3
    return key, day, day.year, quarter, f"{day.year}Q{quarter}", day.month, f"{day:%b}"


def make_grade_row(key: int) -> tuple:
    letter = "ABCDEFG"[key // 10 - 1]
    return key, f"{letter}{key % 10}", letter, key // 10


DIMENSION_ROWS = {
    "dim_date": [
        make_month_row(key) for key in (JANUARY, FEBRUARY, APRIL, JULY, OCTOBER)
    ],
    "dim_grade": [make_grade_row(key) for key in (A1, A2, B1, C1, E1, G5)],
    "dim_purpose": [(CAR, "Car"), (TUITION, "Tuition, Books"), (CAFE, "Café")],
    "dim_ownership": [
        (RENT, "Rent"),
        (OWN, "Own"),
        (MORTGAGE, "Mortgage"),
        (FAMILY, "Family"),
    ],
    "dim_status": [
        (CURRENT, "Current", 0, "Good Standing"),
        (LATE, "Late", 1, "At Risk"),
        (GRACE, "Grace Window", 1, "At Risk"),
    ],
}

DEFAULT_LOAN = {
    "loan_id": 1,
    "date_key": JANUARY,
    "grade_key": A1,
    "purpose_key": CAR,
    "ownership_key": RENT,
    "status_key": CURRENT,
    "term_months": 36,
    "term_label": "36 months",
    "loan_amnt": 10_000,
    "int_rate": 10,
    "installment": Decimal("322.67"),
    "emp_length": "3 years",
    "emp_length_num": 3,
    "annual_inc": 40_000,
    "annual_inc_capped": 40_000,
    "annual_inc_flagged": 0,
    "dti": 15,
    "dti_band": "Medium (10–20)",
    "out_prncp": 7_500,
    "total_pymnt": 3_000,
    "total_rec_prncp": 2_500,
    "total_rec_int": 500,
    "recoveries": 0,
    "collection_recovery_fee": 0,
    "delinq_2yrs": 0,
    "revol_util": 50,
    "total_acc": 12,
    "loan_to_income_pct": 25,
    "repayment_progress_pct": 25,
    "income_band": "30–50K",
    "loan_size_band": "Large (10–20K)",
}


def loans(*overrides: dict) -> list[dict]:
    """Build one loan per dict of overrides to ``DEFAULT_LOAN``, with IDs starting at 1."""
    return [
        {**DEFAULT_LOAN, "loan_id": n, **override}
        for n, override in enumerate(overrides, 1)
    ]


def delivery(
    feed_id: int, loan_id: int | None, day: float | None = 0, **overrides
) -> dict:
    """Build a feed row extracted ``day`` days after ``NEW_YEAR`` and received an hour later."""
    timestamp = NEW_YEAR + timedelta(days=day or 0)
    return {
        **DEFAULT_LOAN,
        "feed_id": feed_id,
        "loan_id": loan_id,
        "extracted_at": None if day is None else timestamp,
        "received_at": timestamp + timedelta(hours=1),
        **overrides,
    }


def export_rows(*overrides: dict) -> list[dict]:
    """Build one export row per dict of overrides to a valid default row, numbered from 1."""
    defaults = {
        "issue_date": date(2023, 1, 17),
        "sub_grade": "A1",
        "purpose": "Car",
        "home_ownership": "Rent",
        "loan_status": "Current",
        "officer_note": None,
    }
    return loans(
        *(
            {**defaults, "row_no": n, **override}
            for n, override in enumerate(overrides, 1)
        )
    )


def format_csv_line(values, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_fact_csv_lines(
    rows: list[dict], columns=FACT.columns, quoting=csv.QUOTE_MINIMAL
) -> list[str]:
    """Format the loans as CSV lines, starting with a header."""
    records = [columns, *([row.get(name) for name in columns] for row in rows)]
    return [format_csv_line(record, quoting) for record in records]


def make_dimension_files() -> dict[str, list[str]]:
    return {
        f"{name}.csv": [format_csv_line(row) for row in [TABLES[name].columns, *rows]]
        for name, rows in DIMENSION_ROWS.items()
    }


def files_to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Flatten files into (file name, line number, text) rows."""
    return [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def write_csv_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def write_tables(folder: Path, files: int = 1, **tables) -> str:
    """Write each table's rows, given as dicts or tuples, across ``files`` Parquet files."""
    for name, rows in {**DIMENSION_ROWS, **tables}.items():
        for part in range(files):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet(path, TABLES[name], rows[part::files])
    return str(folder)


def write_parquet(path: Path, table: Table, rows) -> None:
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    columns = {
        field.name: _to_arrow_array(
            [record[field.name] for record in records], field.type
        )
        for field in table.fields
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_arrow_array(values: list, sql_type: str) -> pa.Array:
    if sql_type in _ARROW_TYPES:
        return pa.array(values, _ARROW_TYPES[sql_type])
    precision, scale = map(
        int, sql_type.removeprefix("decimal(").removesuffix(")").split(",")
    )
    decimals = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(decimals, pa.decimal128(precision, scale))
