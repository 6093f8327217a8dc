"""Edge-case data for all ten tables: ties, extreme values, nulls, unknown keys and corrupted text.

All data is synthetic, including the deliberately corrupted labels.
"""

import csv
from datetime import date, timedelta
from random import Random

from lendkit.schema import EXPORT, FACT
from tests import builders
from tests.builders import DIMENSION_ROWS, NEW_YEAR, UNKNOWN_KEY


def _with_corrupted_labels(*labels: str) -> list[str]:
    corrupted = [
        label.replace("–", dash) for label in labels for dash in ('â€"', "â€“", "-")
    ]
    return [
        *labels,
        *labels,
        *labels,
        *corrupted,
        "",
        f" {labels[1]}",
        labels[0].upper(),
    ]


# Dimension rows that duplicate or contradict other rows under a different key.
EDGE_CASE_DIMENSION_ROWS = {
    "dim_date": [(7, date(2023, 1, 1), 2022, 4, "2023Q1", 1, "Jan")],
    "dim_grade": [(90, "e1", "e", 5), (91, "B9", "B", 9), (92, "A1", "Z", 1)],
    "dim_purpose": [(-7, " car"), (8, "Car"), (9, "")],
    "dim_ownership": [(8, "RENT"), (9, "Own ")],
    "dim_status": [
        (8, " grace WINDOW", 1, "At Risk"),
        (9, "Doubly Late", 2, "At Risk"),
    ],
}


def _keys(dimension: str) -> list[int]:
    members = DIMENSION_ROWS[dimension] * 8 + EDGE_CASE_DIMENSION_ROWS[dimension] * 2
    return [row[0] for row in members] + [UNKNOWN_KEY, -1]


_MONEY_VALUES = [
    0,
    "0.01",
    "0.50",
    "-12.35",
    "1234.56",
    "2500.00",
    "19999.99",
    "9999999999.99",
]

LOAN_VALUES = {
    "date_key": [key for key in _keys("dim_date") if key != builders.APRIL],
    "grade_key": _keys("dim_grade"),
    "purpose_key": _keys("dim_purpose"),
    "ownership_key": _keys("dim_ownership"),
    "status_key": _keys("dim_status") + [builders.CURRENT] * 60,
    "term_months": [36, 36, 36, 60, 60, 1, 127, 0, -5],
    "term_label": ["36 months", "36 months", " 36 months", "60 months", ""],
    "loan_amnt": [0, "0.50", "-100", "4999.99", 5_000, 10_000, 20_000, "99999999.99"],
    "int_rate": ["1.00", "1.01", "29.99", "29.99", "-0.01", "999.99"],
    "installment": [0, "0.01", "138.89", "322.67", "-1", "99999999.99"],
    "emp_length": [None, "", "< 1 year", "3 years", "10+ years", "𝟙𝟘 yéars𝟙𝟘"],
    "emp_length_num": [None, 0, 3, 10],
    "annual_inc": [
        0,
        1,
        "29999.99",
        30_000,
        50_000,
        75_000,
        100_000,
        "-5",
        "9999999999.99",
    ],
    "annual_inc_capped": [
        0,
        "0.01",
        "-1500.50",
        "999.99",
        1_000,
        "40000.01",
        40_000,
        240_000,
    ],
    "dti": [-1, 0, "9.99", 10, 20, "29.99", 30, 999],
    "dti_band": _with_corrupted_labels(
        "Low (0–10)", "Medium (10–20)", "High (20–30)", "Very High (30+)"
    ),
    "out_prncp": [*_MONEY_VALUES, "-9999999999.99", "-9999999999.99"],
    "total_pymnt": _MONEY_VALUES,
    "total_rec_prncp": _MONEY_VALUES,
    "total_rec_int": [*_MONEY_VALUES[:-1], "-7777777.77"],
    "recoveries": _MONEY_VALUES,
    "collection_recovery_fee": _MONEY_VALUES[:-1],
    "delinq_2yrs": [0, 0, 1, 2, 3, -1, 127],
    "revol_util": [None, 0, "135.50"],
    "total_acc": [0, 12, 30, 32_767],
    "loan_to_income_pct": [0, "0.05", 25, "9999.99"],
    "repayment_progress_pct": ["-4.05", "19.99", 20, 25, 40, 60, 80, "104.00"],
    "income_band": _with_corrupted_labels(
        "Under 30K", "30–50K", "50–75K", "75–100K", "Over 100K"
    ),
    "loan_size_band": _with_corrupted_labels(
        "Small (<5K)", "Medium (5–10K)", "Large (10–20K)"
    ),
}

EXPORT_VALUES = {
    **LOAN_VALUES,
    "issue_date": [
        date(1970, 1, 1),
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2099, 11, 30),
    ],
    "sub_grade": ["A1", " a1", "B5  ", "g5", "C3", "E2"] * 4
    + ["H2", "A10", "", "A1\n", "C6"],
    "purpose": [
        "Car",
        "CAR ",
        "Études",
        "études",
        "Etudes",
        "a b",
        "a  b",
        "Zoo",
        "𝒳",
        "ｚ",
    ]
    * 2
    + ["", "  ", "p" * 50, "p" * 51],
    "home_ownership": ["Rent", " rent", "OWN", "Co-op"] * 5 + ["", "h" * 21],
    "loan_status": ["Current", " CURRENT", "Late", "Holiday"] * 5 + [" ", "s" * 31],
    "term_label": ["36 months", " 60 mo", "term 048", "-12", "127"] * 4
    + ["128", "open", "9" * 30, "60 months (moved)", "٣٦"],
    "emp_length": [
        None,
        "",
        " < 1 year",
        "10+ years",
        "n/a",
        "since 2009",
        "1 < 2",
        "x" * 11,
    ],
}

# Boundary cases for numeric parsing, null detection and label length limits.
EDGE_CASE_CSV_FIELDS = [
    *[
        "",
        " ",
        "NA",
        "N/A",
        "NaN",
        "NULL",
        "null",
        " NA",
        "3.0",
        "3.",
        "3.5",
        ".5",
        ".0",
        ".",
    ],
    *[
        " 7 ",
        "+7",
        "-0.005",
        "1.005",
        "1e2",
        "12.50%",
        "72,500.00",
        "- 1",
        "1 1",
        "\t1",
        "٣",
    ],
    *["127", "128", "-128", "-129", "32768", "999.994", "999.995", "0" * 25 + "1"],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "9" * 45,
        'say "hi"',
        "é" * 10,
        "x" * 3000,
    ],
]

MALFORMED_CSV_SUFFIXES = ['"open', 'mid"quote', '"closed"tail', ' "spaced"', "one,more"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    return {
        **{
            name: DIMENSION_ROWS[name] + rows
            for name, rows in EDGE_CASE_DIMENSION_ROWS.items()
        },
        "fact_loans": [_generate_loan(rng, 2**40 + n) for n in range(500)],
        "loan_feed": _generate_feed_rows(rng),
        "loan_export": _generate_export_rows(rng),
        "fact_csv_lines": _generate_fact_lines(rng),
        "dim_csv_lines": _generate_dimension_lines(),
    }


def _generate_loan(rng: Random, loan_id: int, values: dict = LOAN_VALUES) -> dict:
    sampled_values = {column: rng.choice(choices) for column, choices in values.items()}
    return {**builders.DEFAULT_LOAN, **sampled_values, "loan_id": loan_id}


def _sample_skewed_loan_id(rng: Random) -> int:
    """Sample an existing or new loan ID. A third of the samples use the same hot key."""
    return 2**40 + (450 if rng.random() < 1 / 3 else rng.randrange(420, 560))


def _generate_feed_rows(rng: Random) -> list[dict]:
    delays = [timedelta(hours=hours) for hours in (-2, 1, 24, 900)] + [
        timedelta(1, 0, 1)
    ]
    rows = []
    for feed_id in rng.sample(range(2**33, 2**33 + 5000), 400):
        extracted_at = NEW_YEAR + timedelta(
            days=rng.randrange(4), seconds=rng.choice([0, -1])
        )
        row = _generate_loan(rng, _sample_skewed_loan_id(rng))
        row |= {"feed_id": feed_id, "extracted_at": extracted_at}
        row["received_at"] = extracted_at + rng.choice(delays)
        if rng.random() < 0.25:
            row[
                rng.choice(["extracted_at", "extracted_at", "loan_id", *FACT.columns])
            ] = None
        if rng.random() < 0.05:
            row[rng.choice(["term_label", "emp_length", "dti_band"])] = "x" * 13
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_export_rows(rng: Random) -> list[dict]:
    rows = []
    for row_no in rng.sample(range(1, 5000), 600):
        row = _generate_loan(rng, _sample_skewed_loan_id(rng), EXPORT_VALUES)
        row |= {
            "row_no": row_no,
            "officer_note": rng.choice([None, "", 'said "ok",\n確認']),
        }
        if rng.random() < 0.2:
            row[rng.choice(EXPORT.columns[1:])] = None
        rows.append(row)
    return rows


def _generate_fact_lines(rng: Random) -> list[tuple]:
    def generate_lines(
        count: int, columns: list[str], quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        rows = [_generate_loan(rng, _sample_skewed_loan_id(rng)) for _ in range(count)]
        for row in rows[: count * 3 // 4]:
            row[rng.choice(FACT.columns)] = rng.choice(EDGE_CASE_CSV_FIELDS)
        leading_fields = "1," * (len(columns) - 1)
        malformed = [leading_fields + suffix for suffix in MALFORMED_CSV_SUFFIXES]
        return [
            *builders.make_fact_csv_lines(rows, columns, quoting),
            "",
            " ",
            "1,2",
            *malformed,
        ]

    without_optional = [name for name in FACT.columns if name != "revol_util"]
    files = {
        "fact_loans_00000.csv": generate_lines(500, FACT.columns),
        "fact_loans_00001.csv": generate_lines(
            300, sorted(FACT.columns), csv.QUOTE_ALL
        ),
        "fact_loans_00002.csv": generate_lines(
            100, ["remark", *reversed(without_optional)]
        ),
        "fact_loans_00003.csv": generate_lines(10, FACT.columns[:-1]),
        "fact_loans_00004.csv": builders.make_fact_csv_lines([]),
    }
    headerless = builders.files_to_line_rows(
        {"fact_loans_00005.csv": generate_lines(5, FACT.columns)}
    )[1:]
    return builders.files_to_line_rows(files) + headerless


def _generate_dimension_lines() -> list[tuple]:
    files = builders.make_dimension_files()
    files["dim_date.csv"] += [
        "20230301,2023-02-30,2023,1,2023Q1,3,Mar",
        "20230501,2023-5-1,2023,2,2023Q2,5,May",
        "20230601,2023-06-01,2023.0,2,2023Q2,6,June",
        "20230801,2023-08-01,2023.0,3,2023Q3,8,Aug",
    ]
    files["dim_grade.csv"] += ["13,a1,A,1", "11,D1,D,4", "41,D1,D,4", "14,A10,A,1"]
    files["dim_purpose.csv"] += ["4,CAFÉ", "4,Boat", "5,", "6, car", "1,Car", ""]
    files["dim_status.csv"] += [
        "4,Holiday,yes,At Risk",
        "5,Settled",
        "2,Late,0,Good Standing",
    ]
    return builders.files_to_line_rows(files)
