"""Table schemas for the loan warehouse: columns, types, keys and constraints.

Monetary amounts are in dollars; rates and percentages are on a 0-100 scale.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark SQL type and, for strings, its maximum length."""

    name: str
    type: str
    length: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A table schema whose first field is the primary key. ``label`` names a unique natural key."""

    name: str
    fields: tuple[Field, ...]
    label: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def pick(self, *names: str) -> tuple[Field, ...]:
        return tuple(map(self.field, names))


DATE = Table(
    "dim_date",
    (
        Field("date_key", "bigint"),
        Field("full_date", "date"),
        Field("year", "smallint"),
        Field("quarter_num", "tinyint"),
        Field("quarter_label", "string", 6),
        Field("month", "tinyint"),
        Field("month_name", "string", 3),
    ),
)

GRADE = Table(
    "dim_grade",
    (
        Field("grade_key", "bigint"),
        Field("sub_grade", "string", 2),
        Field("grade", "string", 1),
        Field("grade_num", "tinyint"),
    ),
    label="sub_grade",
)

PURPOSE = Table(
    "dim_purpose",
    (Field("purpose_key", "bigint"), Field("purpose", "string", 50)),
    label="purpose",
)

OWNERSHIP = Table(
    "dim_ownership",
    (Field("ownership_key", "bigint"), Field("home_ownership", "string", 20)),
    label="home_ownership",
)

STATUS = Table(
    "dim_status",
    (
        Field("status_key", "bigint"),
        Field("loan_status", "string", 30),
        Field("is_risk", "tinyint"),
        Field("risk_label", "string", 20),
    ),
    label="loan_status",
)

# One row per loan. Payments are lifetime totals, and the only date is the issue month.
FACT = Table(
    "fact_loans",
    (
        Field("loan_id", "bigint"),
        Field("date_key", "bigint"),
        Field("grade_key", "bigint"),
        Field("purpose_key", "bigint"),
        Field("ownership_key", "bigint"),
        Field("status_key", "bigint"),
        Field("term_months", "tinyint"),
        Field("term_label", "string", 12),
        Field("loan_amnt", "decimal(10,2)"),
        Field("int_rate", "decimal(5,2)"),
        Field("installment", "decimal(10,2)"),
        Field("emp_length", "string", 10, required=False),
        Field("emp_length_num", "tinyint", required=False),
        Field("annual_inc", "decimal(12,2)"),
        Field("annual_inc_capped", "decimal(12,2)"),
        Field("annual_inc_flagged", "tinyint"),
        Field("dti", "decimal(6,2)"),
        Field("dti_band", "string", 20),
        Field("out_prncp", "decimal(12,2)"),
        Field("total_pymnt", "decimal(12,2)"),
        Field("total_rec_prncp", "decimal(12,2)"),
        Field("total_rec_int", "decimal(12,2)"),
        Field("recoveries", "decimal(12,2)"),
        Field("collection_recovery_fee", "decimal(10,2)"),
        Field("delinq_2yrs", "tinyint"),
        Field("revol_util", "decimal(6,2)", required=False),
        Field("total_acc", "smallint"),
        Field("loan_to_income_pct", "decimal(6,2)"),
        Field("repayment_progress_pct", "decimal(6,2)"),
        Field("income_band", "string", 20),
        Field("loan_size_band", "string", 20),
    ),
)

DIMENSIONS = (DATE, GRADE, PURPOSE, OWNERSHIP, STATUS)
STAR_TABLES = (*DIMENSIONS, FACT)

# Each row is a full snapshot of one loan as of its extraction from the source system.
FEED = Table(
    "loan_feed",
    (
        Field("feed_id", "bigint"),
        Field("extracted_at", "timestamp"),
        Field("received_at", "timestamp"),
        *FACT.fields,
    ),
)

# A loan's latest version is its feed row with the highest values in these columns.
VERSION_COLUMNS = ("extracted_at", "received_at", "feed_id")

# Fact schema read by merges and repairs. The version is null for loans never updated by a feed.
VERSIONED_FACT = Table(FACT.name, (*FACT.fields, *FEED.pick(*VERSION_COLUMNS)))

# The origination system's flat export, with the constraints for loading a row into the star schema.
EXPORT = Table(
    "loan_export",
    (
        Field("row_no", "bigint"),
        FACT.field("loan_id"),
        Field("issue_date", "date"),
        GRADE.field("sub_grade"),
        PURPOSE.field("purpose"),
        OWNERSHIP.field("home_ownership"),
        STATUS.field("loan_status"),
        *FACT.pick("term_label", "loan_amnt", "int_rate", "installment", "emp_length"),
        *FACT.pick("annual_inc", "dti", "out_prncp", "total_pymnt", "total_rec_prncp"),
        *FACT.pick("total_rec_int", "recoveries", "collection_recovery_fee"),
        *FACT.pick("delinq_2yrs", "revol_util", "total_acc"),
        Field("officer_note", "string", required=False),
    ),
)

# Raw CSV files stored as one row per line. Line 1 of each file is its header.
_LINE_FIELDS = (
    Field("file_name", "string"),
    Field("line_no", "bigint"),
    Field("line_text", "string"),
)
FACT_LINES = Table("fact_csv_lines", _LINE_FIELDS)
DIMENSION_LINES = Table("dim_csv_lines", _LINE_FIELDS)
