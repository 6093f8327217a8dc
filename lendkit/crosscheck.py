"""Building blocks for the DuckDB statements that say, independently, what each query returns.

Every package keeps these statements in a ``crosscheck`` module beside its queries, under the
query's name in capitals. They read the tables as views of the same names. Jobs never run them;
the tests do, and compare the rows.
"""

from lendkit.schema import DIMENSIONS, FACT, Table


def join_dimensions_sql(*dimensions: Table) -> str:
    """The loans that have a row in each of the dimensions."""
    return " ".join(
        [FACT.name, *(f"JOIN {d.name} USING ({d.key})" for d in dimensions)]
    )


DETAIL = join_dimensions_sql(*DIMENSIONS)

IN_DETAIL = " AND ".join(
    f"{d.key} IN (SELECT {d.key} FROM {d.name})" for d in DIMENSIONS
)

VALID_LOAN = " AND ".join(
    [f"{field.name} IS NOT NULL" for field in FACT.fields if field.required]
    + [f"coalesce(length({f.name}), 0) <= {f.length}" for f in FACT.fields if f.length]
)

LATEST_LOAN_STATES = f"""
    SELECT * FROM loan_feed WHERE extracted_at IS NOT NULL AND {VALID_LOAN}
    QUALIFY row_number() OVER (
        PARTITION BY loan_id ORDER BY extracted_at DESC, received_at DESC, feed_id DESC) = 1
"""

DTI_LEVEL = "(1 + (dti >= 10)::INT + (dti >= 20)::INT + (dti >= 30)::INT)"

# The band labels, lowest first.
DTI_LABELS = "['Low (0–10)', 'Medium (10–20)', 'High (20–30)', 'Very High (30+)']"
INCOME_LABELS = "['Under 30K', '30–50K', '50–75K', '75–100K', 'Over 100K']"
SIZE_LABELS = "['Small (<5K)', 'Medium (5–10K)', 'Large (10–20K)', 'Very Large (20K+)']"


def band(labels: str, value: str, *cuts: int) -> str:
    """The label that the number of cuts at or below the value points to."""
    return f"{labels}[1 + {' + '.join(f'({value} >= {cut})::INT' for cut in cuts)}]"


DTI_BAND = band(DTI_LABELS, "dti", 10, 20, 30)
INCOME_BAND = band(INCOME_LABELS, "annual_inc", 30_000, 50_000, 75_000, 100_000)
SIZE_BAND = band(SIZE_LABELS, "loan_amnt", 5_000, 10_000, 20_000)


def ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """A quotient rounded half away from zero in integers, as DuckDB divides in floating point."""
    top = f"(({numerator}) * 100)::HUGEINT"
    bottom = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    units = f"(2 * abs({top}) * {10**places} + abs({bottom})) // (2 * abs({bottom}))"
    signed = f"(sign({top}) * sign({bottom}) * ({units}))::DECIMAL(30,0)"
    return f"({signed} * {10**-places:.{places}f})::DECIMAL(18,{places})"


def percent(part: str, whole: str, places: int = 2) -> str:
    return ratio(f"({part}) * 100", whole, places)


def mean(column: str, places: int = 2) -> str:
    return ratio(f"sum({column})", f"count({column})", places)


def total(column: str, places: int = 2) -> str:
    return f"round(sum({column}), {places})::DECIMAL(22,{places})"


def stored_ratio(part: str, whole: str) -> str:
    """A loan's own percentage, limited to what the fact table can hold."""
    exact = percent(f"{part}::DECIMAL(22,2)", whole)
    limited = f"greatest(-9999.99, least(9999.99, {exact}))::DECIMAL(6,2)"
    return f"CASE WHEN {whole} > 0 AND {part} IS NOT NULL THEN {limited} END"


AT_RISK_COUNT = "sum(is_risk)::BIGINT"
AT_RISK_PCT = percent("sum(is_risk)", "count(*)")
RISK_METRICS = f"count(*) AS loan_count, {AT_RISK_COUNT} AS at_risk_count, {AT_RISK_PCT} AS at_risk_pct"
SHARE_OF_LOANS = percent("count(*)", "sum(count(*)) OVER ()")
