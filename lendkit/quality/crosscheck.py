"""DuckDB reference queries for the quality checks and repairs, using their default parameters."""

from lendkit.crosscheck import (
    AT_RISK_COUNT,
    DTI_BAND,
    IN_DETAIL,
    INCOME_BAND,
    LATEST_LOAN_STATES,
    RISK_METRICS,
    SIZE_BAND,
    join_dimensions_sql,
    percent,
    stored_ratio,
    total,
)
from lendkit.schema import (
    DIMENSIONS,
    EXPORT,
    FACT,
    FEED,
    GRADE,
    STAR_TABLES,
    STATUS,
    Field,
    Table,
)
from lendkit.sources.crosscheck import is_number_sql, texts, typed_rows_sql

_BAND_COLUMNS = "dti_band, income_band, loan_size_band"
_MOJIBAKE_PATTERN = 'â€["“]'


def _violations(field: Field) -> str:
    raw_column = f"t_{field.name}"
    is_numeric = field.type != "string"
    predicates = {
        "null": f"{raw_column} IS NULL" if field.required else "false",
        "type": f"NOT {is_number_sql(field)}" if is_numeric else "false",
        "range": (
            f"{is_number_sql(field)} AND {field.name} IS NULL"
            if is_numeric
            else "false"
        ),
        "length": "false" if is_numeric else f"length({raw_column}) > {field.length}",
    }
    columns = ", ".join(
        f"count(*) FILTER ({p}) AS {kind}_violations" for kind, p in predicates.items()
    )
    return f"""
        SELECT '{field.name}' AS column_name, count(*) AS lines_checked, {columns} FROM checked
    """


COLUMN_CONSTRAINT_CHECK = f"""
    WITH checked AS MATERIALIZED (FROM {typed_rows_sql(FACT)} WHERE NOT malformed)
    {" UNION ALL ".join(map(_violations, FACT.fields))}
"""

DUPLICATE_KEY_CHECK = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name,
        lower(trim(t_{column}, ' ')) AS key_value, count(*) AS occurrences,
        min(file_name) AS first_file, first(line_no ORDER BY file_name, line_no) AS first_line
    FROM {texts(table)} WHERE t_{column} IS NOT NULL GROUP BY 3 HAVING count(*) > 1
    """ for table in STAR_TABLES for column in (table.key, table.label) if column)

_DIMENSION_ROW_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {d.name}) AS {d.key.replace('key', 'rows')}"
    for d in DIMENSIONS
)

LOAD_SANITY_CHECK = f"""
    SELECT (SELECT count(*) FROM fact_loans) AS fact_rows, {_DIMENSION_ROW_COUNTS},
        count(*) AS total_loans, {AT_RISK_COUNT} AS at_risk,
        {percent("sum(is_risk)", "count(*)", 1)} AS at_risk_pct,
        {total("loan_amnt", 0)} AS total_originated, {total("total_rec_int")} AS interest_earned
    FROM {join_dimensions_sql(STATUS)}
"""

ORPHAN_KEY_CHECK = " UNION ALL ".join(f"""
    SELECT '{d.key}' AS key_column, {d.key} AS key_value, count(*) AS loan_count,
        {total("loan_amnt")} AS total_loan_amnt, min(loan_id) AS first_loan_id
    FROM fact_loans ANTI JOIN {d.name} USING ({d.key}) GROUP BY 2
    """ for d in DIMENSIONS)

BAND_LABEL_PROFILE = f"""
    SELECT column_name, label, count(*) AS loan_count, count(*) FILTER (in_detail) AS detail_count,
        hex(encode(label)) AS utf8_hex
    FROM (SELECT {_BAND_COLUMNS}, {IN_DETAIL} AS in_detail FROM fact_loans)
        UNPIVOT (label FOR column_name IN ({_BAND_COLUMNS}))
    GROUP BY 1, 2
"""

FIND_LOANS_BY_LABEL = """
    SELECT 'prefix' AS match_kind, loan_id, income_band
    FROM fact_loans WHERE starts_with(income_band, '30')
    UNION ALL
    SELECT 'exact', loan_id, income_band FROM fact_loans WHERE income_band = '30-50K'
"""


def _mismatches_sql(column: str, expected: str, compare_template: str = "{}") -> str:
    return f"""
        SELECT loan_id, '{column}' AS column_name, {column}::VARCHAR AS stored_value,
            ({expected})::VARCHAR AS expected_value
        FROM fact_loans WHERE {compare_template.format(column)} <> {compare_template.format(expected)}
    """


_ALPHANUMERIC = "regexp_extract_all({}, '[A-Za-z0-9]')"

DERIVED_COLUMN_AUDIT = " UNION ALL ".join(
    [
        _mismatches_sql("dti_band", DTI_BAND, _ALPHANUMERIC),
        _mismatches_sql("income_band", INCOME_BAND, _ALPHANUMERIC),
        _mismatches_sql("loan_size_band", SIZE_BAND, _ALPHANUMERIC),
        _mismatches_sql(
            "loan_to_income_pct", stored_ratio("loan_amnt", "annual_inc_capped")
        ),
        _mismatches_sql(
            "repayment_progress_pct", stored_ratio("total_rec_prncp", "loan_amnt")
        ),
    ]
)

BAND_LABEL_REPAIR = f"""
    SELECT loan_id, debt AS dti_band, income AS income_band, loan_size_band,
        debt <> stored.dti_band OR income <> stored.income_band AS changed
    FROM (
        SELECT *, regexp_replace(dti_band, '{_MOJIBAKE_PATTERN}', '-', 'g') AS debt, coalesce(
            [band FOR band IN ['30-50K', '50-75K', '75-100K'] IF band[:2] = income_band[:2]][1],
            income_band) AS income
        FROM fact_loans) AS stored
"""

REMAP_DTI_LABELS_IN_DETAIL = f"""
    SELECT loan_id, if(changed, replace(dti_band, 'â€"', '-'), dti_band) AS dti_band, changed
    FROM (
        SELECT *, dti_band IN ('Low (0â€"10)', 'Medium (10â€"20)', 'High (20â€"30)')
            AND {IN_DETAIL} AS changed
        FROM fact_loans)
"""

UPDATE_FIRST_MATCHING_LOAN = """
    SELECT if(loan_id = chosen, 'TEST', income_band) AS income_band, count(*) AS loan_count,
        min(loan_id) AS first_loan_id
    FROM (
        SELECT *, min(loan_id) FILTER (starts_with(income_band, '30')) OVER () AS chosen
        FROM fact_loans)
    GROUP BY 1
"""

RECLASSIFY_STATUS_RISK = f"""
    SELECT grade, grade_num, count(*) AS loan_count, {AT_RISK_COUNT} AS at_risk_before,
        sum(flag)::BIGINT AS at_risk_after,
        {percent("sum(is_risk)", "count(*)")} AS at_risk_pct_before,
        {percent("sum(flag)", "count(*)")} AS at_risk_pct_after,
        {total("if(flag = is_risk, 0, loan_amnt)")} AS moved_loan_amnt
    FROM (
        SELECT *, if(lower(trim(loan_status, ' ')) = 'grace window', 0, is_risk) AS flag
        FROM {join_dimensions_sql(GRADE, STATUS)})
    GROUP BY ALL
"""

REPAIRED_BAND_RISK = f"""
    SELECT column_name, regexp_replace(stored, '{_MOJIBAKE_PATTERN}|-', '–', 'g') AS label, {RISK_METRICS},
        count(*) FILTER (regexp_matches(stored, '{_MOJIBAKE_PATTERN}|-')) AS repaired_count
    FROM (FROM {join_dimensions_sql(STATUS)}) UNPIVOT (stored FOR column_name IN ({_BAND_COLUMNS}))
    GROUP BY 1, 2
"""

# A validation rule: (predicate matching invalid rows, reported column, violation type).
_Rule = tuple[str, str, str]


def _constraint_rules(table: Table) -> list[_Rule]:
    return [
        rule
        for f in table.fields
        for rule in [
            (f"{f.name} IS NULL AND {f.required}", f.name, "missing"),
            (
                f"length({f.name}) > {f.length}" if f.length else "false",
                f.name,
                "too long",
            ),
        ]
    ]


def _line_rules(field: Field) -> list[_Rule]:
    name = field.name
    not_null_rule = (f"t_{name} IS NULL AND {field.required}", name, "missing")
    if field.length:
        return [not_null_rule, (f"length({name}) > {field.length}", name, "too long")]
    return [
        not_null_rule,
        (f"NOT {is_number_sql(field)}", name, "wrong type"),
        (f"{is_number_sql(field)} AND {name} IS NULL", name, "out of range"),
    ]


def _rejections_sql(source: str, relation: str, rules: list[_Rule]) -> str:
    cases = " ".join(
        f"WHEN {predicate} THEN ['{name}', '{kind}']" for predicate, name, kind in rules
    )
    return f"""
        SELECT '{source}' AS source, nullif(reason[1], '') AS column_name, reason[2] AS fault,
            count(*) AS rejected_rows,
            {percent("count(*)", "sum(count(*)) OVER ()", 3)} AS rejected_pct
        FROM (SELECT CASE {cases} END AS reason FROM {relation})
        GROUP BY reason QUALIFY reason IS NOT NULL
    """


_TRIMMED_LABELS = ", ".join(
    f"nullif(trim({f.name}, ' '), '') AS {f.name}" for f in EXPORT.fields if f.length
)
_INVALID_TERM = "TRY_CAST(regexp_extract(term_label, '[0-9]+') AS TINYINT) IS NULL"
_EXPORT_RULES = [
    *_constraint_rules(EXPORT),
    ("sub_grade NOT SIMILAR TO '[A-Ga-g][1-5]'", "sub_grade", "not A1 to G5"),
    ("loan_amnt <= 0", "loan_amnt", "not positive"),
    ("annual_inc <= 0", "annual_inc", "not positive"),
    (_INVALID_TERM, "term_label", "no usable number of months"),
]
_LINE_RULES = [
    ("malformed", "", "malformed line"),
    *(rule for field in FACT.fields for rule in _line_rules(field)),
]

REJECTED_ROW_SUMMARY = f"""
    WITH trimmed AS (SELECT * REPLACE ({_TRIMMED_LABELS}) FROM loan_export)
    {_rejections_sql("loan_export", "trimmed", _EXPORT_RULES)}
    UNION ALL {_rejections_sql("fact_csv_lines", typed_rows_sql(FACT), _LINE_RULES)}
    UNION ALL {_rejections_sql("loan_feed", "loan_feed", _constraint_rules(FEED))}
"""


def _changes(field: Field) -> str:
    old = f"was.{field.name}"
    new = f"now.{field.name}"
    is_categorical = field.length or field.name.endswith("_key")
    return f"""
        SELECT '{field.name}' AS column_name, count(*) AS restated_loans,
            count(*) FILTER ({old} <> {new} OR ({old} IS NULL) <> ({new} IS NULL)) AS changed_loans,
            count({old}) FILTER ({new} IS NULL) AS emptied_loans,
            {"NULL::BIGINT" if is_categorical else f"count(*) FILTER ({old} > {new})"} AS lowered_loans
        FROM pairs
    """


FEED_CHANGE_SUMMARY = f"""
    WITH pairs AS MATERIALIZED (
        SELECT was, now FROM fact_loans AS was JOIN ({LATEST_LOAN_STATES}) AS now USING (loan_id))
    {" UNION ALL ".join(map(_changes, FACT.fields[1:]))}
"""
