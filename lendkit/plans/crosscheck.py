"""DuckDB reference queries for the build and load jobs, using their default parameters."""

from lendkit.crosscheck import (
    AT_RISK_COUNT,
    DTI_BAND,
    INCOME_BAND,
    LATEST_LOAN_STATES,
    SIZE_BAND,
    VALID_LOAN,
    stored_ratio,
    total,
)
from lendkit.schema import (
    EXPORT,
    FACT,
    GRADE,
    OWNERSHIP,
    PURPOSE,
    STAR_TABLES,
    STATUS,
    Table,
)
from lendkit.sources.crosscheck import loaded, typed_rows_sql

_LABEL_DIMENSIONS = (PURPOSE, OWNERSHIP, STATUS)
_MONTH_KEY = "strftime(issue_date, '%Y%m01')::BIGINT"
_VALID_GRADE = "regexp_full_match(upper(trim(sub_grade, ' ')), '[A-G][1-5]')"


def _first_number_sql(column: str) -> str:
    return f"TRY_CAST(regexp_extract({column}, '[0-9]+') AS TINYINT)"


def _dimension_members_sql(dimension: Table) -> str:
    return f"""(
        SELECT lower(typed) AS lowered, arg_min(typed, row_no) AS label, min(row_no) AS first_row,
            count(*) AS export_rows
        FROM (SELECT row_no, trim({dimension.label}, ' ') AS typed FROM loan_export)
        WHERE length(typed) BETWEEN 1 AND {dimension.field(dimension.label).length} GROUP BY 1)"""


BUILD_DATE_DIMENSION = f"""
    SELECT {_MONTH_KEY} AS date_key, date_trunc('month', issue_date)::DATE AS full_date,
        year(issue_date)::SMALLINT AS year, quarter(issue_date)::TINYINT AS quarter_num,
        year(issue_date) || 'Q' || quarter(issue_date) AS quarter_label,
        month(issue_date)::TINYINT AS month, strftime(issue_date, '%b') AS month_name,
        count(*) AS export_rows
    FROM loan_export WHERE issue_date IS NOT NULL GROUP BY ALL
"""

BUILD_GRADE_DIMENSION = f"""
    SELECT row_number() OVER (ORDER BY code) AS grade_key, code AS sub_grade, code[1] AS grade,
        strpos('ABCDEFG', code[1])::TINYINT AS grade_num, count(*) AS export_rows
    FROM (SELECT upper(trim(sub_grade, ' ')) AS code FROM loan_export WHERE {_VALID_GRADE})
    GROUP BY code
"""

BUILD_LABEL_DIMENSIONS = " UNION ALL ".join(f"""
    SELECT '{d.label}' AS dimension, row_number() OVER (ORDER BY lowered) AS member_key, label,
        if({d == STATUS}, lowered <> 'current', NULL)::TINYINT AS is_risk,
        ['Good Standing', 'At Risk'][is_risk + 1] AS risk_label, export_rows
    FROM {_dimension_members_sql(d)}
    """ for d in _LABEL_DIMENSIONS)

EXTEND_DIMENSIONS_FROM_EXPORT = " UNION ALL ".join(f"""
    SELECT '{d.label}' AS dimension, {d.key} AS member_key, {d.label} AS label, false AS is_new,
        coalesce(export_rows, 0) AS export_rows
    FROM {d.name} LEFT JOIN {_dimension_members_sql(d)} ON lowered = lower(trim({d.label}, ' '))
    UNION ALL
    SELECT '{d.label}',
        (SELECT coalesce(max({d.key}), 0) FROM {d.name}) + row_number() OVER (ORDER BY first_row),
        label, true, export_rows
    FROM {_dimension_members_sql(d)} ANTI JOIN {d.name} ON lowered = lower(trim({d.label}, ' '))
    """ for d in _LABEL_DIMENSIONS)

DERIVE_LOAN_BANDS = f"""
    SELECT row_no, loan_id, {DTI_BAND} AS dti_band, {INCOME_BAND} AS income_band,
        {SIZE_BAND} AS loan_size_band
    FROM loan_export
"""

PARSE_TERM_AND_TENURE = f"""
    SELECT row_no, loan_id, {_first_number_sql("term_label")} AS term_months,
        if(regexp_matches(emp_length, '^ *<'), 0, {_first_number_sql("emp_length")})::TINYINT
            AS emp_length_num
    FROM loan_export
"""

CAP_INCOME_AND_RATIOS = f"""
    WITH ranked AS (
        SELECT annual_inc, count(*) OVER (ORDER BY annual_inc) AS at_or_below, count(*) OVER () AS n
        FROM loan_export WHERE annual_inc IS NOT NULL
    ), capped AS (
        SELECT *, if(annual_inc > cap, cap, annual_inc) AS annual_inc_capped
        FROM (
            SELECT *, (SELECT min(annual_inc) FROM ranked WHERE 100 * at_or_below >= 99 * n) AS cap
            FROM loan_export)
    )
    SELECT row_no, loan_id, annual_inc_capped, (annual_inc > cap)::TINYINT AS annual_inc_flagged,
        {stored_ratio("loan_amnt", "annual_inc_capped")} AS loan_to_income_pct,
        {stored_ratio("total_rec_prncp", "loan_amnt")} AS repayment_progress_pct
    FROM capped
"""

_COMPLETENESS_PREDICATE = " AND ".join(
    [
        f"trim({field.name}::VARCHAR, ' ') <> ''"
        for field in EXPORT.fields
        if field.required
    ]
    + [
        f"coalesce(length(trim({f.name}, ' ')), 0) <= {f.length}"
        for f in EXPORT.fields
        if f.length
    ]
)
_SURROGATE_KEYS = ", ".join(
    f"dense_rank() OVER (ORDER BY lower(trim({d.label}, ' '))) AS {d.key}"
    for d in (GRADE, *_LABEL_DIMENSIONS)
)

STAR_SCHEMA_BUILD = f"""
    SELECT loan_id, {_MONTH_KEY} AS date_key, {_SURROGATE_KEYS}, loan_amnt, total_pymnt,
        (lower(trim(loan_status, ' ')) <> 'current')::TINYINT AS is_risk
    FROM (
        FROM loan_export
        WHERE {_COMPLETENESS_PREDICATE} AND {_VALID_GRADE} AND loan_amnt > 0 AND annual_inc > 0
            AND {_first_number_sql("term_label")} IS NOT NULL
        QUALIFY row_no = min(row_no) OVER (PARTITION BY loan_id))
"""

_BAD_VALUE_COUNT = " + ".join(
    f"(t_{name} IS NOT NULL AND {name} IS NULL)::INT" for name in FACT.columns
)

FACT_CSV_TYPED_READ = f"""
    SELECT file_name, line_no, malformed, {_BAD_VALUE_COUNT} AS bad_values, {", ".join(FACT.columns)}
    FROM {typed_rows_sql(FACT)}
"""

LINE_COUNTS = """lines AS rows_read, lines - usable AS rows_rejected,
    usable - kept AS rows_duplicate, kept AS rows_loaded"""

STAR_FULL_REFRESH = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {LINE_COUNTS}
    FROM (
        SELECT count(*) AS lines, count(*) FILTER (valid) AS usable,
            (SELECT count(*) FROM {loaded(table)}) AS kept
        FROM {typed_rows_sql(table)})
    """ for table in STAR_TABLES)

WAREHOUSE_END_TO_END = f"""
    SELECT grade, grade_num, count(*) AS loan_count, {AT_RISK_COUNT} AS at_risk_count,
        {total("loan_amnt")} AS total_originated, {total("total_rec_int")} AS interest_earned
    FROM {loaded(FACT)}
    JOIN {loaded(GRADE)} USING (grade_key)
    JOIN {loaded(STATUS)} USING (status_key)
    GROUP BY ALL
"""

STAR_DATABASE_LOAD = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count, min({table.key}) AS min_key,
        max({table.key}) AS max_key,
        {total("loan_amnt") if table == FACT else "NULL::DECIMAL(22,2)"} AS total_loan_amnt
    FROM {table.name}
    """ for table in STAR_TABLES)

FEED_INSERT_IGNORE = f"""
    SELECT loan_id, feed_id, date_key, status_key, loan_amnt, total_pymnt, out_prncp
    FROM (FROM fact_loans UNION ALL BY NAME FROM loan_feed WHERE {VALID_LOAN})
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY received_at NULLS FIRST, feed_id) = 1
"""

FEED_UPSERT_LATEST = f"""
    SELECT loan_id,
        CASE WHEN feed_id IS NULL THEN 'kept'
            WHEN count(*) OVER (PARTITION BY loan_id) = 2 THEN 'updated'
            ELSE 'inserted' END AS outcome,
        feed_id, status_key, total_pymnt, out_prncp, revol_util
    FROM (FROM fact_loans UNION ALL BY NAME FROM ({LATEST_LOAN_STATES}))
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY feed_id NULLS LAST) = 1
"""
