"""DuckDB reference SQL for cross-checking the dashboard queries with their default parameters."""

from lendkit.crosscheck import (
    AT_RISK_COUNT,
    AT_RISK_PCT,
    DETAIL,
    INCOME_LABELS,
    RISK_METRICS,
    SHARE_OF_LOANS,
    join_dimensions_sql,
    mean,
    percent,
    ratio,
    total,
)
from lendkit.schema import DATE, GRADE, PURPOSE, STATUS
from lendkit.star import DETAIL_COLUMNS

_LOANS = f"""(
    SELECT *, full_date AS issue_date, year AS issue_year, quarter_label AS issue_quarter,
        month_name AS issue_month
    FROM {DETAIL})"""

_COUNT = "nullif(count(*), 0)"
_AT_RISK = "nullif(count(*) FILTER (is_risk = 1), 0)"
_HOMEOWNER = "home_ownership IN ('Own', 'Mortgage')"

_SELECTIONS = {
    "all": "true",
    "E": "grade = 'E'",
    "Rent": "home_ownership = 'Rent'",
    "36 months": "term_label = '36 months'",
    "B/36": "grade = 'B' AND term_months = 36",
}


def _union(*statements: str) -> str:
    return " UNION ALL BY NAME ".join(f"({statement})" for statement in statements)


def _union_per_selection(selection_names: list[str], sql_template: str) -> str:
    """Union the SQL for 'all' and each named selection, substituting @name and @condition."""
    labelled_sql = f"SELECT @name AS selection, * FROM ({sql_template})"
    return _union(
        *(
            labelled_sql.replace("@name", f"'{name}'").replace(
                "@condition", f"({_SELECTIONS[name]})"
            )
            for name in ["all", *selection_names]
        )
    )


def _fraction(numerator: str, denominator: str) -> str:
    return (
        f"if(coalesce({denominator}, 0) = 0, 0, ({numerator})::DOUBLE / {denominator})"
    )


def _result_set(name: str, label_column: str | None, metrics: str, source: str) -> str:
    select_clause = f"SELECT '{name}' AS result_set, {label_column or repr('total')} AS label, {metrics}"
    return f"{select_clause} FROM {source} GROUP BY {label_column or '()'}"


def _visual(
    name: str, axis: str | None, condition: str = "@condition", **measures: str
) -> str:
    return _union(
        *(
            f"""SELECT '{name}' AS visual, {axis or repr("total")} AS category,
                '{measure}' AS measure, ({expression})::DOUBLE AS value
            FROM {_LOANS} WHERE {condition} GROUP BY {axis or "()"}"""
            for measure, expression in measures.items()
        )
    )


_RISK_AND_RATE_METRICS = f"{RISK_METRICS}, {mean('int_rate')} AS avg_int_rate"
_ORIGINATED = f"{total('loan_amnt', 0)} AS total_originated"
_GRADE_FILTER = "(@name = 'all' OR upper(grade) = @name[1])"

RISK_DASHBOARD_CALL = _union_per_selection(
    ["E"],
    _union(
        _result_set(
            "kpis",
            None,
            f"{_RISK_AND_RATE_METRICS}, {mean('dti')} AS avg_dti, {_ORIGINATED}",
            f"{DETAIL} WHERE {_GRADE_FILTER}",
        ),
        _result_set(
            "by_grade",
            "grade",
            f"{_RISK_AND_RATE_METRICS}, {mean('dti')} AS avg_dti",
            f"{join_dimensions_sql(GRADE, STATUS)} WHERE {_GRADE_FILTER}",
        ),
        _result_set("by_dti", "dti_band", RISK_METRICS, join_dimensions_sql(STATUS)),
        _result_set(
            "by_purpose",
            "purpose",
            _RISK_AND_RATE_METRICS,
            join_dimensions_sql(PURPOSE, STATUS),
        ),
    ),
)

_BORROWER_METRICS = (
    f"count(*) AS borrower_count, {mean('annual_inc_capped', 0)} AS avg_income"
)
_BORROWER_LOAN_METRICS = f"""{_BORROWER_METRICS}, {mean("loan_amnt", 0)} AS avg_loan_amnt,
    {mean("loan_to_income_pct", 1)} AS avg_lti_pct"""
_OWNERSHIP_FILTERED_LOANS = (
    f"{DETAIL} WHERE @name = 'all' OR lower(home_ownership) = lower(@name)"
)

BORROWER_DASHBOARD_CALL = _union_per_selection(
    ["Rent"],
    _union(
        _result_set(
            "kpis",
            None,
            f"""NULL::TINYINT AS emp_length_num, {_BORROWER_LOAN_METRICS},
                {mean(f"if({_HOMEOWNER}, 100, 0)", 1)} AS homeowner_share_pct""",
            _OWNERSHIP_FILTERED_LOANS,
        ),
        _result_set(
            "by_income",
            "income_band",
            _BORROWER_LOAN_METRICS,
            _OWNERSHIP_FILTERED_LOANS,
        ),
        _result_set(
            "by_ownership",
            "home_ownership",
            f"{_BORROWER_METRICS}, {SHARE_OF_LOANS} AS pct_of_portfolio",
            DETAIL,
        ),
        f"""SELECT 'by_employment' AS result_set, emp_length AS label, emp_length_num,
            {_BORROWER_METRICS}, {AT_RISK_PCT} AS at_risk_pct
        FROM {_OWNERSHIP_FILTERED_LOANS} GROUP BY emp_length, emp_length_num""",
    ),
)

_INTEREST_METRICS = f"{_ORIGINATED}, {total('total_rec_int')} AS interest_earned"
_COLLECTED = f"{total('total_pymnt')} AS total_collected"
_RECOVERED = f"{total('recoveries')} AS total_recoveries"
_OUTSTANDING_METRICS = f"""{total("out_prncp")} AS outstanding_principal,
    {mean("repayment_progress_pct")} AS avg_repayment_progress"""

_REPAYMENT_SETS = _union(
    _result_set(
        "kpis",
        None,
        f"{_INTEREST_METRICS}, {_COLLECTED}, {_RECOVERED}, {_OUTSTANDING_METRICS}",
        f"{DETAIL} WHERE {_GRADE_FILTER} AND (@name = 'all' OR term_months = 36)",
    ),
    _result_set(
        "by_grade",
        "grade",
        f"{_INTEREST_METRICS}, {_OUTSTANDING_METRICS}, {total('total_rec_prncp')} AS principal_received",
        f"{join_dimensions_sql(GRADE)} WHERE {_GRADE_FILTER}",
    ),
    _result_set(
        "by_quarter",
        "quarter_label",
        f"{_INTEREST_METRICS}, {_COLLECTED}",
        join_dimensions_sql(DATE),
    ),
    _result_set(
        "exposure",
        None,
        f"""{_ORIGINATED}, {_RECOVERED}, count(*) AS at_risk_count,
            {percent("sum(recoveries)", "sum(loan_amnt)")} AS recovery_rate_pct""",
        f"{DETAIL} WHERE {_GRADE_FILTER} AND is_risk = 1",
    ),
)

REPAYMENT_DASHBOARD_CALL = _union_per_selection(
    ["B/36"],
    f"""SELECT result_set, label, total_originated, total_collected, interest_earned,
        principal_received, outstanding_principal, total_recoveries, avg_repayment_progress,
        at_risk_count, recovery_rate_pct
    FROM ({_REPAYMENT_SETS})""",
)

_AT_RISK_RATE = _fraction(_AT_RISK, "count(*)")

RISK_PAGE_DATASET = _union_per_selection(
    ["E"],
    _union(
        _visual(
            "cards",
            None,
            total_loans=_COUNT,
            at_risk_loans=_AT_RISK,
            at_risk_rate=_AT_RISK_RATE,
            avg_interest_rate="avg(int_rate)",
        ),
        _visual("grade", "grade", at_risk_rate=_AT_RISK_RATE),
        _visual("purpose", "purpose", at_risk_rate=_AT_RISK_RATE),
        _visual("dti_band", "dti_band", at_risk_rate=_AT_RISK_RATE),
        _visual("loan_status", "loan_status", total_loans=_COUNT),
    ),
)

_ALL_HOMEOWNERS = f"(SELECT {_COUNT} FROM {DETAIL} WHERE {_HOMEOWNER})"

BORROWER_PAGE_DATASET = _union_per_selection(
    ["Rent"],
    _union(
        _visual(
            "cards",
            None,
            total_borrowers=_COUNT,
            avg_annual_income="avg(annual_inc_capped)",
            avg_loan_amount="avg(loan_amnt)",
            homeowner_share=_fraction(_ALL_HOMEOWNERS, _COUNT),
        ),
        _visual("income_band", "income_band", total_loans=_COUNT),
        _visual("emp_length", "emp_length", total_loans=_COUNT),
        _visual("home_ownership", "home_ownership", "true", total_loans=_COUNT),
        _visual("purpose", "purpose", "true", total_loans=_COUNT),
    ),
)

_EARNINGS = {
    "total_interest": "sum(total_rec_int)",
    "avg_repayment_progress": "avg(repayment_progress_pct)",
}
_OUTSTANDING = {"total_outstanding": "sum(out_prncp)"}

REPAYMENT_PAGE_DATASET = _union_per_selection(
    ["36 months"],
    _union(
        _visual(
            "cards",
            None,
            total_originated="sum(loan_amnt)",
            **_OUTSTANDING,
            **_EARNINGS,
        ),
        _visual(
            "principal", None, total_principal="sum(total_rec_prncp)", **_OUTSTANDING
        ),
        _visual("grade", "grade", **_EARNINGS),
        _visual("issue_quarter", "issue_quarter", total_payments="sum(total_pymnt)"),
    ),
)

CORE_MEASURES = f"""
    SELECT issue_quarter, sub_grade, count(*) AS total_loans, {_AT_RISK} AS at_risk_loans,
        nullif(count(*) FILTER (is_risk = 0), 0) AS good_standing_loans,
        {_AT_RISK_RATE} AS at_risk_rate, {total("loan_amnt")} AS total_originated,
        avg(loan_amnt) AS avg_loan_amount, avg(int_rate) AS avg_interest_rate, avg(dti) AS avg_dti,
        {total("total_pymnt")} AS total_payments, {total("total_rec_int")} AS total_interest,
        {total("total_rec_prncp")} AS total_principal, {total("out_prncp")} AS total_outstanding,
        {total("recoveries")} AS total_recoveries,
        {total("collection_recovery_fee")} AS total_collection_fees,
        avg(repayment_progress_pct) AS avg_repayment_progress
    FROM {_LOANS} GROUP BY ALL
"""

RISK_FLAG_MEASURES = f"""
    WITH categories AS (
        SELECT if(grouping(purpose) = 0, 'purpose', 'sub_grade') AS axis,
            coalesce(purpose, sub_grade) AS category, count(*) AS n, {_AT_RISK} AS r,
            list(DISTINCT grade) AS grades, {percent(_AT_RISK, "count(*)", 1)} || '%' AS shown
        FROM {DETAIL} GROUP BY GROUPING SETS (purpose, sub_grade)
    )
    SELECT axis, category, r / n AS at_risk_rate,
        if(10 * r > n, 'High Risk', if(20 * r > n, 'Moderate', 'Low Risk')) AS risk_flag,
        concat(shown, '  (', if(len(grades) = 1, grades[1] || ' grade', 'all grades'), ')')
            AS selected_grade_rate,
        concat('At-risk: ', r, ' loans (', shown, ')') AS risk_tooltip
    FROM categories
"""

STATUS_SHARE_MEASURE = f"""
    SELECT grade, loan_status, count(*) AS total_loans,
        count(*) / sum(count(*)) OVER (PARTITION BY grade) AS status_share
    FROM {DETAIL} WHERE loan_status <> 'Current' GROUP BY 1, 2
"""

RATE_SPREAD_MEASURES = f"""
    SELECT *, if(avg_rate_at_risk IS NULL AND avg_rate_current IS NULL, NULL,
        coalesce(avg_rate_at_risk, 0) - coalesce(avg_rate_current, 0)) AS rate_spread
    FROM (SELECT sub_grade, purpose, is_risk, count(*) AS total_loans FROM {DETAIL} GROUP BY ALL)
    JOIN (
        SELECT sub_grade, purpose, avg(int_rate) FILTER (is_risk = 1) AS avg_rate_at_risk,
            avg(int_rate) FILTER (is_risk = 0) AS avg_rate_current
        FROM {DETAIL} GROUP BY ALL
    ) USING (sub_grade, purpose)
"""

BORROWER_INCOME_MEASURES = f"""
    SELECT home_ownership, emp_length, count(*) AS total_borrowers,
        avg(annual_inc_capped) AS avg_annual_income,
        median(annual_inc_capped::DOUBLE) AS median_annual_income,
        avg(loan_to_income_pct) AS avg_loan_to_income
    FROM {DETAIL} GROUP BY ALL
"""

HOMEOWNER_SHARE_MEASURES = _union_per_selection(
    ["Rent"],
    f"""SELECT grade, n AS total_borrowers, nullif(owners, 0) / n AS homeowner_share,
        1 - owners / n AS renter_share
    FROM (
        SELECT grade, count(*) FILTER (@condition) AS n, count(*) FILTER ({_HOMEOWNER}) AS owners
        FROM {DETAIL} GROUP BY ALL)
    WHERE n > 0""",
)

BORROWER_SHARE_MEASURES = _union_per_selection(
    ["Rent"],
    f"""SELECT income_band, n AS total_borrowers,
        coalesce(list_position({INCOME_LABELS}, income_band), 0) AS income_band_rank,
        n / book AS borrower_share,
        concat(n, ' borrowers (', {percent("n", "book", 1)}, '% of portfolio)') AS borrower_tooltip
    FROM (
        SELECT income_band, count(*) AS n, (SELECT count(*) FROM {DETAIL}) AS book
        FROM {DETAIL} WHERE @condition GROUP BY 1)""",
)

_AT_RISK_VALUE = total("if(is_risk = 1, loan_amnt, NULL)")

YIELD_AND_RECOVERY_MEASURES = f"""
    SELECT issue_year, purpose,
        {_fraction("sum(total_rec_prncp)", "sum(loan_amnt)")} AS principal_recovery_rate,
        {_fraction("sum(total_rec_int)", "sum(loan_amnt)")} AS net_yield,
        {_AT_RISK_VALUE} AS at_risk_value,
        {_fraction("sum(recoveries) FILTER (is_risk = 1)", _AT_RISK_VALUE)}
            AS at_risk_recovery_rate,
        avg(repayment_progress_pct) AS portfolio_progress
    FROM {_LOANS} GROUP BY ALL
"""

PAYMENTS_QOQ_CHANGE = _union_per_selection(
    ["36 months"],
    f"""SELECT issue_quarter, sliced AS total_payments,
        (whole - earlier)::DECIMAL(22,2) AS payments_qoq_change,
        (sliced - earlier)::DECIMAL(22,2) AS consistent_qoq_change
    FROM (
        SELECT *, coalesce(lag(sliced) OVER (ORDER BY issue_quarter), 0) AS earlier
        FROM (
            SELECT issue_quarter, {total("total_pymnt")} AS whole,
                {total("if(@condition, total_pymnt, NULL)")} AS sliced
            FROM {_LOANS} GROUP BY ALL))
    WHERE sliced IS NOT NULL""",
)

INTEREST_SHARE_MEASURE = _union_per_selection(
    ["B/36"],
    f"""SELECT issue_year, grade, earned AS total_interest,
        {_fraction("earned", "all_grades")} AS interest_share
    FROM (
        SELECT issue_year, grade, {total("total_rec_int")} AS earned
        FROM {_LOANS} WHERE @condition GROUP BY ALL)
    JOIN (
        SELECT issue_year, sum(total_rec_int) AS all_grades
        FROM {_LOANS} WHERE @name = 'all' OR term_months = 36 GROUP BY ALL
    ) USING (issue_year)""",
)


def _millions(column: str, places: int) -> str:
    rounded = ratio(f"sum({column})", "1000000", places)
    return f"format('{{:,.{places}f}}', {rounded}::DOUBLE)"


def _money_card(column: str) -> str:
    return f"replace('$' || {_millions(column, 1)} || 'M', '$-', '-$')"


def _single_value_or_default(column: str, default: str) -> str:
    return f"if(count(DISTINCT {column}) = 1, any_value({column}), '{default}')"


CARD_LABELS_AND_TITLES = _union_per_selection(
    ["E", "Rent", "36 months"],
    f"""SELECT concat({_money_card("loan_amnt")}, ' originated') AS originated_label,
        concat('$', {_millions("total_rec_int", 2)}, 'M earned') AS interest_label,
        concat({_money_card("out_prncp")}, ' outstanding') AS outstanding_label,
        'Risk Analysis — ' || {_single_value_or_default("grade", "All Grades")} AS risk_title,
        'Borrower Profile — ' || {_single_value_or_default("home_ownership", "All Borrowers")} AS borrower_title,
        'Repayment & Financial — ' || {_single_value_or_default("term_label", "All Terms")} AS repayment_title
    FROM {DETAIL} WHERE @condition""",
)

LOAN_DETAIL_EXPORT = f"SELECT {', '.join(DETAIL_COLUMNS)} FROM {_LOANS}"

SLICER_SUMMARY_TABLE = f"""
    SELECT grade, home_ownership, term_label, issue_quarter, count(*) AS loan_count,
        {AT_RISK_COUNT} AS at_risk_count, {total("loan_amnt")} AS total_originated,
        {total("total_pymnt")} AS total_payments, {total("total_rec_int")} AS total_interest,
        {total("out_prncp")} AS total_outstanding, avg(int_rate) AS avg_interest_rate,
        avg(annual_inc_capped) AS avg_annual_income,
        avg(repayment_progress_pct) AS avg_repayment_progress
    FROM {_LOANS} GROUP BY CUBE (grade, home_ownership, term_label, issue_quarter)
    HAVING count(*) > 0
"""
