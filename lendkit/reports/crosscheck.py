"""DuckDB reference SQL for cross-checking the report query results."""

from lendkit.crosscheck import (
    AT_RISK_COUNT,
    AT_RISK_PCT,
    DETAIL,
    DTI_LABELS,
    DTI_LEVEL,
    INCOME_LABELS,
    LATEST_LOAN_STATES,
    RISK_METRICS,
    SHARE_OF_LOANS,
    VALID_LOAN,
    band,
    join_dimensions_sql,
    mean,
    percent,
    ratio,
    total,
)
from lendkit.schema import DATE, GRADE, OWNERSHIP, PURPOSE, STATUS

PORTFOLIO_KPIS = f"""
    SELECT count(*) AS total_loans, {AT_RISK_COUNT} AS at_risk_loans, {AT_RISK_PCT} AS at_risk_pct,
        {mean("int_rate")} AS avg_int_rate, {mean("dti")} AS avg_dti,
        {total("loan_amnt", 0)} AS total_originated_usd
    FROM {DETAIL}
"""

RISK_BY_GRADE = f"""
    SELECT grade, grade_num, {RISK_METRICS}, {mean("int_rate")} AS avg_int_rate,
        {mean("dti")} AS avg_dti, {mean("loan_amnt")} AS avg_loan_amnt,
        {total("loan_amnt", 0)} AS total_loan_amnt
    FROM {join_dimensions_sql(GRADE, STATUS)} GROUP BY ALL
"""

GRADE_RISK = f"SELECT * EXCLUDE (grade_num, avg_loan_amnt, total_loan_amnt) FROM ({RISK_BY_GRADE})"

RISK_BY_PURPOSE = f"""
    SELECT *, (row_number() OVER (ORDER BY at_risk_pct DESC, purpose))::INT AS risk_rank
    FROM (
        SELECT purpose, {RISK_METRICS}, {mean("int_rate")} AS avg_int_rate,
            {total("loan_amnt", 0)} AS total_loan_amnt
        FROM {join_dimensions_sql(PURPOSE, STATUS)} GROUP BY ALL)
"""

PURPOSE_RISK_RANKING = (
    f"SELECT * EXCLUDE (total_loan_amnt, risk_rank) FROM ({RISK_BY_PURPOSE})"
)

RISK_BY_DTI = f"""
    SELECT dti_band, coalesce(list_position({DTI_LABELS}, dti_band), 5) AS sort_order,
        {RISK_METRICS}, {mean("dti")} AS avg_dti
    FROM {join_dimensions_sql(STATUS)} GROUP BY ALL
"""

DTI_RISK_PROFILE = f"SELECT * EXCLUDE (sort_order) FROM ({RISK_BY_DTI})"


def _crosstab_cell_sql(position: int) -> str:
    return mean(f"if(dti_band = {DTI_LABELS}[{position}], 100 * is_risk::INT, NULL)", 1)


GRADE_DTI_CROSSTAB = f"""
    SELECT grade, {_crosstab_cell_sql(1)} AS low_dti, {_crosstab_cell_sql(2)} AS medium_dti,
        {_crosstab_cell_sql(3)} AS high_dti, {_crosstab_cell_sql(4)} AS very_high_dti
    FROM {join_dimensions_sql(GRADE, STATUS)} GROUP BY ALL
"""

STATUS_BREAKDOWN = f"""
    SELECT loan_status, is_risk, count(*) AS loan_count, {SHARE_OF_LOANS} AS pct_of_portfolio
    FROM {DETAIL} GROUP BY 1, 2
"""

OWNERSHIP_RISK = f"""
    SELECT home_ownership, {RISK_METRICS}, {mean("int_rate")} AS avg_int_rate,
        {mean("annual_inc_capped", 0)} AS avg_income
    FROM {DETAIL} GROUP BY ALL
"""

DELINQUENCY_RISK = f"""
    SELECT if(delinq_2yrs IN (0, 1, 2), delinq_2yrs::VARCHAR, '3+')
            || if(delinq_2yrs = 1, ' delinquency', ' delinquencies') AS delinq_bucket,
        {RISK_METRICS}
    FROM {DETAIL} GROUP BY ALL
"""

RATE_SPREAD_BY_GRADE = f"""
    SELECT grade, {ratio("s0", "n0")} AS avg_rate_current, {ratio("s1", "n1")} AS avg_rate_at_risk,
        {ratio("s1 * n0 - s0 * n1", "n0 * n1")} AS rate_spread
    FROM (
        SELECT grade,
            sum(int_rate) FILTER (is_risk = 0) AS s0, count(*) FILTER (is_risk = 0) AS n0,
            sum(int_rate) FILTER (is_risk = 1) AS s1, count(*) FILTER (is_risk = 1) AS n1
        FROM {DETAIL} GROUP BY ALL)
"""

TOP_RISK_LOANS = f"""
    SELECT loan_id, grade, sub_grade, purpose, home_ownership, loan_amnt, int_rate, dti,
        loan_status, risk_label, repayment_progress_pct
    FROM {DETAIL} WHERE is_risk = 1
    QUALIFY row_number() OVER (ORDER BY int_rate DESC, dti DESC, loan_id) <= 10
"""

TOP_RISK_LOANS_PER_CELL = f"""
    SELECT issue_date, grade, (row_number() OVER cell)::INT AS risk_rank,
        loan_id, loan_amnt, int_rate, dti, loan_status
    FROM (SELECT *, full_date AS issue_date FROM {DETAIL} WHERE is_risk = 1)
    WINDOW cell AS (PARTITION BY issue_date, grade ORDER BY int_rate DESC, dti DESC, loan_id)
    QUALIFY risk_rank <= 10
"""

BORROWER_PROFILE = f"""
    SELECT income_band, coalesce(list_position({INCOME_LABELS}, income_band), 6) AS sort_order,
        home_ownership, count(*) AS borrower_count,
        {mean("annual_inc_capped", 0)} AS avg_annual_inc, {mean("loan_amnt", 0)} AS avg_loan_amnt,
        {mean("loan_to_income_pct", 1)} AS avg_loan_to_inc_pct, {AT_RISK_PCT} AS at_risk_pct
    FROM {join_dimensions_sql(OWNERSHIP, STATUS)} GROUP BY ALL
"""

INCOME_DISTRIBUTION = f"""
    SELECT income_band, count(*) AS borrower_count, {mean("annual_inc_capped", 0)} AS avg_income,
        {mean("loan_amnt", 0)} AS avg_loan_amnt, {mean("loan_to_income_pct", 1)} AS avg_lti_pct
    FROM {DETAIL} GROUP BY ALL
"""

OWNERSHIP_BREAKDOWN = f"""
    SELECT home_ownership, count(*) AS borrower_count, {SHARE_OF_LOANS} AS pct_of_portfolio,
        {mean("annual_inc_capped", 0)} AS avg_income, {mean("loan_amnt", 0)} AS avg_loan_amnt
    FROM {DETAIL} GROUP BY 1
"""

EMPLOYMENT_DISTRIBUTION = f"""
    SELECT emp_length, emp_length_num, count(*) AS borrower_count,
        {mean("annual_inc_capped", 0)} AS avg_income, {AT_RISK_PCT} AS at_risk_pct
    FROM {DETAIL} GROUP BY ALL
"""

PURPOSE_VOLUME = f"""
    SELECT purpose, count(*) AS loan_count, {SHARE_OF_LOANS} AS pct_of_portfolio,
        {mean("loan_amnt", 0)} AS avg_loan_amnt, {total("loan_amnt", 0)} AS total_originated
    FROM {DETAIL} GROUP BY 1
"""

LOAN_SIZE_DISTRIBUTION = f"""
    SELECT loan_size_band, count(*) AS loan_count, {mean("int_rate")} AS avg_int_rate,
        {mean("dti")} AS avg_dti, {AT_RISK_PCT} AS at_risk_pct
    FROM {DETAIL} GROUP BY ALL
"""

FINANCIAL_KPIS = f"""
    SELECT {total("loan_amnt", 0)} AS total_originated, {total("total_pymnt")} AS total_collected,
        {total("total_rec_int")} AS interest_earned,
        {total("total_rec_prncp")} AS principal_received,
        {total("out_prncp")} AS principal_outstanding, {total("recoveries")} AS total_recoveries,
        {total("collection_recovery_fee")} AS collection_fees,
        {mean("repayment_progress_pct")} AS avg_repayment_progress_pct,
        {percent("sum(total_rec_prncp)", "sum(loan_amnt)")} AS principal_recovery_rate_pct
    FROM {DETAIL}
"""

REPAYMENT_BY_GRADE = f"""
    SELECT grade, grade_num, count(*) AS loan_count, {total("loan_amnt", 0)} AS total_originated,
        {total("total_pymnt")} AS total_paid, {total("total_rec_int")} AS total_interest_earned,
        {total("total_rec_prncp")} AS total_principal_received,
        {total("out_prncp")} AS total_outstanding, {total("recoveries")} AS total_recoveries,
        {mean("repayment_progress_pct")} AS avg_repayment_progress
    FROM {join_dimensions_sql(GRADE)} GROUP BY ALL
"""

INTEREST_BY_GRADE = f"""
    SELECT grade, grade_num, loan_count, total_originated, total_interest_earned,
        {percent("total_interest_earned", "sum(total_interest_earned) OVER ()")}
            AS interest_share_pct,
        avg_repayment_progress
    FROM ({REPAYMENT_BY_GRADE})
"""

REPAYMENT_BY_QUARTER = f"""
    SELECT quarter_label, year, quarter_num, count(*) AS loan_count,
        {total("loan_amnt", 0)} AS total_originated,
        {total("total_pymnt")} AS total_payments_received,
        {total("total_rec_int")} AS interest_earned, {total("recoveries")} AS recoveries
    FROM {join_dimensions_sql(DATE)} GROUP BY ALL
"""

QUARTERLY_TREND = f"SELECT * EXCLUDE (year, quarter_num) FROM ({REPAYMENT_BY_QUARTER})"

AT_RISK_EXPOSURE = f"""
    SELECT {total("loan_amnt", 0)} AS at_risk_loan_value,
        {total("recoveries")} AS recoveries_collected,
        {percent("sum(recoveries)", "sum(loan_amnt)")} AS recovery_rate_pct,
        count(*) AS at_risk_loan_count
    FROM {DETAIL} WHERE is_risk = 1
"""

_PROGRESS_LABELS = "['0–20%', '20–40%', '40–60%', '60–80%', '80–100%']"

PROGRESS_DISTRIBUTION = f"""
    SELECT {band(_PROGRESS_LABELS, "repayment_progress_pct", 20, 40, 60, 80)} AS progress_bucket,
        count(*) AS loan_count, {mean("int_rate")} AS avg_int_rate, {AT_RISK_PCT} AS at_risk_pct
    FROM {DETAIL} GROUP BY ALL
"""

YIELD_BY_GRADE = f"""
    SELECT grade, grade_num, {total("total_rec_int")} AS interest_earned,
        {total("loan_amnt", 0)} AS total_originated,
        {percent("sum(total_rec_int)", "sum(loan_amnt)", 3)} AS yield_pct
    FROM {DETAIL} GROUP BY ALL
"""

TERM_COMPARISON = f"""
    SELECT term_label, count(*) AS loan_count, {mean("loan_amnt", 0)} AS avg_loan_amnt,
        {mean("int_rate")} AS avg_int_rate, {mean("repayment_progress_pct")} AS avg_progress_pct,
        {AT_RISK_PCT} AS at_risk_pct, {mean("total_rec_int")} AS avg_interest_earned
    FROM {DETAIL} GROUP BY ALL
"""

QUARTERLY_PAYMENT_DROP_ALERT = f"""
    WITH quarters AS (
        SELECT grade, year, quarter_num, {total("total_pymnt")} AS paid
        FROM {join_dimensions_sql(DATE, GRADE)} GROUP BY year, quarter_num, ROLLUP (grade)
    ), paired AS (
        SELECT *, lag(paid) OVER (PARTITION BY grade ORDER BY year, quarter_num) AS earlier
        FROM quarters
    )
    SELECT grade, year, quarter_num, paid AS total_payments, earlier AS previous_payments,
        if(earlier > 0, {percent("paid - earlier", "earlier")}, NULL) AS change_pct,
        coalesce(earlier > 0 AND paid * 5 < earlier * 4, false) AS alert
    FROM paired
"""

UNDERWRITING_SCREEN_BACKTEST = f"""
    WITH screens AS (
        SELECT (n // 4 + 1)::INT AS min_grade_num, (n % 4 + 1)::INT AS min_dti_level
        FROM range(28) AS numbers(n)
    ), decided AS (
        SELECT *, grade_num >= min_grade_num AND {DTI_LEVEL} >= min_dti_level AS declined
        FROM screens LEFT JOIN (FROM {join_dimensions_sql(GRADE, STATUS)}) ON true
    )
    SELECT min_grade_num, min_dti_level, count(*) FILTER (declined) AS declined_loans,
        sum(if(declined, is_risk, 0))::BIGINT AS declined_at_risk,
        {total("if(declined AND is_risk = 1, loan_amnt, 0)")} AS avoided_exposure,
        {total("if(declined, total_rec_int, 0)")} AS forgone_interest,
        {mean("if(declined, NULL, 100 * is_risk::INT)")} AS accepted_at_risk_pct
    FROM decided GROUP BY ALL
"""

PRICING_AND_RECOVERY_BY_GRADE = f"""
    WITH loans AS (FROM {join_dimensions_sql(GRADE, STATUS)}),
    best AS (FROM loans WHERE grade_num = (SELECT min(grade_num) FROM loans)),
    grades AS (
        SELECT grade, grade_num, count(*) AS n, sum(int_rate) AS s, {AT_RISK_COUNT} AS r,
            (SELECT count(*) FROM best) AS n0, (SELECT sum(int_rate) FROM best) AS s0,
            (SELECT {AT_RISK_COUNT} FROM best) AS r0,
            {total("if(is_risk = 1, loan_amnt, 0)")} AS at_risk_value,
            {total("if(is_risk = 1, recoveries - collection_recovery_fee, 0)")} AS net_recoveries
        FROM loans GROUP BY 1, 2
    )
    SELECT grade, grade_num, {ratio("s * n0 - s0 * n", "n * n0")} AS rate_premium,
        {percent("r * n0 - r0 * n", "n * n0")} AS risk_premium,
        100 * (r * n0 - r0 * n) > s * n0 - s0 * n AS underpriced, at_risk_value, net_recoveries,
        {percent("net_recoveries", "at_risk_value")} AS net_recovery_pct
    FROM grades
"""

RISK_DRIVER_RANKING = f"""
    WITH levels AS (
        SELECT driver, count(*) AS n, count(*) FILTER (is_risk = 1) AS r
        FROM (FROM {DETAIL}) UNPIVOT INCLUDE NULLS (level FOR driver IN (
            grade, dti_band, purpose, home_ownership, income_band, loan_size_band, emp_length,
            term_label))
        GROUP BY driver, level
    ), expected AS (
        SELECT *, n * sum(r) OVER attribute / sum(n) OVER attribute AS e
        FROM levels WINDOW attribute AS (PARTITION BY driver)
    ), strengths AS (
        SELECT driver, count(*) AS level_count, min(r / n) AS lowest_rate,
            max(r / n) AS highest_rate,
            sqrt(sum(if(e IN (0, n), 0, (r - e) ** 2 / e + (r - e) ** 2 / (n - e))) / sum(n))
                AS cramers_v
        FROM expected GROUP BY ALL
    )
    SELECT *, (row_number() OVER (ORDER BY round(cramers_v, 12) DESC, driver))::INT AS driver_rank
    FROM strengths
"""


def _view_coverage_sql(view_name: str, from_clause: str, grain: str) -> str:
    return f"""
        SELECT '{view_name}' AS view_name, count(DISTINCT ({grain})) AS row_count,
            count(*) AS loans_covered, (SELECT count(*) FROM fact_loans) - count(*) AS loans_dropped
        FROM {from_clause}
    """


PUBLISH_REPORT_VIEWS = " UNION ALL ".join(
    [
        _view_coverage_sql(
            "vw_risk_by_grade", join_dimensions_sql(GRADE, STATUS), "grade, grade_num"
        ),
        _view_coverage_sql(
            "vw_risk_by_purpose", join_dimensions_sql(PURPOSE, STATUS), "purpose"
        ),
        _view_coverage_sql("vw_risk_by_dti", join_dimensions_sql(STATUS), "dti_band"),
        _view_coverage_sql(
            "vw_borrower_profile",
            join_dimensions_sql(OWNERSHIP, STATUS),
            "income_band, home_ownership",
        ),
        _view_coverage_sql(
            "vw_repayment_by_grade", join_dimensions_sql(GRADE), "grade, grade_num"
        ),
        _view_coverage_sql(
            "vw_repayment_by_quarter",
            join_dimensions_sql(DATE),
            "quarter_label, year, quarter_num",
        ),
        _view_coverage_sql("vw_loan_detail", DETAIL, "loan_id"),
    ]
)

STATUS_TRANSITIONS = f"""
    SELECT was.loan_status AS from_status, now.loan_status AS to_status, count(*) AS loan_count,
        {total("restated.out_prncp")} AS total_outstanding,
        {percent("count(*)", "sum(count(*)) OVER (PARTITION BY was.loan_status)")} AS roll_rate_pct
    FROM fact_loans JOIN ({LATEST_LOAN_STATES}) AS restated USING (loan_id)
    JOIN dim_status AS was ON was.status_key = fact_loans.status_key
    JOIN dim_status AS now ON now.status_key = restated.status_key
    GROUP BY 1, 2
"""

BOOK_BY_MONTH = f"""
    WITH delivered AS (
        SELECT *, date_trunc('month', make_timestamp(epoch_us(extracted_at)))::DATE AS since
        FROM loan_feed WHERE extracted_at IS NOT NULL AND {VALID_LOAN}
    ), books AS (
        SELECT month, coalesce(is_risk, 0) AS is_risk, out_prncp, total_pymnt
        FROM (SELECT DISTINCT since AS month FROM delivered)
        JOIN (FROM fact_loans UNION ALL BY NAME FROM delivered) ON coalesce(since <= month, true)
        LEFT JOIN dim_status USING (status_key)
        QUALIFY row_number() OVER (
            PARTITION BY month, loan_id
            ORDER BY extracted_at DESC NULLS LAST, received_at DESC, feed_id DESC) = 1
    )
    SELECT month, {RISK_METRICS}, {total("out_prncp")} AS total_outstanding,
        (sum(total_pymnt) - coalesce(
            lag(sum(total_pymnt)) OVER (ORDER BY month),
            (SELECT sum(total_pymnt) FROM fact_loans),
            0))::DECIMAL(22,2) AS payments_reported
    FROM books GROUP BY month
"""
