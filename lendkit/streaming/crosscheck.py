"""DuckDB reference queries for the feed jobs' expected output after processing the full feed."""

from lendkit.crosscheck import (
    LATEST_LOAN_STATES,
    RISK_METRICS,
    VALID_LOAN,
    join_dimensions_sql,
    mean,
    total,
)
from lendkit.schema import DIMENSIONS, STATUS

_CURRENT_LOANS = f"""(
    FROM (FROM fact_loans UNION ALL BY NAME FROM ({LATEST_LOAN_STATES}))
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY feed_id NULLS LAST) = 1)"""

STREAM_FEED_UPSERT = f"""
    SELECT loan_id, feed_id, extracted_at, status_key, total_pymnt, out_prncp, recoveries
    FROM ({LATEST_LOAN_STATES})
"""

STREAM_RISK_BY_GRADE = f"""
    SELECT grade, grade_num, {RISK_METRICS}, {mean("int_rate")} AS avg_int_rate,
        {total("out_prncp")} AS total_outstanding
    FROM {_CURRENT_LOANS} JOIN dim_grade USING (grade_key) JOIN dim_status USING (status_key)
    GROUP BY ALL
"""

STREAM_QUARTERLY_DROP_ALERT = f"""
    SELECT *, coalesce(previous_payments > 0 AND total_payments < 0.8 * previous_payments, false)
        AS alert
    FROM (
        SELECT year, quarter_num, {total("total_pymnt")} AS total_payments,
            lag({total("total_pymnt")}) OVER (ORDER BY year, quarter_num) AS previous_payments
        FROM {_CURRENT_LOANS} JOIN dim_date USING (date_key) GROUP BY 1, 2)
"""

_UNKNOWN_KEY_PREDICATE = " OR ".join(
    f"({d.key} IS NOT NULL AND {d.key} NOT IN (SELECT {d.key} FROM {d.name}))"
    for d in DIMENSIONS
)

STREAM_DAILY_FEED_QUALITY = f"""
    SELECT make_timestamp(epoch_us(coalesce(extracted_at, received_at)))::DATE AS extract_day,
        count(*) AS deliveries,
        count(*) FILTER (epoch_us(received_at) - epoch_us(extracted_at) > 86400000000)
            AS late_deliveries,
        count(*) FILTER (NOT ({VALID_LOAN})) AS invalid_deliveries,
        count(*) FILTER ({_UNKNOWN_KEY_PREDICATE}) AS orphan_deliveries
    FROM (SELECT DISTINCT * FROM loan_feed) GROUP BY 1
"""

STREAM_NEWLY_AT_RISK_LOANS = f"""
    SELECT loan_id, feed_id, extracted_at AS first_reported_at, loan_status, out_prncp
    FROM loan_feed JOIN dim_status USING (status_key)
    WHERE is_risk = 1 AND extracted_at IS NOT NULL
        AND loan_id IN (SELECT loan_id FROM {join_dimensions_sql(STATUS)} WHERE is_risk = 0)
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY extracted_at, feed_id) = 1
"""
