"""The seven report views that analysts query with SQL.

They are defined in SQL because they are permanent views in the Spark catalog. Each returns the same
rows as the report it is named after.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lendkit.functions.bands import DTI_BANDS, INCOME_BANDS, Bands
from lendkit.functions.decimals import exact_sum_sql, quotient_sql
from lendkit.operators.concurrency import map_concurrently
from lendkit.schema import (
    DATE,
    DIMENSIONS,
    FACT,
    GRADE,
    OWNERSHIP,
    PURPOSE,
    STAR_TABLES,
    STATUS,
    Table,
)
from lendkit.sources.warehouse import Warehouse
from lendkit.star import DETAIL_COLUMNS, ISSUE_COLUMN_ALIASES, Star


@dataclass(frozen=True)
class ViewDefinition:
    """A view defined by SQL column expressions over the fact table inner-joined to ``dimensions``.

    ``loans`` is the SQL expression for the number of loans each view row represents.
    """

    dimensions: tuple[Table, ...]
    columns: Mapping[str, str]
    groups: str | None = None
    order: str | None = None
    loans: str = "loan_count"

    def statement(self, database: str) -> str:
        columns = ", ".join(f"{sql} AS {name}" for name, sql in self.columns.items())
        joins = " ".join(
            f"JOIN {database}.{dim.name} USING ({dim.key})" for dim in self.dimensions
        )
        query = f"SELECT {columns} FROM {database}.{FACT.name} {joins}"
        if not self.groups:
            return query
        return f"{query} GROUP BY {self.groups} ORDER BY {self.order or self.groups}"


def _passthrough_columns(*names: str) -> dict[str, str]:
    return dict(zip(names, names))


def _mean_sql(column: str, places: int = 2) -> str:
    return quotient_sql(exact_sum_sql(column), "count(*)", places)


def _sum_dollars_sql(column: str) -> str:
    return f"CAST({exact_sum_sql(column)} AS decimal(22,0))"


def _rank(bands: Bands) -> str:
    cases = " ".join(
        f"WHEN '{label}' THEN {rank}" for rank, label in enumerate(bands.labels, 1)
    )
    return f"CASE {bands.name} {cases} ELSE {len(bands.labels) + 1} END"


_AT_RISK_PCT = quotient_sql("sum(is_risk) * 100", "count(*)")
_RISK_METRICS = {
    "loan_count": "count(*)",
    "at_risk_count": "sum(is_risk)",
    "at_risk_pct": _AT_RISK_PCT,
}

VIEWS = {
    "vw_risk_by_grade": ViewDefinition(
        (GRADE, STATUS),
        {
            **_passthrough_columns("grade", "grade_num"),
            **_RISK_METRICS,
            "avg_int_rate": _mean_sql("int_rate"),
            "avg_dti": _mean_sql("dti"),
            "avg_loan_amnt": _mean_sql("loan_amnt"),
            "total_loan_amnt": _sum_dollars_sql("loan_amnt"),
        },
        groups="grade_num, grade",
    ),
    "vw_risk_by_purpose": ViewDefinition(
        (PURPOSE, STATUS),
        {
            **_passthrough_columns("purpose"),
            **_RISK_METRICS,
            "avg_int_rate": _mean_sql("int_rate"),
            "total_loan_amnt": _sum_dollars_sql("loan_amnt"),
            "risk_rank": f"row_number() OVER (ORDER BY {_AT_RISK_PCT} DESC, purpose)",
        },
        groups="purpose",
        order="loan_count DESC, purpose",
    ),
    "vw_risk_by_dti": ViewDefinition(
        (STATUS,),
        {
            **_passthrough_columns("dti_band"),
            "sort_order": _rank(DTI_BANDS),
            **_RISK_METRICS,
            "avg_dti": _mean_sql("dti"),
        },
        groups="dti_band",
        order="sort_order, dti_band",
    ),
    "vw_borrower_profile": ViewDefinition(
        (OWNERSHIP, STATUS),
        {
            **_passthrough_columns("income_band"),
            "sort_order": _rank(INCOME_BANDS),
            **_passthrough_columns("home_ownership"),
            "borrower_count": "count(*)",
            "avg_annual_inc": _mean_sql("annual_inc_capped", 0),
            "avg_loan_amnt": _mean_sql("loan_amnt", 0),
            "avg_loan_to_inc_pct": _mean_sql("loan_to_income_pct", 1),
            "at_risk_pct": _AT_RISK_PCT,
        },
        groups="income_band, home_ownership",
        order="sort_order, home_ownership, income_band",
        loans="borrower_count",
    ),
    "vw_repayment_by_grade": ViewDefinition(
        (GRADE,),
        {
            **_passthrough_columns("grade", "grade_num"),
            "loan_count": "count(*)",
            "total_originated": _sum_dollars_sql("loan_amnt"),
            "total_paid": exact_sum_sql("total_pymnt"),
            "total_interest_earned": exact_sum_sql("total_rec_int"),
            "total_principal_received": exact_sum_sql("total_rec_prncp"),
            "total_outstanding": exact_sum_sql("out_prncp"),
            "total_recoveries": exact_sum_sql("recoveries"),
            "avg_repayment_progress": _mean_sql("repayment_progress_pct"),
        },
        groups="grade_num, grade",
    ),
    "vw_repayment_by_quarter": ViewDefinition(
        (DATE,),
        {
            **_passthrough_columns("quarter_label", "year", "quarter_num"),
            "loan_count": "count(*)",
            "total_originated": _sum_dollars_sql("loan_amnt"),
            "total_payments_received": exact_sum_sql("total_pymnt"),
            "interest_earned": exact_sum_sql("total_rec_int"),
            "recoveries": exact_sum_sql("recoveries"),
        },
        groups="year, quarter_num, quarter_label",
    ),
    "vw_loan_detail": ViewDefinition(
        DIMENSIONS,
        _passthrough_columns(*DETAIL_COLUMNS)
        | {alias: column for column, alias in ISSUE_COLUMN_ALIASES.items()},
        loans="1",
    ),
}


def publish_views(warehouse: Warehouse, temporary: bool = False) -> None:
    """Create or replace the views in the session's current database.

    The views reflect the latest data published to the warehouse by any job sharing the catalog.
    They are visible to all sessions of that catalog for its lifetime (indefinitely with a
    metastore). ``temporary`` views are session-scoped and shadow the permanent ones.
    """
    spark = warehouse.spark
    database = warehouse.enter_in_catalog()
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"

    def create_view(name: str) -> None:
        spark.catalog.dropTempView(name)
        spark.sql(
            f"CREATE OR REPLACE {view_type} {name} AS {VIEWS[name].statement(database)}"
        )

    map_concurrently(spark, create_view, VIEWS)


def register_temp_views(star: Star) -> None:
    """Register the six star schema tables as temp views for use in ``spark.sql``."""
    for table in STAR_TABLES:
        star.table(table).createOrReplaceTempView(table.name)


def view_coverage(star: Star) -> DataFrame:
    """Return the row count and the covered and dropped loan counts for each published view."""
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count,"
        f" ifnull(sum({view.loans}), 0) AS loans_covered FROM {name}"
        for name, view in VIEWS.items()
    )
    total_loans = star.fact.agg(count("*")).scalar()
    coverage_df = star.fact.sparkSession.sql(counts_sql)
    return coverage_df.withColumn("loans_dropped", total_loans - col("loans_covered"))
