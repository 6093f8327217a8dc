"""Compare each query that has a SQL equivalent with DuckDB's result on the same tables."""

from importlib import import_module

import pytest

from lendkit.catalog import get_all_queries, get_package_queries
from tests.comparing import assert_matches_sql, settings

STATEMENTS = {
    name: statement
    for package in ("plans", "quality", "reports", "dashboards", "streaming")
    for name in get_package_queries(package)
    if (
        statement := getattr(
            import_module(f"lendkit.{package}.crosscheck"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb(spark, any_folder, name):
    assert_matches_sql(
        get_all_queries()[name](spark, any_folder), any_folder, STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_date_dimension",
        "build_label_dimensions",
        "cap_income_and_ratios",
        "fact_csv_typed_read",
        "book_by_month",
        "borrower_page_dataset",
        "payments_qoq_change",
        "stream_daily_feed_quality",
    ],
)
def test_result_does_not_depend_on_session_settings(spark, awkward_folder, name):
    conf_overrides = {
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, conf_overrides):
        result_df = get_all_queries()[name](spark, awkward_folder)
        assert_matches_sql(result_df, awkward_folder, STATEMENTS[name])
