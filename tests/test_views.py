from lendkit import Star, Warehouse
from lendkit.plans.feed import upsert_latest
from lendkit.quality.repair import reclassify_status
from lendkit.reports import borrowers, repayment, risk
from lendkit.reports.views import VIEWS, publish_views
from lendkit.schema import FEED
from tests.builders import LATE, delivery, loans
from tests.comparing import rows_of, sorted_rows

REPORTS = vars(risk) | vars(borrowers) | vars(repayment) | {"loan_detail": Star.detail}


def query_risk_view(session) -> list[tuple]:
    return rows_of(
        session.sql("SELECT loan_count, at_risk_count FROM vw_risk_by_grade")
    )


def test_views_match_report_schema_rows_and_order(spark, any_folder):
    warehouse = Warehouse(spark, any_folder)
    publish_views(warehouse)
    for name, view in VIEWS.items():
        report_df = REPORTS[name.removeprefix("vw_")](warehouse.star())
        collect_rows = rows_of if view.groups else sorted_rows
        assert spark.table(name).dtypes == report_df.dtypes
        assert collect_rows(spark.table(name)) == collect_rows(report_df)


def test_republishing_replaces_views(spark, make_warehouse):
    publish_views(make_warehouse(fact_loans=loans({})), temporary=True)
    publish_views(make_warehouse(fact_loans=loans({}, {"status_key": LATE})))
    assert query_risk_view(spark) == [(2, 1)]


def test_views_reflect_later_writes_across_sessions(spark, make_warehouse):
    warehouse = make_warehouse(
        fact_loans=loans({}, {"status_key": LATE}), loan_feed=[delivery(1, 3)]
    )
    publish_views(warehouse)
    other_session = spark.newSession()
    assert query_risk_view(other_session) == [(2, 1)]

    reopened = Warehouse(spark, warehouse.root)
    reclassify_status(reopened.star(), reopened, "Late", at_risk=False)
    assert query_risk_view(other_session) == query_risk_view(spark) == [(2, 0)]
    upsert_latest(reopened, reopened.read(FEED), reopened)
    assert (
        query_risk_view(other_session)
        == query_risk_view(spark.newSession())
        == [(3, 0)]
    )
    assert warehouse.star().detail().count() == 2
