"""Bootstrap a warehouse from a folder of CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendkit.plans.refresh import create_tables, full_refresh
from lendkit.quality.star_checks import load_sanity_check
from lendkit.reports.views import publish_views
from lendkit.schema import GRADE, STATUS
from lendkit.sources.csv_files import open_delivery
from lendkit.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def set_up_warehouse(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Create the tables, load the delivery, verify it, publish the views and report by grade.

    Errors from any step propagate to the caller. The job is safe to rerun after a failure.
    """
    warehouse = Warehouse(spark, target)
    create_tables(warehouse)
    with open_delivery(spark, source) as delivery:
        full_refresh(delivery, warehouse)

    published = Warehouse(spark, target)
    verify_load(published)
    publish_views(published)
    grade_totals = published.star().totals(
        "grade", "grade_num", matching=(GRADE, STATUS)
    )
    return grade_totals.select(
        "grade",
        "grade_num",
        "loan_count",
        "at_risk_count",
        col("loan_amnt").alias("total_originated"),
        col("total_rec_int").alias("interest_earned"),
    )


def verify_load(warehouse: Warehouse) -> None:
    """Raise if the published row counts or summary metrics differ from those recorded at load."""
    expected = warehouse.read("load_check").first()
    actual = load_sanity_check(warehouse.star()).first()
    if actual != expected:
        raise RuntimeError(
            f"the load recorded {expected}, but the tables give {actual}"
        )
    if actual.total_loans < actual.fact_rows:
        orphan_count = actual.fact_rows - actual.total_loans
        logger.warning(
            "%d loans have no known status and are in no risk figure", orphan_count
        )
    logger.info("loaded %s: %s", warehouse.root, actual.asDict())
