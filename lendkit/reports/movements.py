"""Reports on portfolio changes since the fact table was loaded, based on the loan feed.

The fact table holds one state per loan, so on its own it only supports comparing issue cohorts.
Restatements in the feed add a calendar time axis. Invalid feed rows are excluded, as in a merge.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    expr,
    lead,
    row_number,
    trunc,
)

from lendkit.functions.decimals import TOTAL_TYPE, exact_sum, percentage
from lendkit.functions.times import utc_day
from lendkit.operators.joins import broadcast_if_small, join_one_to_one
from lendkit.operators.lineage import materialize_as_parquet
from lendkit.operators.ranking import deduplicate_by_key
from lendkit.operators.stacking import union_by_name
from lendkit.plans.feed import latest_first_order, get_latest_states, split_feed
from lendkit.reports.risk import risk_metrics
from lendkit.schema import STATUS
from lendkit.star import Star

_STATE_COLUMNS = ("loan_id", "status_key", "out_prncp", "total_pymnt")


def status_transitions(star: Star, feed: DataFrame) -> DataFrame:
    """Aggregate restated loans by stored and latest status, where both statuses are known.

    ``roll_rate_pct`` is each transition's share of the restated loans with the same stored status.
    """

    def build_status_lookup(prefix: str) -> DataFrame:
        statuses = broadcast_if_small(star.table(STATUS))
        return statuses.selectExpr(
            f"status_key AS {prefix}_key", f"loan_status AS {prefix}_status"
        )

    stored = star.fact.selectExpr("loan_id", "status_key AS from_key")
    restated = get_latest_states(feed).selectExpr(
        "loan_id", "status_key AS to_key", "out_prncp"
    )
    from_status_total = F.sum("loan_count").over(Window.partitionBy("from_status"))
    return (
        join_one_to_one(stored, restated, "loan_id")
        .join(build_status_lookup("from"), "from_key")
        .join(build_status_lookup("to"), "to_key")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("loan_count"), exact_sum("out_prncp", "total_outstanding")
        )
        .withColumn("roll_rate_pct", percentage(col("loan_count"), from_status_total))
        .orderBy("from_status", desc("loan_count"), "to_status")
    )


def book_by_month(star: Star, feed: DataFrame) -> DataFrame:
    """Return month-end portfolio totals for each UTC month in which a loan state was extracted.

    ``payments_reported`` is the month's increase in lifetime payments, including those of newly
    received loans. Loans with an unknown status are counted, but not as at risk.

    To avoid exploding each loan into a row per month, each state emits a positive delta in its
    first month and a negative delta in the month it is superseded. Running sums give the totals.
    """
    interval_totals = (
        _build_state_history(star.fact, feed)
        .groupBy("since", "until", "status_key")
        .agg(
            count("*").alias("loan_count"),
            exact_sum("out_prncp"),
            exact_sum("total_pymnt"),
        )
    )
    monthly_deltas = (
        star.look_up(interval_totals, [STATUS])
        .selectExpr("*", "stack(2, since, 1, until, -1) AS (month, sign)")
        .where("sign = 1 OR until IS NOT NULL")
        .groupBy("month")
        .agg(
            expr("sum(sign * loan_count) AS loans"),
            expr("sum(sign * loan_count * ifnull(is_risk, 0)) AS at_risk"),
            expr("sum(sign * out_prncp) AS outstanding"),
            expr("sum(sign * total_pymnt) AS paid"),
        )
    )
    running_window = Window.orderBy(asc_nulls_first("month"))
    return (
        monthly_deltas.select(
            "month",
            F.sum("loans").over(running_window).alias("loan_count"),
            F.sum("at_risk").over(running_window).alias("at_risk_count"),
            F.sum("outstanding")
            .over(running_window)
            .cast(TOTAL_TYPE)
            .alias("total_outstanding"),
            col("paid").cast(TOTAL_TYPE).alias("payments_reported"),
        )
        .where(col("month").isNotNull())
        .select("month", *risk_metrics(), "total_outstanding", "payments_reported")
        .orderBy("month")
    )


def _build_state_history(fact: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each month-end loan state with its validity interval, from ``since`` to ``until``.

    ``since`` is null for fact table states and ``until`` is null for current states. The feed is
    first deduplicated by loan and month, so window partitions stay small for often-updated loans.
    """
    valid, _ = split_feed(feed)
    with_month = valid.withColumn("since", trunc(utc_day("extracted_at"), "month"))
    loan_window = Window.partitionBy("loan_id").orderBy("since")
    feed_states = materialize_as_parquet(
        deduplicate_by_key(
            with_month, ["loan_id", "since"], latest_first_order()
        ).select(
            *_STATE_COLUMNS,
            "since",
            lead("since").over(loan_window).alias("until"),
            (row_number().over(loan_window) == 1).alias("is_first"),
        )
    )
    first_updates = feed_states.where("is_first").selectExpr(
        "loan_id", "since AS until"
    )
    stored_states = join_one_to_one(
        fact.select(*_STATE_COLUMNS), first_updates, "loan_id", "left"
    )
    return union_by_name([stored_states, feed_states.drop("is_first")])
