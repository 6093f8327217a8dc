"""Streaming jobs that maintain summaries, alerts and a watch list from the loan feed.

Results are independent of row order, duplicate deliveries and micro-batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from lendkit.functions.conditions import any_of, first_violated_constraint
from lendkit.functions.times import MICROSECONDS_PER_HOUR, utc_day
from lendkit.operators.lineage import staged
from lendkit.operators.ranking import deduplicate_by_key
from lendkit.operators.stacking import union_by_name
from lendkit.plans.feed import split_feed
from lendkit.reports.figures import mean
from lendkit.reports.repayment import SHARP_DROP_PCT, payment_drops
from lendkit.reports.risk import risk_metrics
from lendkit.schema import DATE, DIMENSIONS, FACT, FEED, GRADE, STATUS, Field, Table
from lendkit.sources.warehouse import Snapshot, Warehouse
from lendkit.star import Rollup, Star, match_flag
from lendkit.streaming.batches import start_snapshot_stream
from lendkit.streaming.state import (
    KeyedTable,
    LoanTotals,
    build_key_filter,
    write_loan_lookup,
)

RISK_BY_GRADE = "risk_by_grade"
PAYMENT_ALERTS = "payment_alerts"
DAILY_QUALITY = "daily_feed_quality"

QUALITY_COUNT_COLUMNS = (
    "deliveries",
    "late_deliveries",
    "invalid_deliveries",
    "orphan_deliveries",
)

_DELIVERIES = Table(
    "deliveries",
    (
        FEED.field("feed_id"),
        Field("extract_day", "date"),
        *(Field(name, "bigint") for name in QUALITY_COUNT_COLUMNS),
    ),
)

_WATCH_LIST = Table(
    "watch_list",
    (
        *FEED.pick("loan_id", "feed_id"),
        Field("first_reported_at", "timestamp"),
        STATUS.field("loan_status"),
        FEED.field("out_prncp"),
    ),
)
_EARLIEST_FIRST = ("first_reported_at", "feed_id")


def start_risk_by_grade(
    feed: DataFrame, star: Star, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``RISK_BY_GRADE`` as the feed updates and inserts loans."""
    dimensions = (GRADE, STATUS)

    def summarize(totals_df: DataFrame) -> DataFrame:
        rollup = Rollup.of_totals(star.look_up(totals_df, dimensions))
        return rollup.totals("grade", "grade_num", matching=dimensions).select(
            "grade",
            "grade_num",
            *risk_metrics(),
            mean("int_rate").alias("avg_int_rate"),
            col("out_prncp").alias("total_outstanding"),
        )

    totals = LoanTotals(
        star.fact, target, [GRADE.key, STATUS.key], ["int_rate", "out_prncp"]
    )
    return _start_summary_stream(RISK_BY_GRADE, feed, totals, summarize, target, every)


def start_payment_alerts(
    feed: DataFrame,
    star: Star,
    target: Warehouse,
    below_pct: float = SHARP_DROP_PCT,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``PAYMENT_ALERTS``, clearing alerts that no longer apply."""

    def summarize(totals_df: DataFrame) -> DataFrame:
        rollup = Rollup.of_totals(star.look_up(totals_df, [DATE]))
        quarterly_df = rollup.totals("issue_year", "quarter_num", matching=[DATE])
        return payment_drops(quarterly_df, [], below_pct).drop("change_pct")

    totals = LoanTotals(star.fact, target, [DATE.key], ["total_pymnt"])
    return _start_summary_stream(PAYMENT_ALERTS, feed, totals, summarize, target, every)


def start_daily_quality(
    feed: DataFrame,
    star: Star,
    target: Warehouse,
    late_after_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts late, invalid and orphan deliveries per day in ``DAILY_QUALITY``.

    Deliveries are grouped by the UTC date of ``extracted_at``, falling back to ``received_at``.
    """
    deliveries = KeyedTable(target, _DELIVERIES, ["feed_id"])

    def write_batch(batch_df: DataFrame, snapshot: Snapshot) -> None:
        incoming_df = deliveries.add(
            _compute_quality_flags(star.look_up(batch_df), late_after_hours), snapshot
        )
        existing_df = deliveries.candidates().where(
            build_key_filter(incoming_df, "feed_id")
        )
        duplicates_df = existing_df.join(incoming_df, "feed_id", "left_semi")
        dfs = [incoming_df.join(duplicates_df, "feed_id", "left_anti")]
        if target.holds(DAILY_QUALITY):
            dfs.append(target.read(DAILY_QUALITY))
        counts = [F.sum(name).alias(name) for name in QUALITY_COUNT_COLUMNS]
        snapshot.write(
            DAILY_QUALITY, union_by_name(dfs).groupBy("extract_day").agg(*counts)
        )

    return start_snapshot_stream(DAILY_QUALITY, feed, target, write_batch, every)


def start_watch_list(
    feed: DataFrame, star: Star, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start the :func:`watch_list` stream. At-risk rows count even if other fields are invalid."""
    watch_table = KeyedTable(target, _WATCH_LIST, _EARLIEST_FIRST)
    good_standing_df = star.loans([STATUS]).where(col("is_risk") == 0).select("loan_id")

    def initialize(snapshot: Snapshot) -> None:
        nonlocal good_standing_df
        good_standing_df = write_loan_lookup(
            good_standing_df, watch_table.buckets, snapshot
        )

    def write_batch(batch_df: DataFrame, snapshot: Snapshot) -> None:
        at_risk_df = (
            star.look_up(batch_df.dropna(subset=["loan_id", "extracted_at"]), [STATUS])
            .where(col("is_risk") == 1)
            .withColumnRenamed("extracted_at", "first_reported_at")
            .select(*_WATCH_LIST.columns)
        )
        with staged(
            deduplicate_by_key(at_risk_df, "loan_id", _EARLIEST_FIRST)
        ) as earliest_df:
            pruned_df = good_standing_df.where(build_key_filter(earliest_df, "loan_id"))
            watch_table.add(
                pruned_df.join(watch_table.buckets.spread(earliest_df), "loan_id"),
                snapshot,
            )

    return start_snapshot_stream(
        _WATCH_LIST.name, feed, target, write_batch, every, initialize
    )


def watch_list(target: Warehouse) -> DataFrame:
    """Return the earliest at-risk report for each loan that was stored in good standing."""
    return KeyedTable(target, _WATCH_LIST, _EARLIEST_FIRST).read()


def _start_summary_stream(
    name: str,
    feed: DataFrame,
    totals: LoanTotals,
    summarize: Callable[[DataFrame], DataFrame],
    target: Warehouse,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that publishes a summary of the totals at startup and after each batch."""

    def initialize(snapshot: Snapshot) -> None:
        snapshot.write(name, summarize(totals.start(snapshot)))

    def write_batch(batch_df: DataFrame, snapshot: Snapshot) -> None:
        valid_df, _ = split_feed(batch_df)
        snapshot.write(name, summarize(totals.update(valid_df, snapshot)))

    return start_snapshot_stream(name, feed, target, write_batch, every, initialize)


def _compute_quality_flags(df: DataFrame, late_after_hours: int) -> DataFrame:
    """Return each feed row's ID, extract date and a 0/1 flag for each quality metric."""
    extracted_us = unix_micros("extracted_at")
    received_us = unix_micros("received_at")
    is_late = received_us - extracted_us > late_after_hours * MICROSECONDS_PER_HOUR
    is_invalid = first_violated_constraint(FACT).isNotNull()
    is_orphan = any_of(
        col(d.key).isNotNull() & col(match_flag(d)).isNull() for d in DIMENSIONS
    )
    flags = [
        when(condition, 1).otherwise(0).cast("bigint").alias(name)
        for name, condition in zip(
            QUALITY_COUNT_COLUMNS, [lit(True), is_late, is_invalid, is_orphan]
        )
    ]
    day = utc_day(coalesce("extracted_at", "received_at"))
    return df.select("feed_id", day.alias("extract_day"), *flags)
