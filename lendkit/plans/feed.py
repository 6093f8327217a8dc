"""Incrementally merge the loan feed into the fact table between full refreshes.

Both merges publish the new fact table together with ``rejected_feed_rows`` and a one-row
``feed_report``. In addition to its 31 columns, each loan has the version of the last feed row
applied to it and the merge ``outcome``: 'kept', 'updated' or 'inserted'. Merges are idempotent for
loan data, and upserting several feeds gives the same table in any order.

The feed is deduplicated to one row per loan and repartitioned to match the fact table's buckets, so
existing loans are read once and not shuffled. An unbucketed table is bucketed on its first merge.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, expr, lit

from lendkit.functions.conditions import first_violated_constraint
from lendkit.operators.concurrency import run_concurrently
from lendkit.operators.ranking import SortOrder, deduplicate_by_key
from lendkit.operators.stacking import union_by_name
from lendkit.schema import FACT, FEED, VERSION_COLUMNS, VERSIONED_FACT, Table
from lendkit.sources.warehouse import Warehouse


def latest_first_order() -> list[Column]:
    """Return the sort order that puts a loan's latest version first."""
    return [desc(column) for column in VERSION_COLUMNS]


def split_feed(feed: DataFrame, schema: Table = FEED) -> tuple[DataFrame, DataFrame]:
    """Split the feed into valid rows and deduplicated rejected rows with a ``reject_reason``."""
    reason = first_violated_constraint(schema)
    rejected = deduplicate_by_key(
        feed.where(reason.isNotNull()), "feed_id", ["received_at"]
    )
    return feed.where(reason.isNull()), rejected.withColumn("reject_reason", reason)


def get_latest_states(feed: DataFrame) -> DataFrame:
    """Return the latest valid feed row for each loan, regardless of arrival order."""
    valid, _ = split_feed(feed)
    return deduplicate_by_key(valid, "loan_id", latest_first_order())


def insert_new_loans(
    source: Warehouse, feed: DataFrame, target: Warehouse
) -> DataFrame:
    """Insert the first valid row received for each new loan. Existing loans are never updated."""
    policy = _MergePolicy(
        "feed_insert", FACT, ["received_at", "feed_id"], replaces="false"
    )
    return _merge(source, feed, target, policy)


def upsert_latest(source: Warehouse, feed: DataFrame, target: Warehouse) -> DataFrame:
    """Upsert the latest state of each loan in the feed, regardless of arrival order.

    A matched loan is left unchanged only if an earlier merge applied a newer version.
    """

    def version_sql(alias: str) -> str:
        return ", ".join(f"{alias}.{column}" for column in VERSION_COLUMNS)

    update_condition = f"({version_sql('delivered')}) >= ({version_sql('stored')})"
    return _merge(
        source,
        feed,
        target,
        _MergePolicy("feed_upsert", FEED, latest_first_order(), update_condition),
    )


class _MergePolicy(NamedTuple):
    """The validation rules, deduplication order and update condition for a merge job."""

    job: str
    rules: Table
    order: SortOrder
    replaces: str


def _merge(
    source: Warehouse, feed: DataFrame, target: Warehouse, policy: _MergePolicy
) -> DataFrame:
    valid, rejected = split_feed(feed, policy.rules)
    buckets = source.loan_buckets() or target.buckets_for_new_loans()
    existing = buckets.spread(source.read(VERSIONED_FACT)).alias("stored")
    incoming = buckets.spread(deduplicate_by_key(valid, FACT.key, policy.order)).alias(
        "delivered"
    )
    outcome_sql = f"""CASE
        WHEN stored.loan_id IS NULL THEN 'inserted'
        WHEN delivered.loan_id IS NOT NULL AND {policy.replaces} THEN 'updated'
        ELSE 'kept' END"""
    merge_exprs = [
        f"if(outcome = 'kept', stored.{c}, delivered.{c}) AS {c}"
        for c in existing.columns
    ]
    merged = (
        existing.join(incoming, expr("stored.loan_id = delivered.loan_id"), "full")
        .withColumn("outcome", expr(outcome_sql))
        .selectExpr(*merge_exprs, "outcome")
    )
    with target.publish(policy.job) as snapshot:
        fact, written_rejects = run_concurrently(
            target.spark,
            lambda: snapshot.write(FACT.name, merged, buckets),
            lambda: snapshot.write("rejected_feed_rows", rejected),
        )
        snapshot.write("feed_report", _summarize_merge(feed, fact, written_rejects))
    return fact


def _summarize_merge(
    feed: DataFrame, fact: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count feed rows by merge outcome, counting exact duplicates once.

    Reads back one column of each table, so the counts reflect what was actually written.
    """
    feed_ids = feed.select("feed_id").distinct()
    outcomes = [
        _tag_outcome(feed_ids, "read"),
        _tag_outcome(rejected, "rejected"),
        fact.select("outcome"),
    ]
    counts = [
        count_if(col("outcome") == outcome).alias(f"rows_{outcome}")
        for outcome in ("read", "inserted", "updated", "rejected")
    ]
    ignored_count = expr("rows_read - rows_inserted - rows_updated - rows_rejected")
    return (
        union_by_name(outcomes).agg(*counts).withColumn("rows_ignored", ignored_count)
    )


def _tag_outcome(df: DataFrame, outcome: str) -> DataFrame:
    return df.select(lit(outcome).alias("outcome"))
