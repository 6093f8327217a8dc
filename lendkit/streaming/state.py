"""Streaming state, persisted as tables between batches so that it is not limited by memory.

All of a stream's tables share the same bucketing and are sorted by key. Each batch is repartitioned
to match and its keys are pushed down to the scans, so no stored row is shuffled and few are read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from lendkit.functions.decimals import exact_sum, sum_of_totals
from lendkit.operators.concurrency import run_concurrently
from lendkit.operators.ranking import SortOrder, deduplicate_by_key
from lendkit.operators.stacking import union_by_name
from lendkit.plans.feed import latest_first_order
from lendkit.schema import FACT, FEED, VERSION_COLUMNS, Table
from lendkit.sources.buckets import Buckets
from lendkit.sources.warehouse import Snapshot, Warehouse, read_parquet_paths

MAX_PARTS = 16

# Maximum number of keys in an IN filter. Larger key sets fall back to a min/max range filter.
MAX_LISTED_KEYS = 1000


def build_key_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate covering the integer keys in ``df``, so scans can skip files and pages."""
    keys = [str(value) for (value,) in df.select(key).take(MAX_LISTED_KEYS + 1)]
    if len(keys) > MAX_LISTED_KEYS:
        return col(key).between(*df.agg(F.min(key), F.max(key)).first())
    return expr(f"{key} IN ({', '.join(keys)})") if keys else lit(False)


class KeyedTable:
    """A merge-on-read table that keeps the first row per key by ``order``, across all batches.

    Each batch writes only its own deduplicated rows, so its cost doesn't grow with the table. Reads
    deduplicate across these parts within each bucket. Compaction runs every ``MAX_PARTS`` batches.
    """

    def __init__(self, warehouse: Warehouse, table: Table, order: SortOrder) -> None:
        spark = warehouse.spark
        self._warehouse = warehouse
        self._table = table
        self._order = order
        self._merged_name = f"{table.name}_merged"
        existing_buckets = (
            Buckets.of_folder(spark, path, table) for path in self._parts()
        )
        self.buckets = next(existing_buckets, None) or Buckets.usual(spark, table)

    def read(self) -> DataFrame:
        """Return the published rows, deduplicated by key."""
        df = self.candidates()
        return df if len(self._parts()) <= 1 else self._best(df)

    def is_empty(self) -> bool:
        """Return True if no batch has been published yet."""
        return not self._parts()

    def candidates(self) -> DataFrame:
        """Return the published rows, including superseded rows that are awaiting compaction."""
        if self.is_empty():
            return read_parquet_paths(self._warehouse.spark, self._table)
        return self._read(*self._parts())

    def add(self, df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Deduplicate a batch by key, write it to the snapshot and return the deduplicated rows."""
        deduped_df = self._write(
            self._table.name, df.selectExpr(*self._table.columns), snapshot
        )
        if len(self._parts()) >= MAX_PARTS:
            all_parts_df = self._read(snapshot.path(self._table.name), *self._parts())
            self._write(self._merged_name, all_parts_df, snapshot)
        return deduped_df

    def _write(self, name: str, df: DataFrame, snapshot: Snapshot) -> DataFrame:
        snapshot.write(name, self.buckets.spread(self._best(df)), self.buckets)
        return self._read(snapshot.path(name))

    def _read(self, *paths: str) -> DataFrame:
        return self.buckets.read(self._warehouse.spark, paths, self._table)

    def _best(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self._table.key, self._order)

    def _parts(self) -> list[str]:
        paths = []
        for snapshot in self._warehouse.snapshots():
            if snapshot.holds(self._merged_name):
                return [*paths, snapshot.path(self._merged_name)]
            if snapshot.holds(self._table.name):
                paths.append(snapshot.path(self._table.name))
        return paths


def write_loan_lookup(
    loans: DataFrame, buckets: Buckets, snapshot: Snapshot
) -> DataFrame:
    """Write the given fact columns as a lookup table with the stream's bucketing, and return it."""
    table = Table("stored_loans", FACT.pick(*loans.columns))
    snapshot.write(table.name, buckets.spread(loans), buckets)
    return buckets.read(loans.sparkSession, [snapshot.path(table.name)], table)


class LoanTotals:
    """Running ``loan_count`` and sums of ``amounts`` by ``keys``, over each loan's latest state.

    Each batch retracts its loans' previous contributions and adds their current ones. At startup,
    the same is done on top of the fact table totals for every loan delivered so far, so a restart
    also picks up a refreshed fact table.
    """

    def __init__(
        self,
        fact_df: DataFrame,
        target: Warehouse,
        keys: Sequence[str],
        amounts: Sequence[str],
    ) -> None:
        self._keys = keys
        self._amounts = amounts
        self._stored = fact_df.select("loan_id", *keys, *amounts)
        state_table = Table(
            "loan_states", FEED.pick(*self._stored.columns, *VERSION_COLUMNS)
        )
        self._states = KeyedTable(target, state_table, latest_first_order())
        self._totals = self._stored.groupBy(*keys).agg(
            count("*").alias("loan_count"), *map(exact_sum, amounts)
        )

    def start(self, snapshot: Snapshot) -> DataFrame:
        """Write the loan lookup table and the initial totals, and return those totals."""
        state_dfs = [] if self._states.is_empty() else [self._states.candidates()]
        deltas = [self._changes(self._stored, df) for df in state_dfs]
        self._stored, totals_df = run_concurrently(
            self._stored.sparkSession,
            lambda: write_loan_lookup(self._stored, self._states.buckets, snapshot),
            lambda: self._add(deltas, snapshot),
        )
        return totals_df

    def update(self, valid_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Write the batch's states and the new totals to the snapshot, and return those totals."""
        existing_df = union_by_name([self._stored, self._states.candidates()])
        incoming_df = self._states.add(valid_df, snapshot)
        pruned_df = existing_df.where(build_key_filter(incoming_df, "loan_id"))
        return self._add([self._changes(pruned_df, incoming_df)], snapshot)

    def _add(self, deltas: list[DataFrame], snapshot: Snapshot) -> DataFrame:
        updated_df = (
            union_by_name([self._totals, *deltas])
            .groupBy(*self._keys)
            .agg(
                F.sum("loan_count").alias("loan_count"),
                *map(sum_of_totals, self._amounts),
            )
        )
        self._totals = snapshot.write(
            "loan_totals", updated_df.where(col("loan_count") > 0)
        )
        return self._totals

    def _changes(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return deltas that add each incoming loan's latest state and retract its previous one."""
        matched_df = existing_df.join(
            incoming_df.select("loan_id"), "loan_id", "left_semi"
        )
        # Fact table rows have null version columns, so they sort before any feed version.
        version = struct(*VERSION_COLUMNS)

        def build_delta(sign: int) -> Column:
            amounts = [(col(amount) * sign).alias(amount) for amount in self._amounts]
            return struct(*self._keys, lit(sign).alias("loan_count"), *amounts)

        addition = max_by(build_delta(1), version)
        retraction = max_by(build_delta(-1), when(col("counted"), version))
        return (
            union_by_name([matched_df.withColumn("counted", lit(True)), incoming_df])
            .groupBy("loan_id")
            .agg(array(addition, retraction).alias("changes"))
            .select(inline("changes"))
            .where(col("loan_count").isNotNull())
        )
