import math
import statistics
from collections import defaultdict
from decimal import Decimal
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lendkit.operators import joins
from lendkit.operators.concurrency import map_concurrently
from lendkit.operators.lineage import materialize, staged
from lendkit.operators.quantiles import exact_median, exact_percentile
from lendkit.operators.ranking import (
    deduplicate_by_key,
    with_row_number,
    top_n_per_group,
)
from lendkit.operators.stacking import create_literal_df
from lendkit.schema import FACT
from tests.builders import loans
from tests.comparing import (
    NO_AUTOMATIC_BROADCAST,
    get_physical_plan,
    settings,
    sorted_rows,
    collect_as_dict,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows with skewed keys: a third have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 50 END AS key"
    return spark.range(0, 3000, numPartitions=6).selectExpr(
        "id", key_expr, "hash(id) % 20 AS score"
    )


def group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def test_lookup_join_preserves_all_rows_and_matches_null_keys(
    spark, skewed, either_join
):
    names = {0: "hot", 1: "one", None: "none"}
    entries = [{"key": key, "name": name} for key, name in names.items()]
    lookup = create_literal_df(spark, entries, "key bigint, name string")
    joined = joins.join_lookup(skewed, lookup, ["key"], "left", spread_by="id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == (
        either_join == "broadcast"
    )
    assert joined.columns == ["id", "key", "score", "name"]
    expected = {row.id: names.get(row.key) for row in skewed.collect()}
    assert sorted_rows(joined, "id", "name") == sorted(expected.items())


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROW_BYTES", -1)
    with settings(spark, NO_AUTOMATIC_BROADCAST | NO_PARTITION_COALESCING):
        joined = joins.join_lookup(
            skewed, spark.range(1).toDF("key"), ["key"], spread_by="id"
        )
        partition_counts = joined.groupBy(spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < 400


def test_one_to_one_join_does_not_shuffle_bucketed_table(
    spark, make_warehouse, either_join
):
    warehouse = make_warehouse(fact_loans=loans(*[{}] * 20))
    warehouse.bucket_loans(8)
    lookup = spark.range(18, 30, numPartitions=2).selectExpr(
        "id AS loan_id", "-id AS mark"
    )
    joined = joins.join_one_to_one(warehouse.read(FACT), lookup, "loan_id")
    assert get_physical_plan(joined).count("hashpartitioning(") == (
        either_join == "shuffled"
    )
    assert sorted_rows(joined, "loan_id", "mark") == [(18, -18), (19, -19), (20, -20)]


@pytest.mark.parametrize("planned_up_to", ["1000", "-1"])
def test_top_n_per_group_matches_full_sort(spark, skewed, planned_up_to):
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": planned_up_to}
    ):
        top_n_df = top_n_per_group(skewed, ["key"], ["score", "id"], 4, "rank")
        actual = group_rows(sorted_rows(top_n_df, "key", "rank", "score", "id"))
    expected = {
        key: [(rank, *row) for rank, row in enumerate(rows[:4], 1)]
        for key, rows in group_rows(sorted_rows(skewed, "key", "score", "id")).items()
    }
    assert actual == expected


def test_deduplicate_by_key_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(deduplicate_by_key(skewed, "key", ["id"]))
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning(key")


def test_row_numbers_are_consecutive_across_partitions(spark, skewed, either_join):
    with settings(spark, NO_PARTITION_COALESCING):
        numbered = with_row_number(skewed, "key", ["score", "id"], "number")
        groups = group_rows(sorted_rows(numbered, "key", "score", "id", "number"))
    assert sum(map(len, groups.values())) == 3000
    for rows in groups.values():
        assert [number for *_, number in rows] == list(range(1, len(rows) + 1))


def amounts(count: int) -> list[Decimal]:
    rng = Random(count)
    common_cents = [0, 99_999, 100_000, -1, -100_000, 4_000_000]
    cents = [
        rng.choice([*common_cents, rng.randint(-(10**7), 10**9)]) for _ in range(count)
    ]
    return [Decimal(value) / 100 for value in cents]


def test_exact_median_matches_python_median_per_group(spark, either_join):
    groups = {str(size): amounts(size) for size in (1, 2, 3, 4, 10, 11, 500, 501)}
    groups |= {
        None: amounts(6),
        "far apart": [Decimal(-5000), Decimal("9999999999.99")],
    }
    rows = [
        {"g": name, "x": x} for name, values in groups.items() for x in [*values, None]
    ]
    df = create_literal_df(spark, rows, "g string, x decimal(12,2)").repartition(3)
    assert collect_as_dict(exact_median(df, "x", ["g"], "median"), "g", "median") == {
        name: float(statistics.median(values)) for name, values in groups.items()
    }


@pytest.mark.parametrize("percent", [0, 7, 50, 99, 99.9, 100])
def test_exact_percentile_uses_nearest_rank(spark, percent):
    values = [Decimal(n * 37) for n in range(-100, 200)]
    df = create_literal_df(
        spark, [{"x": x} for x in [*values, None]], "x decimal(12,2)"
    )
    rank = max(1, math.ceil(len(values) * Decimal(str(percent)) / 100))
    assert exact_percentile(df, "x", percent) == values[rank - 1]


def test_exact_percentile_returns_none_for_all_nulls_and_rejects_invalid_percent(spark):
    df = create_literal_df(spark, [{"x": None}], "x decimal(12,2)")
    assert exact_percentile(df, "x", 50) is None
    with pytest.raises(ValueError):
        exact_percentile(df, "x", 101)


def test_small_materialized_aggregate_is_regrouped_without_shuffle(skewed):
    counts = materialize(skewed.groupBy("key", "score").count())
    assert "Exchange" not in get_physical_plan(
        counts.groupBy("score").sum("count").orderBy("score")
    )


def test_staged_files_are_cleaned_up_on_exception(skewed):
    with pytest.raises(KeyError), staged(skewed) as staged_df:
        assert staged_df.count() == 3000
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        raise KeyError
    assert files and not any(file.exists() for file in files)


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    counts = map_concurrently(spark, lambda n: spark.range(2 * n).count(), range(12))
    assert list(counts.items()) == [(n, 2 * n) for n in range(12)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
