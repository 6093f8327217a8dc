from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from lendkit.operators import joins
from lendkit.operators.joins import join_broadcast_or_salted, join_salted
from tests.comparing import NO_AUTOMATIC_BROADCAST, settings

NO_BROADCAST_OR_AQE = {**NO_AUTOMATIC_BROADCAST, "spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows have join key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 != 0 THEN id % 400 END AS key"
    return spark.range(4000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    """Return a lookup table with some join keys duplicated and others missing."""
    return spark.range(320).selectExpr("int(id % 300) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_result_matches_plain_join(rows, lookup, how, either_join):
    joined_df = join_broadcast_or_salted(rows, lookup, ["key"], "id", how)
    expected_df = rows.join(lookup, "key", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_hot_keys_beyond_salted_key_limit_are_still_joined(rows, lookup, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 3)
    joined_df = join_salted(rows, lookup, ["key"], "id")
    assert Counter(joined_df.collect()) == Counter(rows.join(lookup, "key").collect())


@pytest.mark.parametrize("row_id", ["id", "0"], ids=["distinct rows", "equal rows"])
def test_salting_spreads_hot_key_across_partitions(
    spark, rows, lookup, row_id, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    with settings(spark, NO_BROADCAST_OR_AQE):
        joined_df = join_salted(
            rows.withColumn("id", expr(row_id)), lookup, ["key"], "id"
        )
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2
