"""Exact medians and percentiles of monetary columns, for groups of any size.

Spark's exact percentile collects all of a group's distinct values in one task. This module instead
uses two passes: the first builds a histogram to find the bucket containing the target rank, and the
second counts values in that bucket only. A $1,000 bucket has only about 100,000 distinct amounts.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, lit

from lendkit.operators.joins import join_lookup

BUCKET_WIDTH = 1000

# Maps the number of values in a group to a 1-based rank.
RankFunction = Callable[[Column], Column]


def exact_median(
    df: DataFrame, column: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return each group's median, ignoring nulls. Even-sized groups average the two middle values."""
    middle_values = _values_between_ranks(
        df,
        column,
        group_cols,
        lambda size: ceil(size / 2),
        lambda size: floor(size / 2) + 1,
    )
    median = (F.min("_value") + F.max("_value")) / 2
    return middle_values.groupBy(*group_cols).agg(
        median.cast("double").alias(output_col)
    )


def exact_percentile(
    df: DataFrame, column: str, percent: float | Decimal
) -> Decimal | None:
    """Return the smallest value with at least ``percent``% of the non-null values at or below it."""
    if not 0 <= percent <= 100:
        raise ValueError(f"a percentile lies between 0 and 100, not at {percent}")

    def get_rank(size: Column) -> Column:
        return greatest(
            ceil(size * (Decimal(str(percent)) / 100)).cast("bigint"), lit(1)
        )

    return (
        _values_between_ranks(df, column, [], get_rank, get_rank)
        .agg(F.min("_value"))
        .first()[0]
    )


def _values_between_ranks(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    low_rank: RankFunction,
    high_rank: RankFunction,
) -> DataFrame:
    value = col(column)
    bucket = floor(value.cast("bigint") / BUCKET_WIDTH)
    values = df.where(value.isNotNull()).select(
        *group_cols, value.alias("_value"), bucket.alias("_bucket")
    )
    keys = [*group_cols, "_bucket"]
    count = F.count("*").alias("_count")

    group_size = F.sum("_count").over(Window.partitionBy(*group_cols))
    histogram = values.groupBy(*keys).agg(count)
    rank_bounds = histogram.withColumns(
        {"_low": low_rank(group_size), "_high": high_rank(group_size)}
    )
    target_buckets = _filter_to_rank_range(rank_bounds, group_cols, "_bucket")

    candidates = join_lookup(values, target_buckets, keys, spread_by="_value")
    value_counts = candidates.groupBy(*keys, "_low", "_high", "_value").agg(count)
    return _filter_to_rank_range(value_counts, keys, "_value")


def _filter_to_rank_range(
    counts: DataFrame, partition_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Keep rows covering a rank from ``_low`` to ``_high``, making both bounds relative to the row."""
    count = col("_count")
    offset = (
        F.sum(count).over(Window.partitionBy(*partition_cols).orderBy(order_by)) - count
    )
    return (
        counts.withColumns(
            {"_low": col("_low") - offset, "_high": col("_high") - offset}
        )
        .where((col("_high") >= 1) & (col("_low") <= count))
        .drop("_count")
    )
