"""Top-N, deduplication and row numbering that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from lendkit.operators.joins import join_lookup
from lendkit.operators.lineage import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: SortOrder,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    The limit is first applied within each input partition, so a skewed group sends only ``n`` rows
    per partition to the final window. Spark does this automatically up to its window group limit
    threshold; above it, the partial limit is applied explicitly.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).where(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = take_top_n(with_partition_id, *group_cols, "_part").drop("_part", rank_col)
    return take_top_n(df, *group_cols)


def deduplicate_by_key(
    df: DataFrame, key: str | Sequence[Column | str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row for each key according to ``order_by``."""
    key_cols = [key] if isinstance(key, str) else key
    return top_n_per_group(df, key_cols, order_by, 1, "_rank").drop("_rank")


def with_row_number(
    df: DataFrame, group_col: str, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, using a distributed sort."""
    sorted_df = df.orderBy(group_col, *order_by).withColumns(
        {"block": spark_partition_id(), "position": monotonically_increasing_id()}
    )
    return with_row_number_from_blocks(materialize(sorted_df), group_col, output_col)


def with_row_number_from_blocks(
    df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group from the ``block`` and ``position`` columns.

    ``block`` orders a group's blocks, and ``position`` increases by one per row within a block.
    The window runs over block sizes only. The input is read twice, so both columns must be
    deterministic.
    """
    block_stats = df.groupBy(group_col, "block").agg(
        count("*").alias("size"), F.min("position").alias("start")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("block")
    ) - col("size")
    offsets = block_stats.select(
        group_col, "block", (rows_before + 1 - col("start")).alias("_shift")
    )
    return (
        join_lookup(df, offsets, [group_col, "block"], spread_by="position")
        .withColumn(output_col, col("position") + col("_shift"))
        .drop("block", "position", "_shift")
    )
