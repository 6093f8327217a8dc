"""Materialize DataFrames for reuse in ways that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendkit.session import new_scratch_path, get_checkpoint_dir
from lendkit.sources.files import scratch_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to the shared folder.

    If Spark coalesced the result into a single partition, ``coalesce(1)`` exposes that to the
    planner so that downstream aggregations and sorts avoid a shuffle.
    """
    get_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write a large DataFrame to the shared folder as Parquet so that readers can prune columns."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize_as_parquet`, for data needed only within the ``with`` block."""
    with scratch_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(rows, f"{folder}/rows", compression)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of at a later garbage collection.

    A multi-phase job then needs only enough disk for its largest phase, not for all phases combined.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _write_and_read_back(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
