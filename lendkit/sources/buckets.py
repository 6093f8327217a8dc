"""Parquet directories bucketed by primary key, so that joins on that key avoid a shuffle.

Spark only supports bucketing for catalog tables, so a directory is temporarily registered as an
external table while it is written or opened. Its bucket count is recorded in a marker file.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendkit.schema import Table
from lendkit.session import get_shuffle_partitions
from lendkit.sources import files


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: ``count`` buckets, hashed and sorted by ``key``."""

    key: str
    count: int

    @classmethod
    def usual(cls, spark: SparkSession, table: Table) -> "Buckets":
        """Return the default spec, with one bucket per shuffle partition.

        This avoids reshuffling rows that were just grouped by key.
        """
        return cls(table.key, get_shuffle_partitions(spark))

    @classmethod
    def of_folder(
        cls, spark: SparkSession, path: str, table: Table
    ) -> "Buckets | None":
        """Return the bucket spec a directory was written with, or None if it isn't bucketed."""
        markers = files.list_dir(spark, f"{path}/_buckets")
        return cls(table.key, int(markers[0])) if markers else None

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition to one bucket per partition. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write to a new directory. Each task writes one file per bucket it has rows for."""
        spark = df.sparkSession
        with _temporary_catalog_table(spark) as table_name:
            writer = df.write.bucketBy(self.count, self.key).sortBy(self.key)
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, path)
            )
        files.create_file(spark, f"{path}/_buckets/{self.count}")

    def read(
        self, spark: SparkSession, paths: Sequence[str], table: Table
    ) -> DataFrame:
        """Read directories written with this spec, exposing their bucketing to the planner.

        Multiple directories are read as one table using a glob pattern. A union of their scans
        is unsafe: Spark 4.1 treats it as bucketed without co-locating the buckets.
        """
        parent = os.path.commonprefix(paths).rpartition("/")[0]
        relative_paths = ",".join(path.removeprefix(f"{parent}/") for path in paths)
        location = f"{parent}/{{{relative_paths}}}" if len(paths) > 1 else paths[0]
        with _temporary_catalog_table(spark) as table_name:
            enter_in_catalog(spark, table_name, location, table, self)
            return spark.table(table_name)


def enter_in_catalog(
    spark: SparkSession,
    table_name: str,
    path: str,
    table: Table,
    buckets: Buckets | None,
) -> None:
    """Register a directory as an external table with the declared schema."""
    statement = f"CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}) USING parquet"
    if buckets:
        key = buckets.key
        statement += (
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets.count} BUCKETS"
        )
    spark.sql(f"{statement} LOCATION :path", {"path": files.qualify_path(spark, path)})


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"lendkit_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
