"""A folder of Parquet tables that are updated atomically through snapshots.

A job writes its tables to a new snapshot folder, then publishes it by writing the folder's name to
the next commit marker. Each table is read from the latest published snapshot that contains it,
falling back to the root, so a plain folder of ``<table>.parquet`` is also a valid warehouse::

    warehouse/
        _published/00000001
        00000001-build-5f0c.../fact_loans.parquet/
        00000002-upsert-9d3a.../                      uncommitted, so never read

Nothing is overwritten or deleted: readers get snapshot isolation, and a job can read a table while
writing its next version. A warehouse supports one writer at a time; a job that detects a concurrent
commit fails instead of overwriting the other job's changes.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from lendkit.operators.concurrency import map_concurrently
from lendkit.operators.stacking import create_literal_df
from lendkit.schema import FACT, STAR_TABLES, VERSIONED_FACT, Table
from lendkit.session import new_scratch_path
from lendkit.sources import files
from lendkit.sources.buckets import Buckets
from lendkit.sources.sql_catalog import CatalogDatabase
from lendkit.star import Star


class Snapshot:
    """A set of tables written together by one job."""

    def __init__(self, warehouse: "Warehouse", folder: str) -> None:
        self._warehouse = warehouse
        self._folder = folder

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def holds(self, name: str) -> bool:
        return files.exists(self._warehouse.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, buckets: Buckets | None = None
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files.

        If ``buckets`` is given, ``df`` should already be partitioned to match. Otherwise a new fact
        table inherits the bucketing of the version it replaces.
        """
        if (
            not buckets
            and name == FACT.name
            and (buckets := self._warehouse.loan_buckets())
        ):
            df = buckets.spread(df)
        if buckets:
            buckets.write(df, self.path(name))
        else:
            df.write.parquet(self.path(name))
        return self._warehouse.spark.read.schema(df.schema).parquet(self.path(name))


class Warehouse:
    """The tables under ``root`` when opened, plus snapshots published through this instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._published = tuple(
            files.read_file(spark, f"{self.root}/_published/{marker}").decode()
            or marker
            for marker in files.list_dir(spark, f"{self.root}/_published")
        )

    def snapshots(self) -> list[Snapshot]:
        """Return the published snapshots, newest first, followed by the root folder."""
        folders = [f"{self.root}/{name}" for name in reversed(self._published)]
        return [Snapshot(self, folder) for folder in [*folders, self.root]]

    def holds(self, name: str) -> bool:
        return any(snapshot.holds(name) for snapshot in self.snapshots())

    def path(self, name: str) -> str:
        """Return the path of the table's current version."""
        for snapshot in self.snapshots():
            if snapshot.holds(name):
                return snapshot.path(name)
        raise FileNotFoundError(f"no table {name} in {self.root}")

    def all_paths(self, name: str) -> list[str]:
        """Return all published paths for the table, newest first."""
        return [
            snapshot.path(name) for snapshot in self.snapshots() if snapshot.holds(name)
        ]

    def read(self, table: Table | str) -> DataFrame:
        """Read a table's current version, applying the declared schema if given a ``Table``."""
        if isinstance(table, str):
            return self.spark.read.parquet(self.path(table))
        path = self.path(table.name)
        if table.name == FACT.name and (
            buckets := Buckets.of_folder(self.spark, path, table)
        ):
            return buckets.read(self.spark, [path], table)
        return read_parquet_paths(self.spark, table, [path])

    def read_appended(self, table: Table) -> DataFrame:
        """Read an append-only table across all snapshots. It is empty until first written."""
        return read_parquet_paths(self.spark, table, self.all_paths(table.name))

    def star(self) -> Star:
        """Return the star schema pinned to the current versions of its six tables."""
        return Star(copy(self).read)

    def loan_buckets(self) -> Buckets | None:
        """Return the fact table's bucket spec, if it has one."""
        has_fact = self.holds(FACT.name)
        return (
            Buckets.of_folder(self.spark, self.path(FACT.name), FACT)
            if has_fact
            else None
        )

    def buckets_for_new_loans(self) -> Buckets:
        """Return the fact table's bucket spec, falling back to the default."""
        return self.loan_buckets() or Buckets.usual(self.spark, FACT)

    def bucket_loans(self, num_buckets: int) -> None:
        """Rewrite the fact table with ``num_buckets`` buckets, which later versions inherit."""
        buckets = Buckets(FACT.key, num_buckets)
        with self.publish("bucket_loans") as snapshot:
            snapshot.write(
                FACT.name, buckets.spread(self.read(VERSIONED_FACT)), buckets
            )

    def enter_in_catalog(self) -> str:
        """Register the latest star tables in the Spark catalog and return the database name."""
        database = CatalogDatabase(self.spark, self.root)
        database.create()
        self._point(database, STAR_TABLES)
        return database.name

    def published_jobs(self) -> list[str]:
        """Return the job name of each published snapshot, oldest first."""
        return [name.split("-")[1] for name in self._published if "-" in name]

    def has_published(self, job_name: str) -> bool:
        """Return whether a snapshot was published under this job name."""
        return job_name in self.published_jobs()

    @contextmanager
    def publish(self, job_name: str) -> Iterator[Snapshot]:
        """Yield a new snapshot to write to, and publish it only if the block succeeds."""
        if not job_name.isidentifier():
            raise ValueError(
                f"a job name consists of letters, digits and underscores: {job_name!r}"
            )
        version = int(self._published[-1].split("-")[0]) + 1 if self._published else 1
        name = f"{version:08}-{job_name}-{uuid.uuid4().hex}"
        snapshot = Snapshot(self, f"{self.root}/{name}")
        marker = f"_published/{version:08}"
        yield snapshot
        try:
            files.create_file(self.spark, f"{self.root}/{marker}", name.encode())
        except Py4JJavaError as error:
            if "AlreadyExists" not in error.java_exception.getClass().getName():
                raise
            conflict_message = (
                f"another job has published to {self.root} since it was opened"
            )
            raise RuntimeError(conflict_message) from None
        self._published += (name,)
        if (database := CatalogDatabase(self.spark, self.root)).exists():
            self._point(
                database, [table for table in STAR_TABLES if snapshot.holds(table.name)]
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a new version of one table and return a DataFrame backed by its files."""
        with self.publish(name) as snapshot:
            return snapshot.write(name, df)

    def _point(self, database: CatalogDatabase, tables: Sequence[Table]) -> None:
        map_concurrently(
            self.spark, lambda x: database.point_to(x, self.path(x.name)), tables
        )


def read_parquet_paths(
    spark: SparkSession, table: Table, paths: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet paths with the table's schema. Return an empty DataFrame if there are none."""
    if not paths:
        return create_literal_df(spark, [], table.ddl).limit(0)
    return spark.read.schema(table.ddl).parquet(*paths)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from the warehouse in ``folder``."""
    return Warehouse(spark, folder).read(table)


def read_star(spark: SparkSession, folder: str) -> Star:
    """Return the star schema in ``folder``. Tables are opened lazily."""
    return Warehouse(spark, folder).star()


def open_target(spark: SparkSession, folder: str | None) -> Warehouse:
    """Open the warehouse in ``folder``, defaulting to a new one in the session's shared folder."""
    return Warehouse(spark, folder or new_scratch_path(spark, "warehouse"))
