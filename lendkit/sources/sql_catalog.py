"""Register a warehouse's current tables under stable names in the Spark catalog.

Each warehouse has its own database, where each table is exposed as a view over the external table
for its current version. Views are resolved on every query, so all sessions see a new version
immediately, without a refresh.
"""

import hashlib

from pyspark.sql import SparkSession

from lendkit.operators.joins import is_broadcastable
from lendkit.schema import DIMENSIONS, Table
from lendkit.session import new_scratch_path
from lendkit.sources import files
from lendkit.sources.buckets import Buckets, enter_in_catalog


class CatalogDatabase:
    """The catalog database for the warehouse at ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.name = f"lendkit_{self._tag(root)}"

    def exists(self) -> bool:
        return self._spark.catalog.databaseExists(self.name)

    def create(self) -> None:
        # Use a dedicated empty location, because dropping a database deletes its folder.
        statement = f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :folder"
        self._spark.sql(
            statement, {"folder": new_scratch_path(self._spark, "database")}
        )

    def point_to(self, table: Table, path: str) -> None:
        """Point the table's view at the data in ``path`` and unregister its other versions."""
        spark = self._spark
        versioned_name = f"{table.name}_{self._tag(path)}"
        full_name = f"{self.name}.{versioned_name}"
        enter_in_catalog(
            spark, full_name, path, table, Buckets.of_folder(spark, path, table)
        )
        use_broadcast = table in DIMENSIONS and is_broadcastable(spark.table(full_name))
        query = f"SELECT {f'/*+ BROADCAST({versioned_name}) */' if use_broadcast else ''} * FROM {full_name}"
        spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{table.name} AS {query}")
        for row in spark.sql(
            f"SHOW TABLES IN {self.name} LIKE '{table.name}_*'"
        ).collect():
            if row.tableName != versioned_name and not row.isTemporary:
                # Dropping an external table doesn't delete its files.
                spark.sql(f"DROP TABLE {self.name}.{row.tableName}")

    def _tag(self, path: str) -> str:
        return hashlib.sha256(
            files.qualify_path(self._spark, path).encode()
        ).hexdigest()[:16]
