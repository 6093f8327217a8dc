"""Join helpers that broadcast a side only after checking its size."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lendkit.functions.conditions import all_of
from lendkit.operators.lineage import materialize_as_parquet, materialize
from lendkit.session import get_shuffle_partitions

MAX_BROADCAST_FILE_BYTES = 10 * 2**20
MAX_BROADCAST_ROW_BYTES = 64 * 2**20
SALTS = 64
ROWS_PER_SALT = 10_000
MAX_SALTED_KEYS = 100_000


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a stored table's files are small enough to broadcast, without running a job."""
    file_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return file_bytes <= MAX_BROADCAST_FILE_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small enough.

    Larger tables fall back to a shuffle join, where adaptive query execution handles key skew.
    """
    return broadcast(table) if is_broadcastable(table) else table


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a computed lookup of unknown size, using null-safe equality.

    The lookup is materialized and broadcast if its estimated size is small enough; otherwise both
    sides are shuffled. For skewed keys, pass ``spread_by`` to salt the shuffle join by that column
    and distribute a hot key's rows across tasks.
    """
    lookup = materialize(lookup)
    if _fits_broadcast(lookup):
        return join_null_safe(df, broadcast(lookup), keys, how)
    if spread_by is None:
        return join_null_safe(df, lookup, keys, how)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    return join_null_safe(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_one_to_one(
    table: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a computed lookup on a key that is unique on both sides, and therefore not skewed.

    Even if the lookup is too large to broadcast, a table bucketed by the join key isn't shuffled.
    """
    return table.join(broadcast_if_small(materialize_as_parquet(lookup)), key, how)


def materialize_with_broadcast_hint(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and add a broadcast hint if it is small enough."""
    lookup = materialize(lookup)
    return broadcast(lookup) if _fits_broadcast(lookup) else lookup


def join_broadcast_or_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a computed lookup if it is small enough; otherwise use :func:`join_salted`."""
    lookup = materialize(lookup)
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, spread_by, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to split them across tasks.

    Rows are first counted per join key; key values should be short. A key with more than
    ``ROWS_PER_SALT`` rows gets a proportional number of salts, and only those keys' lookup rows are
    replicated. The hot key list is broadcast, so it is capped at ``MAX_SALTED_KEYS`` entries. Other
    keys are joined unsalted; a key ranked below that many others has a tiny share of the rows.

    A row's salt is derived from ``spread_by`` and its partition ID. This distributes even duplicate
    rows, and a retried task assigns each row the same salt.
    """
    keys, salt_col = list(keys), f"salt_{uuid.uuid4().hex}"
    max_salts = lit(4 * get_shuffle_partitions(df.sparkSession))
    salt_counts = df.groupBy(keys).agg(
        least(ceil(count("*") / ROWS_PER_SALT), max_salts).alias(salt_col)
    )
    hot_keys = materialize(
        salt_counts.where(col(salt_col) > 1)
        .orderBy(desc(salt_col))
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = coalesce(salt_col, lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(broadcast(hot_keys), keys, "left").withColumn(salt_col, salt)

    salt_hash = F.hash(spread_by).cast("long") + spark_partition_id()
    salted_df = with_salt(df, pmod(salt_hash, num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def _fits_broadcast(df: DataFrame) -> bool:
    row_size_sql = " + ".join(
        _estimated_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (
        df.selectExpr(f"ifnull(sum({row_size_sql}), 0)").first()[0]
        <= MAX_BROADCAST_ROW_BYTES
    )


def _estimated_size_sql(expr: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"8L + ifnull(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _estimated_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType):
        element_size_sql = _estimated_size_sql("item", kind.elementType)
        return f"8L + ifnull(aggregate({expr}, 0L, (total, item) -> total + {element_size_sql}), 0)"
    return "8L"
