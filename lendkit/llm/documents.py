"""Helpers for selecting document columns and joining results back, preserving other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
    xxhash64,
)

from lendkit.operators.joins import join_broadcast_or_salted


def whole_text(column: str = "text") -> Column:
    """Sanitize text for tasks: convert null to an empty string and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of the text."""
    return unhex(md5(whole_text())).alias("digest")


def text_variant_hash() -> Column:
    """Return a cheaper text hash that only needs to distinguish rows with the same ``doc_id``."""
    return xxhash64("text").alias("variant")


def select_ids_and_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return docs.select(document_id(), whole_text(), *extra_columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def look_up(
    docs: DataFrame, results: DataFrame, output_column: str, **keys: Column
) -> DataFrame:
    """Left join ``results`` on ``keys``, adding the matching row as the struct ``output_column``.

    The join is null-safe. ``results`` is computed eagerly and broadcast if it is small enough.
    Otherwise both sides are shuffled, and hot keys are salted across multiple tasks.
    """
    join_key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(
        join_key, struct(*(value.alias(name) for name, value in keys.items()))
    )
    value_columns = [name for name in results.columns if name not in keys]
    lookup = results.select(
        struct(*keys).alias(join_key), struct(*value_columns).alias(output_column)
    )
    return join_broadcast_or_salted(
        keyed_docs, lookup, [join_key], spread_by="doc_id", how="left"
    ).drop(join_key)
