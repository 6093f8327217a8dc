"""Helpers for running vectorized code in Spark tasks, in small chunks to bound memory usage."""

import ctypes
import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lendkit
from lendkit.llm.documents import unique_column_name, whole_text
from lendkit.session import new_scratch_path
from lendkit.sources.files import create_file

CHUNK_BYTES = 2**20
CHUNK_ROWS = 1024

# Lower Spark's 64 MB default, since the JVM and each worker hold multiple copies of a batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "3900k"

Columns = dict[str, pa.Array | np.ndarray | list]

_contexts_with_package = weakref.WeakSet()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", scale: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``scale`` megabytes of data in ``column``. Rows are never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            byte_offset = end_offsets[start - 1] if start else 0
            n_within_limit = (
                int(
                    np.searchsorted(
                        end_offsets, byte_offset + scale * CHUNK_BYTES, "right"
                    )
                )
                - start
            )
            n_rows = min(max(n_within_limit, 1), scale * CHUNK_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column names to values."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def annotate(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    scale: int = 1,
    **inputs: Column,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and add the columns it returns.

    Only ``text`` and the named inputs are serialized to Python; other columns stay in the JVM.
    """
    _prepare_session(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)
    input_names = ["text", *inputs]

    def process_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        _release_memory()
        record_batches = (
            pa.record_batch(list(x) if len(input_names) > 1 else [x], input_names)
            for x in batches
        )
        results = map(func, iter_chunks(record_batches, scale=scale))
        yield from (
            _to_record_batch(columns, arrow_schema).to_struct_array()
            for columns in results
        )
        _release_memory()

    # Mark the UDF as nondeterministic so that filtering on its output doesn't evaluate it again.
    udf_result = arrow_udf(process_partition, return_type).asNondeterministic()(
        whole_text(), *inputs.values()
    )
    temp_col = unique_column_name(docs, "described")
    new_columns = {name: col(temp_col)[name] for name in return_type.names}
    return docs.withColumn(temp_col, udf_result).withColumns(new_columns).drop(temp_col)


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _release_memory() -> None:
    """Return freed memory to the OS so reused workers don't retain each operator's peak usage."""
    pa.default_memory_pool().release_unused()
    with suppress(
        AttributeError
    ):  # malloc_trim is only available, and only needed, with glibc.
        ctypes.pythonapi.malloc_trim(0)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so executors don't need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(lendkit.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(root.rglob("*.py")):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'package')}.zip"
    create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )
