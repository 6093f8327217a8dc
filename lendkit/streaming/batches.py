"""Run streaming queries that commit each micro-batch to a warehouse exactly once.

Watermarks are deliberately not used: feed rows that arrive months late must still be processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lendkit.schema import FEED
from lendkit.sources import files
from lendkit.sources.warehouse import Snapshot, Warehouse

# Larger backlogs are split into multiple batches, which limits reprocessing after a restart.
MAX_BATCH_BYTES = 256 * 2**30

# Separates the stream name from the batch ID in a snapshot's job name.
_BATCH_PREFIX = "_batch_"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits batches by file count if given, otherwise by size."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the loan feed from existing and new Parquet files at ``path``."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # A file stream's literal path must be a folder, whereas a glob can also match a single file.
    pattern = f"{parent}{slash}{{{name}}}"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(FEED.ddl)
        .parquet(pattern)
    )


def start_snapshot_stream(
    name: str,
    stream: DataFrame,
    target: Warehouse,
    write_batch: Callable[[DataFrame, Snapshot], None],
    every: str | None = None,
    prepare: Callable[[Snapshot], None] | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to one target snapshot using ``write_batch``.

    ``every`` is the trigger interval, such as '5 minutes'. If omitted, the query processes the
    available input and stops. The checkpoint is stored in the target, so restarting on the same
    target resumes the query: interrupted batches are retried and already published batches are
    skipped. A target can only be used by one stream ``name``.

    ``prepare`` writes a snapshot on every start, before any input is read.
    """
    checkpoint_path = f"{target.root}/_progress"
    _check_resumable(name, target, checkpoint_path)
    if prepare:
        with target.publish(f"{name}_start") as snapshot:
            prepare(snapshot)

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        job_name = f"{name}{_BATCH_PREFIX}{batch_id}"
        if not target.has_published(job_name):
            with target.publish(job_name) as snapshot:
                write_batch(batch_df, snapshot)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(publish_once)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def _check_resumable(name: str, target: Warehouse, checkpoint_path: str) -> None:
    """Fail if another stream owns the target or its checkpoint is lost; either would skip input."""
    stream_names = {
        job.rpartition(_BATCH_PREFIX)[0]
        for job in target.published_jobs()
        if _BATCH_PREFIX in job
    }
    if other_streams := sorted(stream_names - {name}):
        raise ValueError(
            f"{target.root} belongs to the stream {other_streams[0]}; give {name} its own"
        )
    if stream_names and not files.exists(target.spark, checkpoint_path):
        raise ValueError(
            f"{checkpoint_path} is gone, so {name} can't resume; give it a new target"
        )
