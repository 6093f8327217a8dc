"""Streaming ingestion of CSV files and feed rows, with invalid records quarantined."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from lendkit.functions.decimals import exact_sum, zero_if_null
from lendkit.operators.lineage import cached
from lendkit.operators.stacking import union_by_name
from lendkit.plans.feed import latest_first_order, split_feed
from lendkit.schema import FACT, FACT_LINES, FEED, VERSION_COLUMNS, Field, Table
from lendkit.sources.csv_files import (
    CSV_GLOB,
    with_line_numbers,
    scan_text,
    with_positions,
)
from lendkit.sources.csv_parsing import parse_lines, reject_reason
from lendkit.sources.warehouse import Snapshot, Warehouse
from lendkit.streaming.batches import create_file_stream_reader, start_snapshot_stream
from lendkit.streaming.state import KeyedTable

_REJECT_REASON_FIELD = Field("reject_reason", "string")

# These two tables are append-only; read them with Warehouse.read_appended.
STAGED_LOANS = Table(
    "staged_loans", (*FACT.fields, *FACT_LINES.pick("file_name", "line_no"))
)
REJECTED_LINES = Table("rejected_lines", (*FACT_LINES.fields, _REJECT_REASON_FIELD))

_REJECTED_FEED_ROWS = Table("rejected_feed_rows", (*FEED.fields, _REJECT_REASON_FIELD))
_LATEST_LOANS = Table("latest_loans", (*FACT.fields, *FEED.pick(*VERSION_COLUMNS)))


def start_csv_ingest(
    landing_path: str,
    target: Warehouse,
    pattern: str = CSV_GLOB,
    files_per_batch: int | None = None,
    every: str | None = None,
    restore_provenance: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> StreamingQuery:
    """Start ingesting fact CSV files from a landing folder, where each must appear atomically.

    Valid lines are appended to ``STAGED_LOANS``, including duplicate IDs and unmatched foreign
    keys. Invalid lines are appended to ``REJECTED_LINES``. If files are renamed or split upstream,
    ``restore_provenance`` maps ``file_name`` and ``line_no`` back to their original source values.
    """

    def write_batch(batch_df: DataFrame, snapshot: Snapshot) -> None:
        # Micro-batch partitioning is deterministic, so the positions are stable.
        parsed_df = restore_provenance(
            parse_lines(with_line_numbers(with_positions(batch_df)), FACT.fields)
        )
        validated_df = parsed_df.withColumn(
            "reject_reason", reject_reason(FACT)
        ).selectExpr(
            *STAGED_LOANS.columns,
            "reject_reason",
            "if(reject_reason IS NULL, NULL, line_text) AS line_text",
        )
        is_valid = col("reject_reason").isNull()
        with cached(validated_df) as lines:
            snapshot.write(
                STAGED_LOANS.name,
                lines.where(is_valid).selectExpr(*STAGED_LOANS.columns),
            )
            rejected_df = lines.where(~is_valid).select(*REJECTED_LINES.columns)
            snapshot.write(REJECTED_LINES.name, rejected_df.hint("rebalance"))

    text_df = scan_text(
        target.spark,
        create_file_stream_reader(target.spark, files_per_batch),
        landing_path,
        pattern,
    )
    return start_snapshot_stream("csv_ingest", text_df, target, write_batch, every)


def summarize_ingested_files(target: Warehouse) -> DataFrame:
    """Return accepted and rejected row counts and the accepted loan amount per ingested file."""
    rejected_count = count("reject_reason")
    return (
        union_by_name(map(target.read_appended, [STAGED_LOANS, REJECTED_LINES]))
        .groupBy("file_name")
        .agg(
            (count("*") - rejected_count).alias("rows_accepted"),
            rejected_count.alias("rows_rejected"),
            zero_if_null(exact_sum("loan_amnt")).alias("total_loan_amnt"),
        )
    )


def start_feed_upsert(
    feed: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts into :func:`latest_loans` and :func:`rejected_feed_rows`."""

    def write_batch(batch_df: DataFrame, snapshot: Snapshot) -> None:
        valid_df, rejected_df = split_feed(batch_df)
        _latest_loans_table(target).add(valid_df, snapshot)
        _rejected_feed_rows_table(target).add(rejected_df, snapshot)

    return start_snapshot_stream("feed_upsert", feed, target, write_batch, every)


def latest_loans(target: Warehouse) -> DataFrame:
    """Return the latest valid record for each ingested loan."""
    return _latest_loans_table(target).read()


def rejected_feed_rows(target: Warehouse) -> DataFrame:
    """Return the deduplicated invalid feed rows, each with its ``reject_reason``."""
    return _rejected_feed_rows_table(target).read()


def _latest_loans_table(target: Warehouse) -> KeyedTable:
    return KeyedTable(target, _LATEST_LOANS, latest_first_order())


def _rejected_feed_rows_table(target: Warehouse) -> KeyedTable:
    return KeyedTable(target, _REJECTED_FEED_ROWS, ["feed_id"])
