"""CSV source and sink: file discovery, line numbering and star schema export."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from lendkit.functions.conditions import any_of
from lendkit.operators.concurrency import map_concurrently
from lendkit.operators.lineage import staged
from lendkit.operators.ranking import deduplicate_by_key, with_row_number_from_blocks
from lendkit.schema import (
    DIMENSION_LINES,
    DIMENSIONS,
    FACT,
    FACT_LINES,
    STAR_TABLES,
    Table,
)
from lendkit.sources import files
from lendkit.sources.csv_parsing import parse_lines
from lendkit.sources.warehouse import Warehouse
from lendkit.star import Star

# Groups of tables whose lines are parsed together, in load order.
TABLE_GROUPS = (DIMENSIONS, (FACT,))

CSV_GLOB = "*.{csv,csv.gz,csv.bz2}"


@dataclass(frozen=True)
class Delivery:
    """The raw CSV lines of one full load."""

    dimension_lines: DataFrame
    fact_lines: DataFrame

    def parsed(self, tables: tuple[Table, ...]) -> DataFrame:
        """Parse the lines for one of the ``TABLE_GROUPS``, tagging each with its ``table_name``."""
        if tables == DIMENSIONS:
            matched_lines = self.dimension_lines.where(
                any_of(map(_is_table_file, tables))
            )
            lines = matched_lines.withColumn(
                "table_name", substring_index("file_name", ".", 1)
            )
        else:
            lines = self.fact_lines.withColumn("table_name", lit(FACT.name))
        return parse_lines(lines, [field for table in tables for field in table.fields])


@contextmanager
def open_delivery(
    spark: SparkSession, folder: str, required: Sequence[Table] = STAR_TABLES
) -> Iterator[Delivery]:
    """Yield the delivery in ``folder``, for use within the ``with`` block.

    The folder contains either the two raw line tables, or CSV files named after their table:
    ``dim_grade.csv``, ``fact_loans_00007.csv``, or a ``fact_loans.csv`` folder of part files. CSV
    input is validated so that a load can't accidentally truncate a table: each ``required`` table
    needs a file whose header includes its key, and no file named after a table may be skipped.
    """
    source = Warehouse(spark, folder)
    if source.holds(FACT_LINES.name):
        yield read_stored_delivery(source)
        return
    text_df = scan_text(spark, spark.read, folder)
    _check_no_skipped_files(spark, folder, text_df)
    with staged(with_positions(text_df)) as positioned_df:
        _check_headers(positioned_df, required, folder)
        lines = with_line_numbers(positioned_df)
        yield Delivery(lines, lines.where(_is_table_file(FACT)))


def read_stored_delivery(source: Warehouse) -> Delivery:
    """Read a delivery from a warehouse's raw line tables."""
    return Delivery(source.read(DIMENSION_LINES), source.read(FACT_LINES))


def scan_text(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    pattern: str = CSV_GLOB,
) -> DataFrame:
    """Recursively read matching files as lines, each with its file name and block offset.

    ``file_name`` is relative to ``folder``. Large files are split into multiple blocks.
    """
    text_df = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).text(
        folder
    )
    encoded = substr("_metadata.file_path", lit(len(files.to_uri(spark, folder)) + 2))
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return text_df.select(
        when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def with_positions(text_df: DataFrame) -> DataFrame:
    """Record the read order in ``position``. Materialize the result before numbering lines."""
    return text_df.withColumn("position", monotonically_increasing_id())


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Assign each line its ``line_no`` within its file."""
    return with_row_number_from_blocks(text_df, "file_name", "line_no").select(
        *FACT_LINES.columns
    )


def write_star_csv(star: Star, folder: str) -> None:
    """Write the six tables to a new folder as CSV files that a full refresh can load.

    The format doesn't distinguish empty strings from nulls, so empty labels are reloaded as null.
    """

    def write_table(table: Table) -> None:
        star.table(table).write.csv(
            f"{folder}/{table.name}.csv",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    map_concurrently(star.fact.sparkSession, write_table, STAR_TABLES)


def _check_no_skipped_files(
    spark: SparkSession, folder: str, text_df: DataFrame
) -> None:
    all_files_df = spark.read.option("recursiveFileLookup", True).text(folder)
    scanned, skipped = set(text_df.inputFiles()), []
    for path in sorted(all_files_df.inputFiles()):
        name = urlparse(path).path.removeprefix(
            f"{urlparse(files.to_uri(spark, folder)).path}/"
        )
        is_loaded = path in scanned and name.startswith(
            tuple(map(_file_prefix, STAR_TABLES))
        )
        if not is_loaded and name.lower().startswith(
            tuple(table.name for table in STAR_TABLES)
        ):
            skipped.append(unquote(name))
    if skipped:
        raise ValueError(
            f"{len(skipped)} files in {folder}, such as {skipped[0]}, are named after a table but"
            f" can't be loaded; names must be in lower case and match {CSV_GLOB}"
        )


def _check_headers(text_df: DataFrame, required: Sequence[Table], folder: str) -> None:
    first_lines = deduplicate_by_key(
        text_df.where("block = 0"), "file_name", ["position"]
    )
    header_counts = [
        count_if(_is_table_file(table) & col("line_text").rlike(rf"\b{table.key}\b"))
        for table in required
    ]
    for table, count in zip(
        required, first_lines.agg(array(*header_counts)).first()[0]
    ):
        if not count:
            raise FileNotFoundError(
                f"no CSV file with a header for {table.name} in {folder}"
            )


def _file_prefix(table: Table) -> str:
    return table.name if table == FACT else f"{table.name}.csv"


def _is_table_file(table: Table) -> Column:
    return col("file_name").startswith(_file_prefix(table))
