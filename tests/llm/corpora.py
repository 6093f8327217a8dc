"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "found",
    "digest",
    "variant",
    "described",
    "node",
    "salt",
    "a.b",
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(
        pa.table(columns, schema=arrow_schema), schema
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with the internal columns and the given output columns."""
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_cols)}
    )


def has_clashing_columns(row) -> bool:
    return all(row[name] == "mine" for name in INTERNAL_COLUMN_NAMES)


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(generate_words(seed, count, alphabet))


# Null, blank, very long and duplicate texts, duplicate and null IDs, and unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, generate_text(5, 80)),
    (5, generate_text(5, 80)),
    (6, generate_text(6, 70)),
    (6, generate_text(5, 80) + "\n" + generate_text(7, 30)),
    (None, generate_text(6, 70)),
    (None, None),
    (-(2**63), generate_text(8, 60)),
    (2**63 - 1, generate_text(8, 60).replace(" ", " \t\n")),
    (7, generate_text(9, 200_000)),
    (8, "x" * 5_000 + " " + "é" * 3_000),
    (
        9,
        "漢字 かな 😀 İstanbul ΣΑΣ e\u0301 a\u00a0b \u2003 c\x00d\x1c <|endoftext|> it's 1,000.5",
    ),
    (10, "12 34 ... ###"),
    (11, "again " * 200),
    (12, "again " * 60 + "\nand\n\nand\nand "),
]
