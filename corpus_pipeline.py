"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last return the ``documents`` schema. To run as a script::

    spark-submit corpus_pipeline.py tables/ packed/
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from lendkit.llm.decontamination import as_completion_items, drop_contaminated
from lendkit.llm.language import fit_profiles, filter_known_languages
from lendkit.llm.near_duplicates import drop_near_duplicates
from lendkit.llm.packing import pack_sequences, explode_pieces
from lendkit.llm.queries import BYTE_VOCABULARY, read_table
from lendkit.llm.repeats import remove_duplicate_spans
from lendkit.llm.tokens import resolve_tokenizer_path
from lendkit.session import build_session, new_scratch_path
from lendkit.sources.files import scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labeled languages."""
    return filter_known_languages(docs, fit_profiles(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, dropping documents this leaves empty."""
    deduped_df = remove_duplicate_spans(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    text_length = length("text").cast("long")
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", text_length)
    )
    return (
        deduped_df.where("n_removed = 0 OR n_removed < n_words")
        .select(
            when(col("n_removed") > 0, updated_row).otherwise(col("row")).alias("row")
        )
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, as_completion_items(read_table(spark, sf_dir, "benchmark"))
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and position in a packed 2,048-token sequence."""
    chunks_df = explode_pieces(
        pack_sequences(docs, resolve_tokenizer_path(BYTE_VOCABULARY))
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the result to ``output_path``.

    Each stage's output is checkpointed to Parquet, so losing an executor only recomputes part of
    one stage. Intermediate tables are deleted at the end.
    """
    output_path = output_path or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch_dir:
        paths = [*(f"{scratch_dir}/{name}" for name, _ in STAGES[:-1]), output_path]
        for (_, stage), path in zip(STAGES, paths):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
            docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
