"""Queries that run the corpus operators with default parameters on a directory of Parquet tables.

The directory contains ``documents`` and, where a query needs them, ``labels`` and ``benchmark``.
Large outputs, such as token ids and deduplicated texts, are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from lendkit.llm.decontamination import as_completion_items, mark_contaminated
from lendkit.llm.language import fit_profiles, identify_language
from lendkit.llm.line_quality import fit_line_model, score_quality
from lendkit.llm.near_duplicates import link_near_duplicates
from lendkit.llm.packing import pack_sequences, explode_pieces
from lendkit.llm.repeats import remove_duplicate_spans
from lendkit.llm.token_files import read_documents, write_token_files
from lendkit.llm.tokens import resolve_tokenizer_path
from lendkit.llm.toxicity import fit_toxicity, score_toxicity
from lendkit.session import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items found in each."""
    items = as_completion_items(read_table(spark, folder, "benchmark"))
    marked = mark_contaminated(read_table(spark, folder, "documents"), items)
    return marked.select("doc_id", "is_contaminated", "leaks")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-word spans that occur in an earlier document."""
    deduplicated = remove_duplicate_spans(read_table(spark, folder, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        size("repeats").cast("long").alias("n_repeats"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class and near-duplicate count (5-word shingles, Jaccard >= 0.8)."""
    linked = link_near_duplicates(read_table(spark, folder, "documents"))
    return linked.select("doc_id", "class_id", "n_links", "class_size")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict toxicity probabilities, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizers)
    pieces = explode_pieces(
        pack_sequences(read_table(spark, folder, "documents"), tokenizer_path)
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it has enough content."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, fit_line_model(docs, read_table(spark, folder, "labels"))
    )
    with_counts = scored.withColumn(
        "n_boilerplate_lines", size("boilerplate_lines").cast("long")
    )
    return with_counts.drop("text", "boilerplate_lines")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    return identify_language(docs, fit_profiles(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the documents as Huffman-coded token files, then read back and summarize each one."""
    target = target or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizers)
    write_token_files(read_table(spark, folder, "documents"), target, tokenizer_path)
    stored = read_documents(spark, target)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
