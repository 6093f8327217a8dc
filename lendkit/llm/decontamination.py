"""Benchmark decontamination: detect test items that have leaked into training documents.

Items are indexed with BM25. Each document passage is run as a query to retrieve all items scoring
above a threshold. Each candidate is then verified by measuring the exact n-gram overlap of its
question and its answer with the document. All matching ignores case and punctuation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from lendkit.llm.arrays import (
    sizes_to_offsets,
    range_coverage_mask,
    offsets_to_row_indices,
    run_offsets,
)
from lendkit.llm.bm25 import Index, with_impacts
from lendkit.llm.documents import (
    document_id,
    select_ids_and_texts,
    look_up,
    text_variant_hash,
    unique_column_name,
    whole_text,
)
from lendkit.llm.tasks import Columns, iter_chunks, map_partitions
from lendkit.llm.words import TokenizedTexts, normalize_and_tokenize
from lendkit.operators.lineage import materialize

ITEM_FIELDS = ("question", "answer")
LEAK_SCHEMA = (
    "item_id long, score double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for candidate retrieval and verification.

    Terms are n-grams of ``term_words`` words; bigrams keep common words from causing false matches
    in every passage. Items are indexed in pieces of at most ``piece_terms`` terms. Passages are
    twice as long and overlap by half, so a copied piece always fits within one passage. A piece is
    retrieved if it scores at least ``min_score``, where an exact copy scores 1.

    The overlap of a question or answer is the fraction of its words covered by n-grams of
    ``run_words`` words that also occur in the document. An item has leaked if its fields with at
    least ``min_overlap`` total ``min_leaked_words`` words or make up the whole item, so a short
    answer isn't enough on its own.
    """

    term_words: int = 2
    piece_terms: int = 64
    min_score: float = 0.3
    run_words: int = 4
    min_overlap: float = 0.7
    min_leaked_words: int = 8


def as_completion_items(items: DataFrame) -> DataFrame:
    """Convert items to completion tasks by halving ``text`` into a question and an answer."""
    words = regexp_extract_all(whole_text(), lit(r"\S+"), 0)
    half = ceil(size(words) / 2).cast("int")
    return items.select(
        "item_id",
        array_join(F.slice(words, 1, half), " ").alias("question"),
        array_join(F.slice(words, half + 1, half), " ").alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: SearchConfig = SearchConfig(),
    max_index_terms: int = 1_000_000,
) -> DataFrame:
    """Return one row per document and leaked item, with the score and overlaps.

    ``items`` must have ``item_id``, ``question`` and ``answer``; null text is treated as empty.
    Items are deduplicated, and those with fewer than ``term_words`` words never match.

    The documents are not shuffled. An index larger than ``max_index_terms`` terms is broadcast in
    shards of about that size. Each shard costs one scan of the documents; results are unaffected.
    """
    texts = items.select(
        col("item_id").cast("long"), *map(whole_text, ITEM_FIELDS)
    ).distinct()
    keyed_items = materialize(texts.withColumn("item", monotonically_increasing_id()))
    term_frequencies = materialize(_build_postings(keyed_items, config))
    postings = materialize(with_impacts(term_frequencies, ["item", "piece"]))
    n_terms = postings.agg(F.sum("frequency")).first()[0] or 1
    n_shards = math.ceil(n_terms / max_index_terms)

    def search_shard(shard_id: int) -> DataFrame:
        in_shard = pmod(F.hash("item"), lit(n_shards)) == shard_id
        shard = _IndexShard(
            keyed_items.where(in_shard).toArrow(),
            postings.where(in_shard).toArrow(),
            config,
        )
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
        return map_partitions(
            select_ids_and_texts(docs, text_variant_hash()),
            lambda batches: map(broadcast_shard.value.leaks, iter_chunks(batches)),
            f"doc_id long, variant long, {LEAK_SCHEMA}",
        )

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def mark_contaminated(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``is_contaminated`` and ``leaks``, the :func:`find_leaks` results sorted by item.

    Null or empty documents are never flagged.
    """
    leaks = find_leaks(docs, items, config)
    leak_array = sort_array(
        collect_set(struct(*leaks.drop("doc_id", "variant").columns))
    )
    leaks_by_doc = leaks.groupBy("doc_id", "variant").agg(leak_array.alias("leaks"))
    match_column = unique_column_name(docs, "found")
    return (
        look_up(
            docs,
            leaks_by_doc,
            match_column,
            doc_id=document_id(),
            variant=text_variant_hash(),
        )
        .withColumn("is_contaminated", col(match_column).isNotNull())
        .withColumn("leaks", coalesce(col(match_column).leaks, array()))
        .drop(match_column)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Filter out documents that contain a leaked item, leaving the other rows unchanged."""
    packed_docs = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        mark_contaminated(packed_docs, items, config)
        .where("NOT is_contaminated")
        .select("row.*")
    )


def _extract_terms(
    words: TokenizedTexts, config: SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's hash, row index, and piece index within its text."""
    starts, offsets = words.windows(config.term_words)
    rows = offsets_to_row_indices(offsets)
    pieces = (starts - words.bounds[rows]) // config.piece_terms
    return words.fingerprints(starts, config.term_words).view(np.int64), rows, pieces


def _build_postings(items: DataFrame, config: SearchConfig) -> DataFrame:
    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            terms, rows, pieces = _extract_terms(
                normalize_and_tokenize(chunk["text"]), config
            )
            yield {"item": chunk["item"].take(rows), "piece": pieces, "term": terms}

    texts = items.select("item", concat_ws(" ", *ITEM_FIELDS).alias("text"))
    occurrences = map_partitions(
        texts, explode_terms, "item long, piece long, term long"
    )
    return occurrences.groupBy("item", "piece", "term").agg(
        count("*").alias("frequency")
    )


class _NgramHashCache:
    """Word n-gram hashes for a batch of texts, computed lazily and cached per n-gram width."""

    def __init__(self, words: TokenizedTexts):
        self.words, self._by_width = words, {}

    def of(self, row: int, width: int) -> np.ndarray:
        if width not in self._by_width:
            starts, offsets = self.words.windows(width)
            self._by_width[width] = self.words.fingerprints(starts, width), offsets
        hashes, offsets = self._by_width[width]
        return hashes[offsets[row] : offsets[row + 1]]


class _IndexShard:
    """A shard of benchmark items and their BM25 index."""

    def __init__(self, items: pa.Table, postings: pa.Table, config: SearchConfig):
        items = items.sort_by("item")
        postings = postings.sort_by([("item", "ascending"), ("piece", "ascending")])
        item, piece, term, impact = (
            postings[name].to_numpy() for name in ("item", "piece", "term", "impact")
        )
        entry_offsets = run_offsets(item, piece)
        self._search = config
        self._index = Index(term, offsets_to_row_indices(entry_offsets), impact)
        self._item_of_entry = np.searchsorted(
            items["item"].to_numpy(), item[entry_offsets[:-1]]
        )
        self._item_ids = items["item_id"].combine_chunks()
        self._parts = [
            _NgramHashCache(normalize_and_tokenize(items[field].combine_chunks()))
            for field in ITEM_FIELDS
        ]

    def leaks(self, chunk: pa.RecordBatch) -> Columns:
        doc_ngrams = _NgramHashCache(normalize_and_tokenize(chunk["text"]))
        scores = self._retrieve(doc_ngrams.words)
        rows, items = np.array(list(scores), np.int64).reshape(-1, 2).T
        overlaps = np.array(
            [self._overlaps(field, items, doc_ngrams, rows) for field in self._parts]
        )
        sizes = np.array([field.words.counts[items] for field in self._parts])
        leaked_words = (sizes * (overlaps >= self._search.min_overlap)).sum(axis=0)
        verified = leaked_words >= np.minimum(
            sizes.sum(axis=0), self._search.min_leaked_words
        )
        return {
            "doc_id": chunk["doc_id"].take(rows[verified]),
            "variant": chunk["variant"].take(rows[verified]),
            "item_id": self._item_ids.take(items[verified]),
            "score": np.round(list(scores.values()), 6)[verified],
            "question_overlap": overlaps[0, verified],
            "answer_overlap": overlaps[1, verified],
        }

    def _retrieve(self, words: TokenizedTexts) -> dict[tuple[int, int], float]:
        """Return the best passage score for each (row, item) pair that reaches the threshold."""
        terms, rows, pieces = _extract_terms(words, self._search)
        term_ids = self._index.numbers_of(terms)
        indexed = np.flatnonzero(term_ids >= 0)
        passage_offsets = sizes_to_offsets(words.counts // self._search.piece_terms + 2)
        left_passages = passage_offsets[rows[indexed]] + pieces[indexed]
        passages = np.concatenate([left_passages, left_passages + 1])
        term_ids = np.tile(term_ids[indexed], 2)
        passage_to_row = offsets_to_row_indices(passage_offsets)
        scores = {}
        for passage, entry, score in self._index.search(
            passages, term_ids, self._search.min_score
        ):
            pair = passage_to_row[passage], self._item_of_entry[entry]
            scores[pair] = max(score, scores.get(pair, 0))
        return scores

    def _overlaps(
        self,
        field: _NgramHashCache,
        items: np.ndarray,
        doc_ngrams: _NgramHashCache,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of the field's words covered by shared n-grams, per (item, row)."""
        get_doc_hashes = lru_cache(self._search.run_words)(
            lambda *key: set(doc_ngrams.of(*key).tolist())
        )
        overlaps = np.zeros(len(items))
        for i, (item, row) in enumerate(zip(items, rows)):
            if n_words := field.words.counts[item]:
                width = min(self._search.run_words, n_words)
                doc_hashes = get_doc_hashes(row, width)
                match_starts = np.flatnonzero(
                    [ngram in doc_hashes for ngram in field.of(item, width).tolist()]
                )
                overlaps[i] = range_coverage_mask(
                    match_starts, match_starts + width, n_words
                ).mean()
        return overlaps
