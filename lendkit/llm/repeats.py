"""Exact span deduplication across documents, using fixed-size blocks as anchors.

If each document is split into blocks of ``n / 2`` words, any duplicate span of ``n`` words contains
a full block of the earlier document. Only these non-overlapping blocks (anchors) need indexing:

1. Probe the index with every block-sized sliding window, and mark both sides of each hit.
2. Extend each hit to every ``n``-word window that contains it. Extensions are compared by 128-bit
   fingerprint, so each is processed once regardless of how many documents share it, rather than
   once per document pair.
3. Merge the extensions that also occur in an earlier document into maximal spans and remove them.

The index is partitioned by fingerprint, and only fingerprints and positions are shuffled. Each
chunk of documents resolves its duplicates locally and emits each fingerprint once to avoid skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from lendkit.llm.arrays import (
    sizes_to_offsets,
    range_coverage_mask,
    to_list_array,
    pack,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from lendkit.llm.documents import (
    document_id,
    select_ids_and_texts,
    look_up,
    text_variant_hash,
    unique_column_name,
)
from lendkit.llm.marking import (
    POSITIONS_PER_CELL,
    MARK_DTYPE,
    ShuffleBatch,
    Records,
    mark_positions,
    decode_marks,
    select,
)
from lendkit.llm.tasks import Columns, annotate
from lendkit.llm.words import TokenizedTexts, mix64
from lendkit.operators.joins import join_broadcast_or_salted
from lendkit.operators.lineage import materialize, releasing_shuffles

# Per-task memory budgets: bytes of text to index as anchors, then extensions to compare.
TEXT_BYTES_PER_TASK = 2**26
EXTENSIONS_PER_TASK = 2**20

# Shuffle record schemas for probes and extensions. A short fingerprint is enough for probes,
# since a false positive only adds extensions that match nothing.
_PROBE_FIELDS = {"fingerprint": np.uint32, "doc_id": np.int64, "position": np.int32}
_EXTENSION_FIELDS = {
    "high": np.uint64,
    "low": np.uint64,
    "doc_id": np.int64,
    "variant": np.int64,
    "position": np.int32,
}


def remove_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words in ``text`` are matched exactly, ignoring the whitespace between them, and always against
    the original input. Adds ``n_words``, ``n_removed`` and ``repeats``, which lists the maximal
    removed spans with zero-based word positions.

    Null text becomes an empty string. Spans are not deduplicated within a text or between rows
    with the same id. Rows with a null id are excluded from matching.
    """
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    block_size = (min_words + 1) // 2
    texts = select_ids_and_texts(docs, text_variant_hash()).where("doc_id IS NOT NULL")
    match_col = unique_column_name(docs, "found")
    with releasing_shuffles(docs.sparkSession):
        hits = materialize(_find_anchor_hits(texts, block_size))
        duplicates = _find_duplicate_extensions(texts, hits, block_size, min_words)
        marked = look_up(
            docs,
            duplicates,
            match_col,
            doc_id=document_id(),
            variant=text_variant_hash(),
        )
    schema = (
        "text string, n_words long, n_removed long, "
        "repeats array<struct<first_word: long, n_words: long>>"
    )
    remove_spans = partial(_remove_marked_spans, width=min_words)
    return annotate(marked, remove_spans, schema, marks=col(match_col).marks).drop(
        match_col
    )


def _find_anchor_hits(texts: DataFrame, block_size: int) -> DataFrame:
    """Mark each document's windows that match an anchor elsewhere, and the anchors they match."""

    def emit_anchors_and_probes(chunk: pa.RecordBatch) -> ShuffleBatch:
        words = TokenizedTexts(chunk["text"])
        window_starts, offsets = words.windows(block_size)
        rows = offsets_to_row_indices(offsets)
        fingerprints = words.fingerprints(window_starts, block_size)
        positions = window_starts - words.bounds[rows]
        order = np.argsort(fingerprints)
        runs = run_offsets(fingerprints[order])
        is_anchor = np.logical_or.reduceat(
            (positions % block_size == 0)[order], runs[:-1]
        )
        first_indices = np.minimum.reduceat(order, runs[:-1])
        is_local_duplicate, anchor_mask, probe_mask = np.zeros((3, len(order)), bool)
        is_local_duplicate[order] = np.repeat(np.diff(runs) > 1, np.diff(runs))
        anchor_mask[first_indices], probe_mask[first_indices] = is_anchor, ~is_anchor
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        records = {
            "fingerprint": fingerprints,
            "doc_id": doc_ids,
            "position": positions,
        }
        return ShuffleBatch(
            records,
            fingerprints,
            is_local_duplicate,
            held=anchor_mask,
            streamed=probe_mask,
        )

    def probe_anchor_index(
        anchors: Records, probes: Iterator[Records]
    ) -> Iterator[Records]:
        codes, uniques = pd.factorize(anchors["fingerprint"])
        index = pd.Index(uniques)
        is_hit = np.bincount(codes) > 1
        for batch in probes:
            matches = index.get_indexer(batch["fingerprint"])
            is_hit[matches[matches >= 0]] = True
            yield select(batch, matches >= 0)
        yield select(anchors, is_hit[codes])

    n_tasks = _total_bytes(texts, "text") / TEXT_BYTES_PER_TASK
    return mark_positions(
        texts.drop("variant"),
        emit_anchors_and_probes,
        probe_anchor_index,
        _PROBE_FIELDS,
        n_tasks,
    )


def _find_duplicate_extensions(
    texts: DataFrame, hits: DataFrame, block_size: int, width: int
) -> DataFrame:
    """Extend each text's anchor hits and mark the extensions that also occur under a smaller id."""

    def extend_hits(chunk: pa.RecordBatch) -> ShuffleBatch:
        words = TokenizedTexts(chunk["text"])
        rows, positions = decode_marks(chunk["marks"])
        min_starts = np.maximum(positions + block_size - width, 0)
        max_starts = np.minimum(positions, words.counts[rows] - width)
        starts, ends = (words.bounds[rows] + [min_starts, max_starts + 1])[
            :, min_starts <= max_starts
        ]
        window_starts = np.flatnonzero(range_coverage_mask(starts, ends, len(words)))
        rows = offsets_to_row_indices(words.bounds)[window_starts]
        records = {
            "high": words.fingerprints(window_starts, width, family=0),
            "low": words.fingerprints(window_starts, width, family=1),
            "doc_id": chunk["doc_id"].to_numpy()[rows],
            "variant": chunk["variant"].to_numpy()[rows],
            "position": window_starts - words.bounds[rows],
        }
        is_duplicate, is_first_in_text = _flag_duplicate_extensions(records)
        return ShuffleBatch(
            records,
            records["high"],
            is_duplicate,
            held=is_first_in_text & ~is_duplicate,
        )

    def select_duplicates(
        extensions: Records, _: Iterator[Records]
    ) -> Iterator[Records]:
        yield select(extensions, _flag_duplicate_extensions(extensions)[0])

    n_cells = _total_bytes(hits, "marks") / MARK_DTYPE.itemsize
    n_tasks = n_cells * (POSITIONS_PER_CELL + width - block_size) / EXTENSIONS_PER_TASK
    with_hits = join_broadcast_or_salted(texts, hits, ["doc_id"], spread_by="variant")
    return mark_positions(
        with_hits, extend_hits, select_duplicates, _EXTENSION_FIELDS, n_tasks
    )


def _total_bytes(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def _flag_duplicate_extensions(extensions: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for extensions seen under a smaller id, and for first occurrences in a text."""
    keys = [extensions[name] for name in ("high", "low", "doc_id", "variant")]
    order = np.lexsort(keys[::-1])
    high, low, doc_ids, variants = (key[order] for key in keys)
    group_offsets = run_offsets(high, low)
    is_duplicate, is_first_in_text = np.zeros((2, len(order)), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        doc_ids[group_offsets[:-1]], np.diff(group_offsets)
    )
    is_first_in_text[order[run_offsets(high, low, doc_ids, variants)[:-1]]] = True
    return is_duplicate, is_first_in_text


def _find_maximal_repeats(
    texts: pa.Array, marks: pa.Array, width: int
) -> tuple[np.ndarray, ...]:
    """Merge marked windows and their in-text copies into maximal (row, start, length) spans."""
    words = TokenizedTexts(texts)
    word_rows = offsets_to_row_indices(words.bounds)

    def hash_windows(starts: np.ndarray) -> pa.Array:
        row_salts = mix64(word_rows[starts].view(np.uint64))
        return pa.array(words.fingerprints(starts, width) + row_salts)

    rows, positions = decode_marks(marks)
    windows, _ = words.windows(width)
    duplicates = windows[
        np.array(
            pc.is_in(
                hash_windows(windows), hash_windows(words.bounds[rows] + positions)
            )
        )
    ]
    is_removed = range_coverage_mask(duplicates, duplicates + width, len(words))
    runs = run_offsets(is_removed, word_rows)
    span_starts, span_lengths = np.stack([runs[:-1], np.diff(runs)])[
        :, is_removed[runs[:-1]]
    ]
    return (
        word_rows[span_starts],
        span_starts - words.bounds[word_rows[span_starts]],
        span_lengths,
    )


def _remove_marked_spans(chunk: pa.RecordBatch, width: int) -> Columns:
    """Remove each duplicate span and its trailing whitespace."""
    marked_rows = np.flatnonzero(np.array(chunk["marks"].is_valid()))
    marked = chunk.take(marked_rows)
    span_rows, span_starts, span_lengths = _find_maximal_repeats(
        marked["text"], marked["marks"], width
    )
    words = TokenizedTexts(chunk["text"])
    rows = marked_rows[span_rows]
    word_starts = np.append(words.starts, len(words.data))
    starts = word_starts[words.bounds[rows] + span_starts]
    ends = np.minimum(
        word_starts[words.bounds[rows] + span_starts + span_lengths],
        words.byte_bounds[rows + 1],
    )
    row_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
    remaining_bytes = np.delete(words.data, concat_ranges(starts, ends - starts))
    repeats = pc.make_struct(
        span_starts, span_lengths, field_names=["first_word", "n_words"]
    )
    return {
        "text": pack(
            remaining_bytes,
            words.byte_bounds - sizes_to_offsets(ends - starts)[row_offsets],
        ),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(span_lengths)[row_offsets]),
        "repeats": to_list_array(repeats, row_offsets),
    }
