"""Line-level boilerplate detection and document quality filtering by content share."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendkit.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    row_counts,
    offsets_to_row_indices,
    row_sums,
)
from lendkit.llm.crf import ChainModel, fit_chain
from lendkit.llm.samples import labelled_sample
from lendkit.llm.tasks import Columns, annotate, iter_chunks
from lendkit.llm.words import TokenizedTexts, mix64

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3

LINE_FEATURES = (
    "constant",
    "log_words",
    "log_word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "capitals_per_character",
    "digits_per_character",
    "repeated_word_share",
    "ends_a_sentence",
    "repeats_a_line",
)

_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, content_share double, boilerplate_lines array<int>"
)


class LineStats:
    """Per-line statistics for a chunk of texts, excluding lines without words."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        line_offsets = sizes_to_offsets(lines.value_lengths().to_numpy())
        self._words = TokenizedTexts(lines.flatten())
        nonblank_idx = np.flatnonzero(self._words.counts)
        self._lines = lines.flatten().take(nonblank_idx)
        self.bounds = np.searchsorted(nonblank_idx, line_offsets)
        self._rows = offsets_to_row_indices(self.bounds)
        self.numbers = nonblank_idx - line_offsets[self._rows]
        self.n_words = self._words.counts[nonblank_idx]
        self._word_bounds = sizes_to_offsets(self.n_words)
        self._byte_bounds = np.append(
            self._words.byte_bounds[nonblank_idx], len(self._words.data)
        )

    @cached_property
    def n_chars(self) -> np.ndarray:
        n_bytes = row_sums(self._words.ends - self._words.starts, self._word_bounds)
        return n_bytes - row_counts(self._words.data & 0xC0 == 0x80, self._byte_bounds)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return sum(self._count(symbol, symbol) for symbol in SYMBOLS)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Per-line count of words in n-grams repeated within the text. N-grams may span lines."""
        rows = np.repeat(self._rows, self.n_words)
        starts = np.flatnonzero(rows[: 1 - REPEAT_WIDTH] == rows[REPEAT_WIDTH - 1 :])
        keys = self._words.fingerprints(starts, REPEAT_WIDTH) + mix64(
            rows[starts].view(np.uint64)
        )
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        in_repeat = np.zeros(len(rows), bool)
        in_repeat[repeat_starts[:, None] + np.arange(REPEAT_WIDTH)] = True
        return row_counts(in_repeat, self._word_bounds)

    @cached_property
    def repeats_a_line(self) -> np.ndarray:
        keys = self._rows << 32 | self._lines.dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row of :data:`LINE_FEATURES` per line."""
        last_bytes = self._words.data[self._words.ends[self._word_bounds[1:] - 1] - 1]
        return np.column_stack(
            [
                np.ones(len(self.n_words)),
                np.log(self.n_words),
                np.log(self.n_chars / self.n_words),
                np.minimum(self.n_symbols / self.n_words, 1),
                np.minimum(self._count(*b"!!") / self.n_words, 1),
                np.maximum(self._count(*b"AZ") - 1, 0) / self.n_chars,
                self._count(*b"09") / self.n_chars,
                self.n_repeat_words / self.n_words,
                np.isin(last_bytes, list(b".?")),
                self.repeats_a_line,
            ]
        )

    def _count(self, min_byte: int, max_byte: int) -> np.ndarray:
        data = self._words.data
        return row_counts((data >= min_byte) & (data <= max_byte), self._byte_bounds)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 1000,
    max_bytes: int = 4 * 2**20,
    max_lines: int = 100_000,
) -> ChainModel:
    """Fit the line classifier on the documents with a ``quality`` of 0 or 1 in ``labels``.

    Lines in high-quality documents are labelled as content unless they duplicate an earlier line;
    all other lines are boilerplate. Documents of both classes are concatenated in random order so
    that the model learns the transition costs. Training uses at most ``max_texts`` texts and
    ``max_bytes`` bytes per class, and ``max_lines`` lines in total. Without labels, the model
    classifies every line as content.
    """
    sample = labelled_sample(docs, labels, "quality", max_texts, max_bytes)
    features = [np.empty((0, len(LINE_FEATURES)))]
    is_boilerplate = [np.empty(0, bool)]
    for chunk in iter_chunks(
        [pa.record_batch({"text": sample.texts, "is_bad": ~sample.labels})]
    ):
        lines = LineStats(chunk["text"])
        in_bad_text = np.repeat(np.array(chunk["is_bad"]), np.diff(lines.bounds))
        features.append(lines.features())
        is_boilerplate.append(in_bad_text | lines.repeats_a_line)
    return fit_chain(
        np.vstack(features)[:max_lines], np.concatenate(is_boilerplate)[:max_lines]
    )


def score_quality(
    docs: DataFrame,
    model: ChainModel,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics, zero-based ``boilerplate_lines`` indices and the ``kept`` flag.

    ``base_failed`` flags texts that are too short or have too many words in repeated word
    trigrams. Other texts are kept if ``content_share``, the fraction of characters in content
    lines, is at least ``min_content_share``. Null or blank texts get 0 for all metrics and fail.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        lines = LineStats(chunk["text"])
        is_boilerplate = model.decode(lines.features(), lines.bounds)
        word_chars = row_sums(lines.n_chars, lines.bounds)
        content_chars = row_sums(lines.n_chars * ~is_boilerplate, lines.bounds)
        boilerplate_offsets = sizes_to_offsets(row_counts(is_boilerplate, lines.bounds))
        return {
            "n_words": row_sums(lines.n_words, lines.bounds),
            "word_chars": word_chars,
            "n_symbols": row_sums(lines.n_symbols, lines.bounds),
            "n_dup_lines": row_counts(lines.repeats_a_line, lines.bounds),
            "n_repeat_words": row_sums(lines.n_repeat_words, lines.bounds),
            "n_lines": np.diff(lines.bounds),
            "content_share": content_chars / np.maximum(word_chars, 1),
            "boilerplate_lines": to_list_array(
                lines.numbers[is_boilerplate], boilerplate_offsets
            ),
        }

    too_short = col("n_words") < min_words
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        annotate(docs, score_chunk, _COUNTS_SCHEMA)
        .withColumn("base_failed", too_short | repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )
