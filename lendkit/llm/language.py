"""Language identification using rank-order character n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams. The distance between a text and a language is the
out-of-place measure: the sum of the rank differences over all n-grams in the text's profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from lendkit.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from lendkit.llm.documents import whole_text
from lendkit.llm.tasks import CHUNK_ROWS, Columns, annotate, iter_chunks, map_partitions
from lendkit.llm.words import to_code_points, major_categories
from lendkit.operators.lineage import materialize
from lendkit.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MAX_GRAM_LENGTH = 3
MAX_LANGUAGES = 500
MAX_PENDING_COUNTS = 2**20

# N-grams are packed into integers with this many bits per character, preserving their sort order.
# The rest of the 64 bits store the row index within the chunk.
_CHARACTER_BITS = 18
_GRAM_BITS = MAX_GRAM_LENGTH * _CHARACTER_BITS
assert CHUNK_ROWS <= 2 ** (64 - _GRAM_BITS)


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[l, g]`` is the rank of ``grams[g]`` in language ``l``, or -1 if it is unranked.

    The last column represents out-of-vocabulary n-grams.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return ``1 - distance / max_distance`` for each text and language.

        Texts without letters score -1 for every language.
        """
        rows, ngrams, ranks = _build_text_profiles(texts, self.size)
        columns = (
            pc.index_in(ngrams, pa.array(self.grams))
            .fill_null(len(self.grams))
            .to_numpy()
        )
        distances = np.empty((len(texts), len(self.languages)))
        for lang_idx, lang_ranks in enumerate(self.ranks):
            expected = lang_ranks.take(columns)
            out_of_place = np.where(expected < 0, self.size, np.abs(expected - ranks))
            distances[:, lang_idx] = np.bincount(rows, out_of_place, len(texts))
        max_distances = np.bincount(rows, minlength=len(texts))[:, None] * self.size
        return np.where(
            max_distances > 0, 1 - distances / np.maximum(max_distances, 1), -1
        )


def fit_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each ``lang`` value.

    Rows with a null ``lang`` and languages whose texts contain no letters are excluded.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for chunk in iter_chunks(batches):
            languages = chunk["lang"].dictionary_encode()
            groups, ngrams, counts = _count_ngrams(
                chunk["text"], languages.indices.to_numpy()
            )
            names = languages.dictionary.take(groups)
            pending.append(pa.table({"lang": names, "gram": ngrams, "n": counts}))
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                yield _merge_counts(pending)
                pending = []
        if pending:
            yield _merge_counts(pending)

    labelled = docs.select(col("lang").cast("string"), whole_text()).where(
        "lang IS NOT NULL"
    )
    counts = map_partitions(labelled, count_partition, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = materialize(
        top_n_per_group(totals, ["lang"], [desc("n"), "gram"], size, "rank")
    )
    if ranked.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    entries = ranked.toArrow()
    languages, rows = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ngrams, columns = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(ngrams) + 1), -1, np.min_scalar_type(-size))
    ranks[rows, columns] = entries["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_margin`` over the second-best score.

    Ties are broken alphabetically. The prediction is ``und`` with score 0 if the text is null or
    contains no letters, or if there are no profiles.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_chunk(chunk: pa.RecordBatch) -> Columns:
        # Pad with two zero-score columns as fallbacks for a missing best and second-best language.
        scores = np.pad(profiles_bc.value.scores(chunk["text"]), [(0, 0), (0, 2)])
        second, best = np.sort(scores, axis=1)[:, -2:].T
        names = pa.array([*profiles_bc.value.languages, UNDETERMINED]).take(
            scores.argmax(axis=1)
        )
        return {"lang_pred": names, "lang_score": best, "lang_margin": best - second}

    return annotate(
        docs, predict_chunk, "lang_pred string, lang_score double, lang_margin double"
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.2,
    min_margin: float = 0.005,
) -> DataFrame:
    """Return the unmodified documents whose language meets the score and margin thresholds."""
    scored = identify_language(docs.select("text", struct("*").alias("row")), profiles)
    is_confident = (col("lang_score") >= min_score) & (col("lang_margin") >= min_margin)
    return scored.where(is_confident & (col("lang_pred") != UNDETERMINED)).select(
        "row.*"
    )


def _count_ngrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sorted (group, n-gram, count) arrays, given the group index of each text.

    N-grams are extracted from lowercased runs of letters, padded with a space on each side.
    """
    keys, counts = map(
        np.concatenate, zip(*_ngrams_by_length(*_count_trigrams(texts, groups)))
    )
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    groups = keys >> _GRAM_BITS
    ngrams = keys & (2**_GRAM_BITS - 1)
    return groups.view(np.int64), ngrams.view(np.int64), counts


def _count_trigrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sorted, distinct (group, trigram) keys and their counts. Trigrams include spaces."""
    trigrams, text_offsets = _extract_trigrams(texts.take(np.argsort(groups)))
    offsets = text_offsets[sizes_to_offsets(np.bincount(groups))]
    for start, end in pairwise(offsets.tolist()):
        trigrams[start:end].sort()
    # A run can only span groups if its trigram starts with two spaces, which yields no n-gram.
    runs = run_offsets(trigrams)
    groups = offsets_to_row_indices(np.searchsorted(runs, offsets)).astype(np.uint64)
    return groups << _GRAM_BITS | trigrams[runs[:-1]], np.diff(runs)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram starting at each position of the padded texts, and per-text offsets."""
    # Letter codes are case-insensitive, but lowercasing Σ depends on context and İ expands to two characters.
    code_points, offsets = to_code_points(
        [
            f" {text.lower() if 'Σ' in text or 'İ' in text else text} "
            for text in texts.to_pylist()
        ]
    )
    letter_codes = _build_letter_codes()[code_points]
    trigrams = letter_codes.astype(np.uint64)
    for position in range(1, MAX_GRAM_LENGTH):
        trigrams <<= _CHARACTER_BITS
        trigrams[:-position] |= letter_codes[position:]
    return trigrams, offsets


def _ngrams_by_length(
    keys: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield within-word trigrams, bigrams and unigrams with their counts, given sorted trigrams.

    Every shorter n-gram is a trigram prefix, so its count can be derived from the distinct
    trigrams without another pass over the text.
    """
    in_word = _is_letter(keys, 1)
    yield keys[in_word], counts[in_word]
    keys, counts = _count_prefixes(keys, counts, 2)
    in_word = _is_letter(keys, 0) | _is_letter(keys, 1)
    yield keys[in_word], counts[in_word]
    keys, counts = _count_prefixes(keys, counts, 1)
    in_word = _is_letter(keys, 0)
    yield keys[in_word], counts[in_word]


def _count_prefixes(
    keys: np.ndarray, counts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Truncate sorted n-grams to ``length`` characters and sum the counts per prefix."""
    suffix_bits = (MAX_GRAM_LENGTH - length) * _CHARACTER_BITS
    prefixes = keys >> suffix_bits
    runs = run_offsets(prefixes)
    return prefixes[runs[:-1]] << suffix_bits, row_sums(counts, runs)


def _is_letter(keys: np.ndarray, position: int) -> np.ndarray:
    """Return a mask of the n-grams with a letter at the zero-based ``position``."""
    suffix_bits = (MAX_GRAM_LENGTH - 1 - position) * _CHARACTER_BITS
    return ((keys >> suffix_bits) & (2**_CHARACTER_BITS - 1)) > 1


def _build_text_profiles(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Return (row, n-gram, zero-based rank) for each text's top n-grams. Ties go alphabetically."""
    rows, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    by_frequency = np.argsort((rows << 40) - counts, kind="stable")
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    top_idx = concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), size))
    rows = offsets_to_row_indices(offsets)[top_idx]
    return rows, ngrams[by_frequency[top_idx]], top_idx - offsets[rows]


def _merge_counts(tables: list[pa.Table]) -> Columns:
    sums = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
    sums = sums.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
    return {name: sums[name].combine_chunks() for name in sums.column_names}


@cache
def _build_letter_codes() -> np.ndarray:
    """Map letters to codes starting at 2 in Unicode order, and other characters to 1 (space).

    Uppercase letters share the code of their lowercase form.
    """
    is_letter = major_categories() == b"L"
    codes = np.where(is_letter, np.cumsum(is_letter) + 1, 1).astype(np.uint32)
    lowercase = [
        ord(chr(code_point).lower()[0]) for code_point in np.flatnonzero(is_letter)
    ]
    codes[is_letter] = codes[lowercase]
    return codes
