"""A BM25 inverted index that uses block-max WAND to retrieve all entries above a threshold.

Blocks are entry ranges shared by all terms (Ding and Suel, 2011; Dimopoulos et al., 2013), so
block maxima can be summed for a whole batch of queries to find each query's live blocks. Posting
lists are traversed only for queries with a live block, and the cursors skip all other blocks.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, log1p

from lendkit.llm.arrays import concat_ranges, offsets_to_row_indices, run_offsets

BLOCK_ENTRIES = 8
MAX_BOUNDS_PER_BATCH = 2**18

# Allow for floating-point error, since upper bounds and scores are summed in different orders.
_TOLERANCE = 1e-9


def with_impacts(
    postings: DataFrame, entry_keys: list[str], k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Add ``impact``, the normalized BM25 weight, to postings with ``term`` and ``frequency``.

    Each entry's impacts sum to 1, so a query's score is a fraction of the entry's score against
    itself. This lets a single threshold work for both short and long entries.
    """
    entry_window = Window.partitionBy(*entry_keys)
    n_entries, n_terms = postings.agg(
        count_distinct(*entry_keys), F.sum("frequency")
    ).first()
    doc_frequencies = postings.groupBy("term").agg(count("*").alias("n_with_term"))
    idf = log1p((n_entries - col("n_with_term") + 0.5) / (col("n_with_term") + 0.5))
    relative_length = F.sum("frequency").over(entry_window) * n_entries / (n_terms or 1)
    tf_denominator = col("frequency") + k1 * (1 - b + b * relative_length)
    return (
        postings.join(doc_frequencies, "term")
        .withColumn("weight", idf * col("frequency") * (k1 + 1) / tf_denominator)
        .withColumn("impact", col("weight") / F.sum("weight").over(entry_window))
        .drop("weight", "n_with_term")
    )


class Index:
    """Posting lists sorted by entry, with each term's maximum impact overall and per block."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._list_bounds = run_offsets(terms)
        self._vocabulary = pd.Index(terms[self._list_bounds[:-1]])
        self._term_maxima = np.maximum.reduceat(self._impacts, self._list_bounds[:-1])
        block_starts = run_offsets(terms, self._entries // BLOCK_ENTRIES)[:-1]
        self._blocks = self._entries[block_starts] // BLOCK_ENTRIES
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_bounds = np.searchsorted(block_starts, self._list_bounds)
        self._n_blocks = int(self._blocks.max(initial=0)) + 1

    def numbers_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's vocabulary id, or -1 if the term is not indexed."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, entry, score)`` for every match scoring at least ``threshold``.

        Queries are passed as parallel arrays of query and term ids. The threshold must be positive.
        """
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[run_offsets(pairs)[:-1]]
        query_ids = pairs >> 32
        term_ids = pairs & (2**32 - 1)
        query_offsets = run_offsets(query_ids)
        batch_size = max(MAX_BOUNDS_PER_BATCH // self._n_blocks, 1)
        for start in range(0, len(query_offsets) - 1, batch_size):
            offsets = query_offsets[start : start + batch_size + 1]
            is_live = self._upper_bounds(term_ids, offsets) >= threshold - _TOLERANCE
            for row in np.flatnonzero(is_live.any(axis=1)):
                query = term_ids[offsets[row] : offsets[row + 1]]
                live_blocks = np.flatnonzero(is_live[row]).tolist()
                for entry, score in self._wand(
                    query, live_blocks, threshold - _TOLERANCE
                ):
                    yield int(query_ids[offsets[row]]), entry, score

    def _upper_bounds(self, term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute per-block score upper bounds for a batch of consecutive queries."""
        term_ids = term_ids[offsets[0] : offsets[-1]]
        n_queries = len(offsets) - 1
        sizes = self._block_bounds[term_ids + 1] - self._block_bounds[term_ids]
        positions = concat_ranges(self._block_bounds[term_ids], sizes)
        bins = (
            np.repeat(offsets_to_row_indices(offsets) * self._n_blocks, sizes)
            + self._blocks[positions]
        )
        sums = np.bincount(
            bins, self._block_maxima[positions], n_queries * self._n_blocks
        )
        return sums.reshape(n_queries, self._n_blocks)

    def _cursor(self, term_id: int) -> "_Cursor":
        postings = slice(*self._list_bounds[term_id : term_id + 2])
        return _Cursor(
            self._entries[postings], self._impacts[postings], self._term_maxima[term_id]
        )

    def _wand(
        self, term_ids: np.ndarray, live_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        cursors = [self._cursor(term_id) for term_id in term_ids]
        while True:
            cursors = sorted(
                (x for x in cursors if x.entry is not None), key=lambda x: x.entry
            )
            pivot = _find_pivot(cursors, threshold)
            if pivot is None or pivot // BLOCK_ENTRIES > live_blocks[-1]:
                return
            target = max(
                pivot,
                live_blocks[bisect_left(live_blocks, pivot // BLOCK_ENTRIES)]
                * BLOCK_ENTRIES,
            )
            if cursors[0].entry == target:
                score = sum(
                    cursor.impact for cursor in cursors if cursor.entry == target
                )
                if score >= threshold:
                    yield target, score
                target += 1
            for cursor in cursors:
                cursor.skip_to(target)


class _Cursor:
    """A cursor over a term's posting list. ``entry`` is None once the list is exhausted."""

    def __init__(self, entries: np.ndarray, impacts: np.ndarray, max_impact: float):
        self._entries = entries.data
        self._impacts = impacts
        self._place = 0
        self.maximum = float(max_impact)
        self.entry = self._entries[0]

    @property
    def impact(self) -> float:
        return self._impacts.item(self._place)

    def skip_to(self, entry: int) -> None:
        if self.entry < entry:
            self._place = bisect_left(self._entries, entry, self._place)
            self.entry = (
                self._entries[self._place] if self._place < len(self._entries) else None
            )


def _find_pivot(cursors: list[_Cursor], threshold: float) -> int | None:
    """Return the first entry whose upper bound reaches the threshold. Cursors must be sorted."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold:
            return cursor.entry
    return None
