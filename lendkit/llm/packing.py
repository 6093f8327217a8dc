"""Training sequence packing with the sum-of-squares bin packing algorithm (Csirik et al., 2006)."""

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from lendkit.llm.documents import select_ids_and_texts
from lendkit.llm.tasks import Columns, iter_chunks, map_partitions
from lendkit.llm.tokens import CHUNK_SCALE, ID, broadcast_encoder

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, n_padding long, ids binary, pieces "
    "array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + size, ids=self.ids[size:])
        return self._replace(ids=self.ids[:size]), remainder


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to fixed-capacity windows.

    ``open_at[level]`` counts the partially filled windows holding ``level`` tokens. Each piece is
    placed to minimize the sum of squares of these counts, with ties going to the fullest window.
    Balancing the counts keeps a gap of nearly every size available for later pieces.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_at = np.zeros(capacity + 1, np.int64)
        self.n_open = 0
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level of the best window for ``size`` tokens, or 0 for a new window."""
        before = self.open_at[: self.capacity - size + 1]
        after = self.open_at[size:]
        cost_delta = np.where(before > 0, 2.0 * (after - before + 1), np.inf)
        cost_delta[0] = 2 * after[0] + 1
        cost_delta[-1] -= 1  # A full window isn't counted at any level.
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Place a piece no longer than the capacity, and return its window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self.open_at[level] += 1
        self.n_open += 1
        return None

    def close(self, fill_gaps: bool) -> list[Window]:
        """Flush and return all open windows.

        With ``fill_gaps``, the emptiest windows are split to fill the fullest, leaving at most one
        partially filled.
        """
        levels = np.repeat(np.arange(self.capacity + 1), self.open_at)[::-1]
        pending = deque(self._take(int(level)) for level in levels)
        closed = []
        while pending:
            window = pending.popleft()
            free_space = self.capacity - sum(len(piece.ids) for piece in window)
            while fill_gaps and free_space and pending:
                moved, remainder = pending[-1].pop().cut(free_space)
                window.append(moved)
                free_space -= len(moved.ids)
                if len(remainder.ids):
                    pending[-1].append(remainder)
                elif not pending[-1]:
                    pending.pop()
            closed.append(window)
        return closed

    def _take(self, level: int) -> Window:
        self.open_at[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    fill_gaps: bool = True,
    max_open_windows: int = 4096,
) -> DataFrame:
    """Return one row per sequence, with its ``pieces`` and little-endian 32-bit token ``ids``.

    Every document is terminated with ``end_id``, so a null or empty one takes one token. Duplicate
    rows are packed separately. Documents longer than the capacity are first split into full
    sequences and a remainder. Each task tokenizes and packs its own partition, with no shuffle.

    Open windows are flushed at the end of a task, or once there are ``max_open_windows`` of them.
    With ``fill_gaps``, flushing splits a few more documents to fill unused space. ``n_padding`` is
    the padding a data loader must add: 0 if the length is a power of two, otherwise enough to
    reach the capacity. Sequence ids are unique but not consecutive.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = SumOfSquaresPacker(capacity)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for chunk in iter_chunks(batches, scale=CHUNK_SCALE):
            ids, offsets = encoder.value.encode_documents(chunk["text"], end_id)
            closed = []
            for doc_id, tokens in zip(
                chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                for start in range(0, len(tokens), capacity):
                    piece = Piece(
                        doc_id,
                        len(tokens),
                        start,
                        tokens[start : start + capacity].copy(),
                    )
                    if window := packer.place(piece):
                        closed.append(window)
                if packer.n_open >= max_open_windows:
                    closed += packer.close(fill_gaps)
            yield _build_sequence_columns(closed, sequence_ids, capacity)
        yield _build_sequence_columns(packer.close(fill_gaps), sequence_ids, capacity)

    # Sort within partitions so that packing is deterministic across task retries.
    sorted_docs = select_ids_and_texts(docs).sortWithinPartitions("doc_id", "text")
    return map_partitions(sorted_docs, pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with ``ids`` sliced from its sequence at ``offset``."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    token_ids = substring(
        "ids", col("offset") * ID.itemsize + 1, col("length") * ID.itemsize
    )
    return pieces.withColumn("ids", token_ids)


def _build_sequence_columns(
    windows: list[Window], sequence_ids: Iterator[int], capacity: int
) -> Columns:
    columns = defaultdict(list)
    for window in windows:
        pieces, size = [], 0
        for piece in window:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, size)
            )
            size += len(piece.ids)
        columns["sequence_id"].append(next(sequence_ids))
        columns["n_tokens"].append(size)
        columns["n_padding"].append(0 if size.bit_count() == 1 else capacity - size)
        columns["ids"].append(b"".join(piece.ids.tobytes() for piece in window))
        columns["pieces"].append(pieces)
    return columns
