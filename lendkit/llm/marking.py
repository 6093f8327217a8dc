"""Marking word positions based on corpus-wide fingerprint matches.

Nearly every word produces a record, and one Spark row per record would be several times the size
of the text. Instead, each chunk's records are shuffled as one row of arrays per target partition.
The marks are shuffled back to their texts in the same way, as 64-bit bitmap cells.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendkit.llm.arrays import pack, offsets_to_row_indices, run_offsets, unpack
from lendkit.llm.tasks import Columns, iter_chunks, map_partitions
from lendkit.llm.words import mix64
from lendkit.session import get_shuffle_partitions

CHUNK_SCALE = 4
POOL_RECORDS = 2**19

# A text's marks form a sparse bitmap: (cell index, bitmask) entries with one bit per position.
POSITIONS_PER_CELL = 64
MARK_DTYPE = np.dtype([("cell", "<i8"), ("bits", "<i8")])

# Record kinds, in the order a partition receives them.
_SETTLED, _HELD, _STREAMED = range(3)

# Equal-length columns: ``position``, ``doc_id``, an optional ``variant``, and any extra fields.
Records = dict[str, np.ndarray]


class ShuffleBatch(NamedTuple):
    """A chunk's records, to be hash-partitioned by ``fingerprints``.

    ``settled`` records are marked unconditionally. Each partition buffers all of its ``held``
    records in memory, then iterates over its ``streamed`` records.
    """

    records: Records
    fingerprints: np.ndarray
    settled: np.ndarray
    held: np.ndarray
    streamed: np.ndarray = np.zeros(0, bool)


def select(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def mark_positions(
    texts: DataFrame,
    map_fn: Callable[[pa.RecordBatch], ShuffleBatch],
    reduce_fn: Callable[[Records, Iterator[Records]], Iterator[Records]],
    fields: dict[str, type],
    min_tasks: float,
) -> DataFrame:
    """Return a ``marks`` bitmap of selected positions for each text with at least one mark.

    ``map_fn`` converts a chunk to records with the given fields. ``reduce_fn`` receives a
    partition's buffered and streamed records and yields the ones to mark.
    """
    n_tasks = max(math.ceil(min_tasks), get_shuffle_partitions(texts.sparkSession))
    keys = [name for name in ("doc_id", "variant") if name in fields]
    record_shuffle = _RecordShuffle(fields, n_tasks)
    mark_shuffle = _RecordShuffle(
        dict.fromkeys([*keys, "cell", "bits"], np.int64), n_tasks
    )

    def emit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for out in map(map_fn, iter_chunks(batches, scale=CHUNK_SCALE)):
            premarked = select(out.records, out.settled)
            yield record_shuffle.parcels(
                premarked, _text_hashes(premarked, keys), _SETTLED
            )
            for kind, mask in {_HELD: out.held, _STREAMED: out.streamed}.items():
                idx = np.flatnonzero(mask)
                yield record_shuffle.parcels(
                    select(out.records, idx), out.fingerprints[idx], kind
                )

    def reduce_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        incoming = record_shuffle.arrivals(batches)
        buffered = []
        streamed = iter(())
        for kind, records in incoming:
            if kind == _SETTLED:
                yield records
            elif kind == _HELD:
                buffered.append(records)
            else:
                streamed = chain([records], (batch for _, batch in incoming))
                break
        yield from reduce_fn(record_shuffle.joined(buffered), streamed)

    def emit_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for cells in mark_shuffle.pooled(
            _cells(batch, keys) for batch in reduce_records(batches)
        ):
            merged = _merged(cells, keys)
            yield mark_shuffle.parcels(merged, _text_hashes(merged, keys), _SETTLED)

    def merge_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cells = mark_shuffle.joined([])
        for batch in mark_shuffle.pooled(
            records for _, records in mark_shuffle.arrivals(batches)
        ):
            cells = _merged(mark_shuffle.joined([cells, batch]), keys)
        offsets = run_offsets(*(cells[key] for key in keys))
        marks = pack(
            np.rec.fromarrays([cells["cell"], cells["bits"]], MARK_DTYPE), offsets
        )
        yield {key: cells[key][offsets[:-1]] for key in keys} | {"marks": marks}

    # Pre-marked records depend on a chunk's rows, so task retries must produce identical chunks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    marks_df = mark_shuffle.deliver(
        record_shuffle.deliver(sorted_texts, emit_records), emit_marks
    )
    return map_partitions(
        marks_df, merge_marks, "".join(f"{x} long, " for x in keys) + "marks binary"
    )


def decode_marks(marks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of each set bit in a ``marks`` column."""
    cells, offsets = unpack(marks, MARK_DTYPE)
    bits = np.unpackbits(cells["bits"].copy().view(np.uint8), bitorder="little")
    entries, bit_idx = np.divmod(np.flatnonzero(bits), POSITIONS_PER_CELL)
    return (
        offsets_to_row_indices(offsets)[entries],
        cells["cell"][entries] * POSITIONS_PER_CELL + bit_idx,
    )


@dataclass(frozen=True)
class _RecordShuffle:
    """Shuffles records with the given fields as packed arrays."""

    fields: dict[str, type]
    n_tasks: int

    def parcels(self, records: Records, hashes: np.ndarray, kind: int) -> Columns:
        """Hash-partition the records and pack them into one row per target partition."""
        tasks = ((hashes >> 32) * self.n_tasks >> 32).astype(
            np.min_scalar_type(self.n_tasks)
        )
        order = np.argsort(tasks, kind="stable")
        offsets = run_offsets(tasks[order])
        header = {
            "task": tasks[order[offsets[:-1]]],
            "kind": np.full(len(offsets) - 1, kind),
        }
        return header | {
            name: pack(records[name].astype(dtype)[order], offsets)
            for name, dtype in self.fields.items()
        }

    def deliver(self, df: DataFrame, pack_fn: Callable) -> DataFrame:
        """Pack rows with ``pack_fn``, repartition by task and sort each partition by kind."""
        schema = ", ".join(
            ["task int, kind byte", *(f"{name} binary" for name in self.fields)]
        )
        packed = map_partitions(df, pack_fn, schema)
        return packed.repartitionById(self.n_tasks, "task").sortWithinPartitions("kind")

    def arrivals(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, Records]]:
        """Unpack a shuffled partition chunk by chunk, yielding (kind, records) pairs."""
        for chunk in iter_chunks(batches, "doc_id"):
            kinds = chunk["kind"].to_numpy()
            for start, end in pairwise(run_offsets(kinds)):
                rows, fields = chunk[start:end], self.fields.items()
                yield kinds[start], {
                    name: unpack(rows[name], dtype)[0] for name, dtype in fields
                }

    def joined(self, batches: list[Records]) -> Records:
        return {
            name: np.concatenate(
                [np.empty(0, dtype), *(batch[name] for batch in batches)]
            )
            for name, dtype in self.fields.items()
        }

    def pooled(self, batches: Iterator[Records]) -> Iterator[Records]:
        """Coalesce the input into batches of about ``POOL_RECORDS`` records."""
        buffer, size = [], 0
        for batch in batches:
            buffer.append(batch)
            size += len(batch["doc_id"])
            if size >= POOL_RECORDS:
                yield self.joined(buffer)
                buffer, size = [], 0
        yield self.joined(buffer)


def _text_hashes(records: Records, keys: list[str]) -> np.ndarray:
    return mix64(sum(records[key] for key in keys).view(np.uint64))


def _cells(records: Records, keys: list[str]) -> Records:
    cells, bit_idx = np.divmod(records["position"].astype(np.int64), POSITIONS_PER_CELL)
    return {key: records[key] for key in keys} | {"cell": cells, "bits": 1 << bit_idx}


def _merged(cells: Records, keys: list[str]) -> Records:
    """Sort the cells and merge duplicates with a bitwise OR."""
    ordered = select(cells, np.lexsort([cells[name] for name in ("cell", *keys)]))
    starts = run_offsets(*(ordered[name] for name in ("cell", *keys)))[:-1]
    return select(ordered, starts) | {
        "bits": np.bitwise_or.reduceat(ordered["bits"], starts)
    }
