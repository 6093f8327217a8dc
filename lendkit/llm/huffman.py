"""A canonical, length-limited Huffman code over token ids."""

from functools import cached_property

import numpy as np

from lendkit.llm.arrays import sizes_to_offsets, run_offsets
from lendkit.llm.tokens import ID

# Limits the size of the decoding table, which has 2**n entries for a maximum code length of n.
MAX_SUPPORTED_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge (Larmore and Hirschberg).

    Unused ids get length 0. If only one id occurs, it gets length 1.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= MAX_SUPPORTED_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be given codes of at most {max_bits} bits"
        )
    packages, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        paired = weights[order[: len(order) // 2 * 2]]
        packages = paired[0::2] + paired[1::2]
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        padding_bits = self._longest - lengths[self._in_order].astype(np.int64)
        self._patterns = 1 << padding_bits
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self._in_order] = (
            sizes_to_offsets(self._patterns)[:-1] >> padding_bits
        )

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode ids as an MSB-first bitstream. Return the payload and each block's bit offset."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        bit_offsets = sizes_to_offsets(lengths).view(np.uint64)
        starts = bit_offsets[:-1]
        word_indices = bit_offsets[:-1] >> 5
        # A code spans at most two 32-bit words, so align it within a 64-bit integer.
        shifted = self.codes.take(ids) << (64 - lengths - (starts & 31))
        run_starts = run_offsets(word_indices)[:-1]
        merged = np.bitwise_or.reduceat(shifted, run_starts)
        words = np.zeros(int(bit_offsets[-1]) // 32 + 2, np.uint32)
        words[word_indices[run_starts]] = merged >> 32
        words[word_indices[run_starts] + 1] |= merged.astype(np.uint32)
        payload = words.astype(">u4").tobytes()[: (int(bit_offsets[-1]) + 7) // 8]
        return payload, starts[::block_size].astype(np.int64)

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of ids per block bit offset. Accepts any subset of blocks, in any order.

        Decoding is vectorized across blocks, with one table lookup per id. A partial final block
        is padded with arbitrary ids.
        """
        padded = payload + bytes(block_size * self._longest // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        bit_offsets = np.array(block_offsets, np.int64)
        entries = np.empty((block_size, len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 3) >> (
                32 - self._longest - (bit_offsets & 7)
            )
            step_entries[:] = self._table.take(lookahead & (2**self._longest - 1))
            bit_offsets += step_entries & 31
        return np.ascontiguousarray(entries.T >> 5, ID)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table mapping each bit pattern to ``id << 5 | length`` for its leading code."""
        entries = np.repeat(
            self._in_order << 5 | self.lengths[self._in_order], self._patterns
        )
        return np.pad(entries, (0, 2**self._longest - len(entries))).astype(np.uint32)
