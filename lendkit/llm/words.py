"""Word tokenization and n-gram fingerprinting for batches of texts."""

import sys
import unicodedata
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from lendkit.llm.arrays import sizes_to_offsets, concat_ranges, unpack

# Odd 64-bit multipliers: the golden ratio and the two constants of the SplitMix64 generator.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values ^= values >> 27
    values *= HASH_MULTIPLIERS[2]
    values ^= values >> 31
    return values


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans the words from ``bounds[t]`` up to
    ``bounds[t + 1]``, and the bytes from ``byte_bounds[t]`` up to ``byte_bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = unpack(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        sizes = self.ends - self.starts
        hashes = self.prefix_hashes(8)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            block = (
                self._eight_from[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(
                (hashes[pending] ^ block)
                + remaining.view(np.uint64) * HASH_MULTIPLIERS[0]
            )
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``n_bytes`` bytes (at most eight)."""
        sizes = np.minimum(self.ends - self.starts, n_bytes)
        prefixes = self._eight_from[self.starts] & _LOW_BYTE_MASKS[sizes]
        return mix64(prefixes + sizes.view(np.uint64) * HASH_MULTIPLIERS[0])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), sizes_to_offsets(counts)

    def fingerprints(
        self, window_starts: np.ndarray, width: int | np.ndarray, family: int = 0
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``width`` words at each of ``window_starts``.

        The cost is independent of the width. ``family`` (0 to 2) selects the hash function.
        """
        base = HASH_MULTIPLIERS[family]
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self)), out=sums[1:])
        inverse_powers = _powers(pow(base, -1, 2**64), len(self) + 1)
        return mix64(
            (sums[window_starts + width] - sums[window_starts])
            * inverse_powers[window_starts]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of all ``width``-word shingles, and per-text offsets.

        A shorter or empty text yields a single shingle of all its words.
        """
        counts = np.maximum(self.counts - width + 1, 1)
        widths = np.repeat(np.minimum(self.counts, width), counts)
        return self.fingerprints(
            concat_ranges(self.bounds[:-1], counts), widths
        ), sizes_to_offsets(counts)

    @cached_property
    def _eight_from(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the texts, and per-text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) for text in texts])


def normalize_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    """NFKC-normalize and case-fold texts, then split into alphanumeric words, dropping punctuation."""
    casefolded = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    code_points, offsets = to_code_points(casefolded)
    normalized = (
        _build_normalization_table().take(code_points).tobytes().decode("utf-32-le")
    )
    return TokenizedTexts(
        pa.array(
            [normalized[a:b] for a, b in pairwise(offsets.tolist())], pa.large_string()
        )
    )


@cache
def major_categories() -> np.ndarray:
    """Return the first letter of each code point's Unicode category, such as ``b"L"`` for letters."""
    categories = bytes(
        ord(unicodedata.category(chr(x))[0]) for x in range(sys.maxunicode + 1)
    )
    return np.frombuffer(categories, "S1")


@cache
def _build_normalization_table() -> np.ndarray:
    is_word_char = np.isin(major_categories(), [b"L", b"M", b"N"])
    return np.where(is_word_char, np.arange(len(is_word_char)), ord(" ")).astype("<u4")


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
