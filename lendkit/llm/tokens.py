"""Encode texts with a ``tokenizers`` vocabulary, caching each distinct word's ids per worker."""

import os
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lendkit.llm.arrays import sizes_to_offsets, pack, row_counts, run_offsets, unpack

ID = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 64 * 2**20

# Pre-token cache lookups have a per-call overhead, so callers pass larger chunks than usual.
CHUNK_SCALE = 4

_BYTES_PER_CALL = 2**12
_PROBE = "It's 12.5%, isn't it?  Yes,\n\nDéjà vu...\t \n x ,y. 3,000   Σ'll\nend. "

# UTF-8 bytes of visible ASCII characters and of Latin letters up to U+00FF, all of which keep
# their byte length under Unicode composition and lowercasing.
_IS_PLAIN = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0x80, 0xC0), 0xC3])

# The characters that represent a space and a newline in byte-level vocabularies.
_SPELLED_GAPS = "ĠĊ"


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with pre-token and text offsets."""

    ids: np.ndarray
    id_bounds: np.ndarray
    byte_bounds: np.ndarray
    pretokens_by_text: np.ndarray

    @property
    def ids_by_text(self) -> np.ndarray:
        return self.id_bounds[self.pretokens_by_text]


class Encoder:
    """Caching encoder that matches the tokenizer's ids for whole texts, adding no special tokens.

    Texts are split into pre-tokens, whose ids are cached. Splits occur only at context-independent
    boundaries: before a space or newline that follows a visible character, and between an ASCII
    letter and a comma or period. If the tokenizer doesn't respect these boundaries, for example
    because it adds a leading space, each text is treated as a single pre-token.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._narrow = np.min_scalar_type(self.vocabulary_size - 1)
        self._widths = self._visible_bytes_by_id()
        self._known = self._known_ids = pa.array([], pa.binary())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "  ".join([_PROBE, *added_tokens, _PROBE])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._may_cut = True
        self._may_cut = self.encode(pa.array([probe])).ids.tolist() == expected_ids
        self._known = self._known_ids = self._known[:0]

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, text_offsets = unpack(texts)
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        byte_offsets = np.flatnonzero(is_boundary)
        pretokens = pack(data, byte_offsets).dictionary_encode()
        distinct_ids = self._ids_of(pretokens.dictionary.cast(pa.binary()))
        ids, id_offsets = unpack(distinct_ids.take(pretokens.indices), self._narrow)
        pretokens_by_text = np.searchsorted(byte_offsets, text_offsets)
        return EncodedBatch(ids.astype(ID), id_offsets, byte_offsets, pretokens_by_text)

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with ``end_id`` appended to each text, and per-text offsets."""
        encoded = self.encode(texts)
        offsets = encoded.ids_by_text
        return np.insert(encoded.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            whitespace = (
                np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
            )
            # In UTF-8, two-byte whitespace starts with C2 and three-byte whitespace with E1 to E3.
            is_boundary[whitespace] = (data[whitespace - 1] > 0x20) & (
                data[whitespace - 2] != 0xC2
            )
            is_boundary[
                whitespace[np.isin(data[whitespace - 3], [0xE1, 0xE2, 0xE3])]
            ] = False
            punctuation = (
                np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
            )
            prev_lowercase = data[punctuation - 1] | 0x20
            is_boundary[punctuation] = (prev_lowercase >= ord("a")) & (
                prev_lowercase <= ord("z")
            )
        return is_boundary

    def _ids_of(self, distinct_pretokens: pa.Array) -> pa.Array:
        positions = pc.index_in(self._known, distinct_pretokens)
        cache_hits = pc.indices_nonzero(positions.is_valid())
        cache_indices = np.full(len(distinct_pretokens), -1)
        cache_indices[positions.drop_null().to_numpy()] = cache_hits.to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = _is_plain_word(distinct_pretokens.take(cache_misses)) & self._may_cut
        groups = cache_misses[is_plain], cache_misses[~is_plain]
        cache_indices[np.concatenate(groups)] = len(self._known) + np.arange(
            len(cache_misses)
        )
        plain_words, other_pretokens = map(distinct_pretokens.take, groups)
        new_ids = [
            self._tokenize_joined(plain_words),
            self._tokenize_singly(other_pretokens),
        ]
        self._known = pa.concat_arrays([self._known, plain_words, other_pretokens])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._known, self._known_ids = distinct_pretokens, ids
        return ids

    def _tokenize_joined(self, words: pa.Array) -> pa.Array:
        """Encode plain words as concatenated text, which is twice as fast, then split ids by word.

        A word ends where the visible byte lengths of its tokens sum to its own. If they don't align,
        as with a vocabulary that isn't byte-level, fall back to encoding each word separately.
        """
        data, offsets = unpack(words)
        segments = pack(data, offsets[run_offsets(offsets[:-1] // _BYTES_PER_CALL)])
        ids, _ = unpack(self._tokenize_singly(segments), self._narrow)
        token_offsets = sizes_to_offsets(self._widths[ids])
        word_offsets = offsets - np.arange(len(offsets))
        id_offsets = np.searchsorted(token_offsets, word_offsets)
        if (
            id_offsets[-1] != len(ids)
            or (token_offsets[id_offsets] != word_offsets).any()
        ):
            return self._tokenize_singly(words)
        return pack(ids, id_offsets).cast(pa.binary())

    def _tokenize_singly(self, texts: pa.Array) -> pa.Array:
        ids, counts = [], []
        for start, end in pairwise(
            run_offsets(unpack(texts)[1][:-1] // _BYTES_PER_CALL)
        ):
            batch = texts[start:end].cast(pa.large_string()).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                counts.append(len(encoding))
        return pack(np.array(ids, self._narrow), sizes_to_offsets(counts)).cast(
            pa.binary()
        )

    def _visible_bytes_by_id(self) -> np.ndarray:
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        widths = np.zeros(self.vocabulary_size, np.int32)
        for token, token_id in self._tokenizer.get_vocab().items():
            widths[token_id] = len(
                token.removesuffix(word_suffix).lstrip(_SPELLED_GAPS)
            )
        return widths

    def __setstate__(self, state: dict) -> None:
        # Spark runs one worker per core, so the library must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.__dict__.update(state)


def _is_plain_word(pretokens: pa.Array) -> np.ndarray:
    """Return whether each pre-token is a space or newline followed only by ``_IS_PLAIN`` bytes."""
    data, offsets = unpack(pretokens)
    has_leading_whitespace = np.isin(data[offsets[:-1]], list(b" \n"))
    n_plain = row_counts(_IS_PLAIN[data], offsets)
    return has_leading_whitespace & (n_plain > 0) & (n_plain == np.diff(offsets) - 1)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an :class:`Encoder` so that executors don't need the tokenizer file.

    Workers reuse broadcast values across tasks, which also preserves the pre-token cache.
    """
    return spark.sparkContext.broadcast(Encoder(path))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))
