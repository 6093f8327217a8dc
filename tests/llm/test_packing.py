import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from lendkit.llm import queries
from lendkit.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_sequences,
    explode_pieces,
)
from lendkit.llm.queries import BYTE_VOCABULARY
from lendkit.llm.tokens import ID, resolve_tokenizer_path
from tests.llm.brute_force import checksum, tokenize
from tests.llm.corpora import generate_text, table, with_conflicting_columns


def test_piece_placement_minimizes_sum_of_squares():
    rng, packer, level_counts = random.Random(1), SumOfSquaresPacker(20), Counter()

    def simulate_placement(level: int, size: int) -> Counter:
        updated_counts = level_counts - Counter([level]) + Counter([level + size])
        del updated_counts[20]
        return updated_counts

    for size in rng.choices(range(1, 21), [1] * 10 + [3] * 10, k=2_000):
        candidates = [level for level in [0, *level_counts] if level + size <= 20]
        best_level = min(
            candidates,
            key=lambda x: (
                sum(n * n for n in simulate_placement(x, size).values()),
                -x,
            ),
        )
        assert packer.best_level(size) == best_level
        closed_window = packer.place(Piece(1, size, 0, np.zeros(size, ID)))
        assert (closed_window is not None) == (best_level + size == 20)
        level_counts = simulate_placement(best_level, size)


@pytest.mark.parametrize(
    ("fill_gaps", "expected"), [(False, [[9], [7], [6]]), (True, [[9, 1], [7, 3], [2]])]
)
def test_close_optionally_splits_emptiest_window_to_fill_gaps(fill_gaps, expected):
    packer = SumOfSquaresPacker(10)
    for size in (6, 9, 7):
        packer.place(Piece(size, size, 0, np.zeros(size, ID)))
    assert [
        [len(piece.ids) for piece in window] for window in packer.close(fill_gaps)
    ] == expected


def sequence_sizes(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id].append(piece)
    sizes = []
    for sequence_pieces in by_sequence.values():
        *offsets, size = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert offsets == [piece.offset for piece in sequence_pieces]
        sizes.append(size)
    return sizes


def test_packs_each_token_exactly_once_on_edge_cases(awkward_rows, awkward_docs):
    docs_df = with_conflicting_columns(awkward_docs, "ids", "start")
    packed_df = pack_sequences(
        docs_df, resolve_tokenizer_path(BYTE_VOCABULARY), 300, max_open_windows=2
    )
    pieces = explode_pieces(packed_df).collect()
    assert all(size <= 300 for size in sequence_sizes(pieces))
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, ID).tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, text in awkward_rows
        for ids in [[*tokenize(BYTE_VOCABULARY, text), 1]]
        for indexed_token in enumerate(ids)
    )


@pytest.mark.parametrize(("n_docs", "padding"), [(4, 0), (5, 11)])
def test_pads_sequence_unless_length_is_power_of_two(spark, n_docs, padding):
    docs_df = table(spark, [(1, "")] * n_docs).coalesce(1)
    (sequence,) = pack_sequences(
        docs_df, resolve_tokenizer_path(BYTE_VOCABULARY), 16
    ).collect()
    assert (sequence.n_tokens, sequence.n_padding) == (n_docs, padding)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n // 2, generate_text(n, n % 37)) for n in range(200)]
    forward_result, reversed_result = (
        pack_sequences(
            table(spark, x).coalesce(1), resolve_tokenizer_path(BYTE_VOCABULARY), 128
        ).collect()
        for x in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_packs_sample_corpus_with_at_most_one_partial_sequence(
    spark, corpus_folder, corpus_rows
):
    pieces = queries.packed_pieces(spark, corpus_folder).collect()
    ids_by_doc = {
        doc_id: [*tokenize(BYTE_VOCABULARY, text), 1] for doc_id, text in corpus_rows
    }
    n_full, remainder = divmod(sum(map(len, ids_by_doc.values())), 2048)
    assert (
        sorted(sequence_sizes(pieces))
        == [remainder] * (remainder > 0) + [2048] * n_full
    )
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
