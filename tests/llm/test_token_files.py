from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import substring

from lendkit.llm import queries
from lendkit.llm.huffman import HuffmanCode, code_lengths
from lendkit.llm.queries import WORD_VOCABULARY
from lendkit.llm.token_files import read_documents, read_range, write_token_files
from lendkit.llm.tokens import ID, resolve_tokenizer_path
from tests.comparing import sorted_rows
from tests.llm.brute_force import checksum, tokenize
from tests.llm.corpora import generate_text, table, with_conflicting_columns


@settings(deadline=None)
@given(st.lists(st.integers(1, 1_000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2**-length for length in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
    assert np.dot(lengths[1:], counts) == np.dot(valid_lengths, counts).min()


def test_canonical_codes_are_ordered_by_length_then_id():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2]))
    assert code.codes.tolist() == [0b110, 0b0, 0, 0b111, 0b10]
    payload, checkpoints = code.encode(np.array([0, 1, 4, 3, 1]), block_size=2)
    assert (payload, checkpoints.tolist()) == (
        bytes([0b110_0_10_11, 0b1_0_000000]),
        [0, 4, 9],
    )


def test_rejects_too_many_ids_for_bit_limit_and_ids_without_code():
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5, int), 2)
    with pytest.raises(ValueError, match="no code"):
        HuffmanCode(np.array([1, 0])).encode(np.array([1]), 4)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 39), min_size=1),
    st.integers(1, 9),
    st.sampled_from([6, 13, 24]),
)
def test_blocks_decode_independently(ids, block_size, max_bits):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits))
    assert code.lengths.max() == max_bits
    payload, checkpoints = code.encode(np.array(ids), block_size)
    reversed_blocks = code.decode(payload, checkpoints[::-1], block_size)
    assert reversed_blocks[::-1].ravel()[: len(ids)].tolist() == ids


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, awkward_rows, awkward_docs, tmp_path
):
    docs_df = with_conflicting_columns(awkward_docs, "ids")
    token_dir = str(tmp_path / "tokens")
    write_token_files(
        docs_df,
        token_dir,
        resolve_tokenizer_path(WORD_VOCABULARY),
        tokens_per_shard=200_000,
    )
    result = sorted(
        read_documents(spark, token_dir).collect(), key=lambda row: row.start
    )

    def sort_documents(documents: list[tuple]) -> list[tuple]:
        return sorted(
            documents, key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
        )

    expected = sort_documents(
        [
            (doc_id, [*tokenize(WORD_VOCABULARY, text), 1])
            for doc_id, text in awkward_rows
        ]
    )
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in expected]
    assert (
        sort_documents(
            [(row.doc_id, np.frombuffer(row.ids, ID).tolist()) for row in result]
        )
        == expected
    )
    offsets = list(accumulate((row.n_tokens for row in result), initial=0))
    assert [row.start for row in result] == offsets[:-1]


def test_duplicate_single_token_rows_are_distributed_across_shards(spark, tmp_path):
    docs_df = table(spark, [(7, "")] * 300)
    token_dir = str(tmp_path / "tokens")
    write_token_files(
        docs_df,
        token_dir,
        resolve_tokenizer_path(WORD_VOCABULARY),
        tokens_per_shard=100,
    )
    assert spark.read.parquet(f"{token_dir}/shards").count() == 3
    expected = [(7, start, 1, bytes([1, 0, 0, 0])) for start in range(300)]
    assert sorted_rows(read_documents(spark, token_dir)) == expected


@pytest.fixture(scope="module")
def stream(spark, tmp_path_factory) -> tuple[str, list[int]]:
    rows = [(n, generate_text(n, 50)) for n in range(40)]
    token_dir = str(tmp_path_factory.mktemp("tokens"))
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    write_token_files(
        table(spark, rows),
        token_dir,
        tokenizer_path,
        block_size=7,
        tokens_per_shard=1_000,
    )
    return token_dir, [
        token_id
        for _, text in rows
        for token_id in [*tokenize(WORD_VOCABULARY, text), 1]
    ]


@pytest.mark.parametrize(
    ("start", "end"), [(0, 1), (13, 3_001), (5_000, 10**9), (9, 9)]
)
def test_read_range_returns_requested_token_slice(spark, stream, start, end):
    token_dir, ids = stream
    chunks = sorted_rows(read_range(spark, token_dir, start, end))
    assert (
        np.frombuffer(b"".join(chunk for _, chunk in chunks), ID).tolist()
        == ids[start:end]
    )


def test_frame_files_are_ordered_by_doc_id(spark, stream):
    files = sorted(spark.read.parquet(f"{stream[0]}/frames").inputFiles())
    frame_doc_ids = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(files) > 1 and sum(frame_doc_ids, []) == list(range(40))


def test_read_documents_rejects_incomplete_or_corrupt_dataset(spark, stream, tmp_path):
    def copy_table(name: str, **column_overrides) -> None:
        df = spark.read.parquet(f"{stream[0]}/{name}")
        df.withColumns(column_overrides).write.parquet(str(tmp_path / name))

    # Simulate corruption by dropping the first byte of each payload.
    copy_table("code")
    copy_table("frames", payload=substring("payload", 2, 10**6))
    with pytest.raises(AnalysisException, match="shards"):
        read_documents(spark, str(tmp_path))
    copy_table("shards")
    with pytest.raises(PythonException, match="damaged"):
        read_documents(spark, str(tmp_path)).collect()


def test_sample_corpus_compresses_close_to_entropy(
    spark, corpus_folder, corpus_rows, tmp_path
):
    result = sorted_rows(queries.stored_tokens(spark, corpus_folder, str(tmp_path)))
    ids = [[*tokenize(WORD_VOCABULARY, text), 1] for _, text in corpus_rows]
    offsets = accumulate(map(len, ids), initial=0)
    assert result == list(
        zip(dict(corpus_rows), offsets, map(len, ids), map(checksum, ids))
    )

    counts = np.unique(np.concatenate(ids), return_counts=True)[1]
    entropy_bytes = counts @ np.log2(counts.sum() / counts) / 8
    payloads = pq.read_table(tmp_path / "frames")["payload"].to_pylist()
    assert entropy_bytes <= sum(map(len, payloads)) < 1.01 * entropy_bytes
