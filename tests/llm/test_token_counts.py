import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, pre_tokenizers

from lendkit.llm import tokens
from lendkit.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from lendkit.llm.token_counts import (
    CHARS,
    EDITS_SCHEMA,
    TOKENS,
    SegmentTree,
    apply_edits,
    count_tokens,
    with_edits,
)
from lendkit.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.brute_force import tokenize
from tests.llm.corpora import (
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

EDIT_SCHEMA = "doc_id long, start long, length long, replacement string"
FRAGMENTS = [
    *"  \n\n\t,.'sAé1Σ\u0301\u00a0\u2003\u3000\x85\x1c",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def vocabulary(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(resolve_tokenizer_path(vocabulary))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
@example(["\n\n", ",", "\n\n<|endoftext|>", "a\u00a0 \u2003  b"])
def test_cached_pretokens_match_full_text_tokenization(vocabulary, encoder, texts):
    ids, offsets = encoder.encode_documents(pa.array(texts, pa.string()), end_id=1)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*tokenize(vocabulary, text), 1] for text in texts]


def test_encodes_correctly_when_pretoken_cache_overflows(
    vocabulary, encoder, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 50_000)
    for seed in (1, 2, 1, 3, 2):
        text = generate_text(seed, 5_000, "abc")
        assert encoder.encode(pa.array([text])).ids.tolist() == tokenize(
            vocabulary, text
        )


def test_unsupported_pretokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spacing.json"))
    encoded = Encoder(str(tmp_path / "spacing.json")).encode(pa.array(["One, two."]))
    assert encoded.ids.tolist() == tokenizer.encode("One, two.").ids


def test_segment_tree_skips_empty_leaves_and_updates_totals():
    tree = SegmentTree.over(np.array([[3, 1], [0, 0], [4, 2], [2, 5], [1, 1]]))
    assert [tree.locate(n) for n in (2, 3, 7, 9)] == [
        (0, 0, 3),
        (2, 3, 7),
        (3, 7, 9),
        (4, 9, 10),
    ]
    tree.set_leaves(3, np.array([[0, 0], [6, 2]]))
    assert (tree.total(CHARS), tree.total(TOKENS), tree.locate(7)) == (
        13,
        5,
        (4, 7, 13),
    )


def test_persisted_trees_keep_exact_counts_across_random_edit_batches(
    spark, vocabulary, tmp_path
):
    rng = random.Random(1)
    path = resolve_tokenizer_path(vocabulary)

    def make_random_text(*sizes: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(sizes)))

    texts = {doc_id: make_random_text(0, 3, 40, 400) for doc_id in range(300)}
    counts_df = count_tokens(table(spark, list(texts.items())), path, leaf_pretokens=1)
    for batch_id in range(3):
        edits = []
        for doc_id, text in texts.items():
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 5)))
            for start, end in reversed(dict(zip(offsets[0::2], offsets[1::2])).items()):
                end = rng.choice([start, min(start + 1, end), end])
                edits.append(
                    (doc_id, start, end - start, make_random_text(0, 1, 1, 2, 300))
                )
                texts[doc_id] = (
                    texts[doc_id][:start] + edits[-1][3] + texts[doc_id][end:]
                )
        pending_df = with_edits(counts_df, table(spark, edits * 2, EDIT_SCHEMA))
        apply_edits(pending_df, path, leaf_pretokens=1).write.parquet(
            str(tmp_path / str(batch_id))
        )
        counts_df = spark.read.parquet(str(tmp_path / str(batch_id)))
        assert {
            row.doc_id: (row.text, row.n_tokens) for row in counts_df.collect()
        } == {
            doc_id: (text, len(tokenize(vocabulary, text)))
            for doc_id, text in texts.items()
        }


def run_apply_edits(spark, text: str | None, edits: list | None):
    docs_df = table(spark, [(text, edits)], f"text string, edits {EDITS_SCHEMA}")
    return apply_edits(
        docs_df, resolve_tokenizer_path(BYTE_VOCABULARY), tree=None
    ).first()


def test_edit_reencodes_only_surrounding_text(spark):
    row = run_apply_edits(spark, generate_text(1, 50_000), [(100_000, 3, "changed")])
    assert row.reencoded_chars < 400 and row.n_tokens == len(
        tokenize(BYTE_VOCABULARY, row.text)
    )


def test_clips_edit_ranges_and_ignores_edits_with_null_start(spark):
    edits = [(99, 5, "!"), (-2, 3, "A"), (2, 3, None), (3, 3, "-"), (7, None, "+")]
    row = run_apply_edits(spark, "abcdefgh", [*edits, None, (None, 1, "?")])
    assert (row.text, row.n_edits) == ("Ab-g+h!", 5)


def test_apply_edits_rejects_stale_segment_tree(spark):
    path = resolve_tokenizer_path(BYTE_VOCABULARY)
    stale_df = count_tokens(table(spark, [(1, "short")]), path).withColumn(
        "text", lit("longer")
    )
    with pytest.raises(PythonException, match="doesn't belong"):
        apply_edits(with_edits(stale_df, table(spark, [], EDIT_SCHEMA)), path).collect()


def test_count_tokens_and_apply_edits_handle_edge_cases(
    spark, awkward_rows, awkward_docs
):
    path = resolve_tokenizer_path(BYTE_VOCABULARY)
    counts_df = count_tokens(
        with_conflicting_columns(awkward_docs, "n_tokens", "edits"), path
    )
    edits_df = table(spark, [(1, 0, 0, "new"), (None, 0, 0, "lost")], EDIT_SCHEMA)
    rows = apply_edits(with_edits(counts_df, edits_df), path).collect()
    expected = ["new" if doc_id == 1 else text or "" for doc_id, text in awkward_rows]
    assert sorted(row.text for row in rows) == sorted(expected)
    assert all(row.n_tokens == len(tokenize(BYTE_VOCABULARY, row.text)) for row in rows)
    assert all(map(has_clashing_columns, rows))
