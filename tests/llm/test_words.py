import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lendkit.llm import tasks
from lendkit.llm.words import TokenizedTexts, normalize_and_tokenize
from tests.llm import brute_force

texts = st.lists(st.text("ab é\t\n\x00\u00a0", max_size=40), max_size=5)


def decode_words(tokens: TokenizedTexts) -> list[str]:
    return [
        tokens.data[start:end].tobytes().decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]


@settings(deadline=None)
@given(texts, st.integers(1, 4))
def test_ngram_fingerprints_match_iff_ngrams_are_equal(texts, ngram_size):
    tokens = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    expected = [brute_force.words(text) for text in texts]
    assert decode_words(tokens) == sum(expected, []) and tokens.counts.tolist() == list(
        map(len, expected)
    )

    ngrams = [
        ngram for words in expected for ngram in brute_force.windows(words, ngram_size)
    ]
    fingerprints = tokens.fingerprints(
        tokens.windows(ngram_size)[0], ngram_size
    ).tolist()
    pairs = set(zip(ngrams, fingerprints, strict=True))
    assert len(set(ngrams)) == len(set(fingerprints)) == len(pairs)


def test_word_hash_depends_on_every_byte_and_length():
    variants = {
        "a" * n + char + "a" * m for n in range(70) for m in (0, 9) for char in "ab\x00"
    }
    assert len(set(TokenizedTexts(pa.array(sorted(variants))).hashes)) == len(variants)


def test_normalizes_case_punctuation_and_unicode_compatibility_forms():
    tokens = normalize_and_tokenize(
        pa.array(["“STRASSE”—ﬁve,\u00a042!", "Straße e\u0301"])
    )
    assert decode_words(tokens) == ["strasse", "five", "42", "strasse", "é"]


def test_chunks_respect_size_limits_except_for_single_oversized_row():
    sizes = [
        10,
        3 * tasks.CHUNK_BYTES,
        *[tasks.CHUNK_BYTES // 2] * 3,
        *[0] * tasks.CHUNK_ROWS,
    ]
    batch = pa.record_batch({"text": ["x" * size for size in sizes]})
    assert [len(chunk) for chunk in tasks.iter_chunks([batch])] == [
        1,
        1,
        2,
        tasks.CHUNK_ROWS,
        1,
    ]


def test_invalid_utf8_is_sanitized_before_annotation(spark):
    # The invalid byte sequence is synthetic test data.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))

    def compute_lengths(chunk):
        return {"size": np.array([len(text) for text in chunk["text"].to_pylist()])}

    assert tasks.annotate(docs_df, compute_lengths, "size long").select(
        "size"
    ).first() == (3,)
