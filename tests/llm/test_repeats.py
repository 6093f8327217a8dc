import random
from collections import Counter

import pytest

from lendkit.llm import crosscheck, queries
from lendkit.llm.repeats import remove_duplicate_spans
from tests.comparing import assert_matches_sql, settings
from tests.llm.brute_force import words, remove_repeated_spans
from tests.llm.corpora import (
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)


def check_against_brute_force(docs_df, rows: list[tuple], width: int) -> list:
    result = remove_duplicate_spans(docs_df, width).collect()
    expected = remove_repeated_spans(rows, width)
    assert Counter(
        (x.doc_id, x.n_words, x.n_removed, *words(x.text)) for x in result
    ) == Counter(
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(remaining_words),
            *remaining_words,
        )
        for (doc_id, text), remaining_words in zip(rows, expected)
    )
    assert all(
        row.n_removed == sum(span.n_words for span in row.repeats) for row in result
    )
    return result


@pytest.fixture(params=["1", "10000"], ids=["chunks_of_one_row", "large_chunks"])
def any_chunking(request, spark):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        yield


@pytest.mark.parametrize("width", [1, 9, 12])
def test_span_removal_matches_brute_force_on_small_vocabulary(
    spark, any_chunking, width
):
    rng = random.Random(width)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(150))))
        for _ in range(80)
    ]
    check_against_brute_force(table(spark, rows), rows, width)


def test_removes_50_word_but_not_49_word_spans_at_any_offset(spark, any_chunking):
    rows = []
    for shift in range(60):
        passage = generate_text(shift, 50 if shift < 30 else 49)
        rows += [
            (shift, f"{generate_text(100 + shift, shift % 30)} {passage}"),
            (
                100 + shift,
                f"{generate_text(200 + shift, 7)} {passage} {generate_text(300 + shift, 3)}",
            ),
        ]
    result = check_against_brute_force(table(spark, rows), rows, 50)
    removed_spans = {row.doc_id: row.repeats for row in result if row.repeats}
    assert removed_spans == dict.fromkeys(range(100, 130), [(7, 50)])


def test_merges_overlapping_spans_and_preserves_remaining_whitespace(
    spark, either_join
):
    rows = [
        (1, "a b c"),
        (2, "c d e"),
        (3, "x\n\ny a b\nc d e\n z\ta  b c"),
        (4, "a b c"),
    ]
    result = {
        row.doc_id: row
        for row in remove_duplicate_spans(table(spark, rows), 3).collect()
    }
    assert (result[3].text, result[3].repeats) == ("x\n\ny z\t", [(2, 5), (8, 3)])
    assert (result[1].text, result[4].text) == ("a b c", "")


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rows = [
        (n, f"{generate_text(n, n % 40)} {generate_text(0, 70)} {generate_text(-n, 5)}")
        for n in range(1, 2_000)
    ]
    result = check_against_brute_force(table(spark, rows), rows, 50)
    assert [row.doc_id for row in result if not row.n_removed] == [1]


def test_span_removal_matches_brute_force_on_edge_cases(awkward_rows, awkward_docs):
    docs_df = with_conflicting_columns(awkward_docs, "n_words", "marks")
    assert all(
        map(has_clashing_columns, check_against_brute_force(docs_df, awkward_rows, 50))
    )


def test_repeated_passages_query_matches_duckdb(
    spark, sample_folder, awkward_docs, tmp_path
):
    sample_df = spark.read.parquet(f"{sample_folder}/documents.parquet").select(
        "doc_id", "text"
    )
    sample_df.union(awkward_docs).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), crosscheck.REPEATED_PASSAGES)
