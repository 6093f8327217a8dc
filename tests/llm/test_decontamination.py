"""Tests for benchmark decontamination, using synthetic benchmark items and documents."""

import math

import numpy as np
import pytest

from lendkit.llm import queries
from lendkit.llm.bm25 import Index, with_impacts
from lendkit.llm.decontamination import (
    as_completion_items,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tests.comparing import rows_of, sorted_rows
from tests.llm.corpora import (
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
OVERLAP_COLUMNS = ("doc_id", "item_id", "question_overlap", "answer_overlap")


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7, 1])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    impacts = rng.random((200, 150)) * (rng.random((200, 150)) < 2 / np.arange(2, 152))
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_matrix = rng.random((60, 150)) < rng.random((60, 1))
    query_matrix[:10] = impacts[::20] > 0

    entries, terms = np.nonzero(impacts)
    index = Index(terms, entries, impacts[entries, terms])
    query_ids, query_terms = np.tile(np.nonzero(query_matrix), 2)
    term_ids = index.numbers_of(query_terms)
    hits = list(
        index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    )

    scores = query_matrix @ impacts.T
    expected = np.argwhere(scores > threshold - 1e-9).tolist()
    assert [[query, entry] for query, entry, _ in hits] == expected
    assert all(
        score == pytest.approx(scores[query, entry]) for query, entry, score in hits
    )


def test_impacts_are_normalized_bm25_weights(spark):
    postings = [(1, "rare", 2), (1, "common", 1), (2, "common", 1)]
    schema = "entry long, term string, frequency long"
    impacts_df = with_impacts(table(spark, postings, schema), ["entry"])
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare = math.log(2) * 2 / (2 + length_norm)
    common = math.log(1.2) / (1 + length_norm)
    assert sorted_rows(impacts_df, "entry", "term", "impact") == [
        (1, "common", pytest.approx(common / (rare + common))),
        (1, "rare", pytest.approx(rare / (rare + common))),
        (2, "common", 1),
    ]


def test_questions_and_answers_are_verified_separately(spark):
    question = generate_text(1, 20)
    answer = generate_text(2, 20)
    edited_words = question.split()
    edited_words[10] = "other"
    items = [
        (1, question, answer),
        (2, "Which planet of our sun has the most moons?", "Saturn"),
    ]
    docs = [
        (
            1,
            f"{generate_text(3, 500)} {question}\nAnswer: {answer} {generate_text(4, 500)}",
        ),
        (2, f"“{question.upper().replace(' ', ', ')}”"),
        (3, f"{generate_text(5, 30)} {answer}"),
        (4, " ".join(edited_words) + " " + " ".join(answer.split()[:5])),
        (5, "WHICH PLANET of our Sun has the most moons? It is saturn."),
        (
            6,
            "Saturn has the most rings, and of our sun we know which planet is nearest.",
        ),
        (
            7,
            " and ".join(
                " ".join(question.split()[n : n + 3]) for n in range(0, 20, 2)
            ),
        ),
    ]
    leaks_df = find_leaks(table(spark, docs), table(spark, items * 2, ITEM_SCHEMA))
    assert sorted_rows(leaks_df, *OVERLAP_COLUMNS) == [
        (1, 1, 1, 1),
        (2, 1, 1, 0),
        (3, 1, 0, 1),
        (4, 1, 0.95, 0.25),
        (5, 2, 1, 1),
    ]


def test_finds_leaks_regardless_of_item_length_offset_and_index_sharding(spark):
    items = [
        (n, generate_text(n, size), generate_text(-n - 1000, 1))
        for n, size in enumerate([1, 8, 64, 65, 700])
    ]
    docs = [
        (
            1000 * item_id + offset,
            f"{generate_text(99, offset)} {question} {answer} {generate_text(98, offset % 3)}",
        )
        for item_id, question, answer in items
        for offset in range(130)
    ]
    unsharded, sharded = (
        sorted_rows(
            find_leaks(
                table(spark, docs),
                table(spark, items, ITEM_SCHEMA),
                max_index_terms=size,
            ),
            *OVERLAP_COLUMNS,
            "score",
        )
        for size in (10_000, 200)
    )
    assert (
        unsharded
        == sharded
        == [(doc_id, doc_id // 1000, 1, 1, 1) for doc_id, _ in docs]
    )


def test_splits_text_into_question_and_answer(spark):
    items_df = table(
        spark, [(1, " a b\nc "), (2, "a"), (3, None)], "item_id long, text string"
    )
    assert sorted_rows(as_completion_items(items_df)) == [
        (1, "a b", "c"),
        (2, "a", ""),
        (3, "", ""),
    ]


def test_mark_contaminated_handles_edge_cases(
    spark, awkward_rows, awkward_docs, either_join
):
    items = [
        (None, generate_text(6, 70), None),
        (2, None, None),
        (3, "one", ""),
        (4, None, generate_text(7, 30)),
    ]
    docs_df = with_conflicting_columns(awkward_docs, "leaks")
    result = mark_contaminated(docs_df, table(spark, items, ITEM_SCHEMA)).collect()
    assert len(result) == len(awkward_rows) and all(map(has_clashing_columns, result))
    for row in result:
        expected = [None] * (row.text == generate_text(6, 70)) + [4] * (
            generate_text(7, 30) in (row.text or "")
        )
        assert [leak.item_id for leak in row.leaks] == expected
        assert row.is_contaminated == bool(expected)


def test_empty_benchmark_leaves_documents_unchanged(spark, awkward_docs):
    docs_df = with_conflicting_columns(awkward_docs, "is_contaminated")
    assert sorted_rows(
        drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA))
    ) == sorted_rows(docs_df)


def test_flags_only_sample_documents_containing_benchmark_items(
    spark, corpus_folder, corpus_rows
):
    benchmark = rows_of(
        queries.read_table(spark, corpus_folder, "benchmark"), "item_id", "text"
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in corpus_rows
        for item_id, item in benchmark
        if item.casefold() in text.casefold()
    }
    result = queries.benchmark_leaks(spark, corpus_folder).collect()
    assert (
        {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}
        == expected
        != set()
    )
