from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from lendkit.llm import queries
from lendkit.llm.queries import BYTE_VOCABULARY
from lendkit.llm.tokens import ID
from tests.comparing import sorted_rows
from tests.llm.brute_force import tokenizer
from tests.llm.corpora import (
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM_TEXT = generate_text(90, 30)


@pytest.fixture
def make_corpus(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        doc_rows = [
            (doc_id, text, "aa", None, text and len(text) or 0) for doc_id, text in rows
        ]
        docs_df = with_conflicting_columns(
            table(spark, doc_rows, DOCUMENT_SCHEMA), "n_words", "lang_pred"
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        items_df = table(spark, [(1, BENCHMARK_ITEM_TEXT)], "item_id long, text string")
        items_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_corpus


def test_packed_output_reflects_every_stage(spark, make_corpus):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    rows = [
        (1, original),
        (2, original),
        (3, f"{original} more"),
        (4, f"{generate_text(4, 100)} {passage}"),
        (5, f"{passage} {generate_text(5, 100)}"),
        (6, passage),
        (7, f"{generate_text(7, 100)} {BENCHMARK_ITEM_TEXT}"),
        (8, "1234 5678"),
        (9, generate_text(9, 8, "жзиклмнопрст")),
        (10, generate_text(10, 20)),
    ]
    ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, make_corpus(rows)).orderBy("start").collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID).tolist()
    texts = {
        doc_id: tokenizer(BYTE_VOCABULARY).decode(ids[:-1])
        for doc_id, ids in ids_by_doc.items()
    }
    assert texts == {
        1: original,
        4: rows[3][1],
        5: generate_text(5, 100),
        10: generate_text(10, 20),
    }


def test_filter_stages_preserve_document_schema_on_edge_cases(
    spark, make_corpus, awkward_rows
):
    corpus_dir = make_corpus(awkward_rows)
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, corpus_dir)
        rows = filtered_df.collect()
        assert filtered_df.dtypes == docs_df.dtypes and bool(rows) == bool(awkward_rows)
        assert all(
            has_clashing_columns(row) and row.n_chars == len(row.text or "")
            for row in rows
        )


def test_empty_corpus_produces_no_sequences(spark, make_corpus):
    assert corpus_pipeline.run(spark, make_corpus([])).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_classes,
        queries.packed_pieces,
        queries.stored_tokens,
    ],
)
def test_results_are_deterministic_under_task_retries(
    spark, sample_folder, request, query
):
    expected = sorted_rows(query(spark, sample_folder))
    count_task_failures = request.getfixturevalue("dying_tasks")
    assert (
        sorted_rows(query(spark, sample_folder)) == expected
        and count_task_failures() > 0
    )
