"""Tests for toxicity scoring. The toxic words used here are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lendkit.llm import queries
from lendkit.llm.samples import labelled_sample
from lendkit.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparing import rows_of, sorted_rows, collect_as_dict
from tests.llm.corpora import (
    has_clashing_columns,
    generate_words,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["zorx", "quuxwit", "vrysty"]
VOCABULARY = generate_words(1, 500)


def text(seed: int, n_words: int, n_toxic_words: int = 0) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=n_words) + rng.choices(
        TOXIC_WORDS, k=n_toxic_words
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, text(n, 100, 2 * (n % 4 == 0))) for n in range(300)]
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    return fit_toxicity(table(spark, docs), table(spark, labels, LABEL_SCHEMA))


def test_detects_toxic_words_regardless_of_case_suffix_or_position(spark, model):
    expected = {
        text(1001, 100, 2): True,
        text(1002, 100, 3).upper().replace(" ", "!! "): True,
        f"Quuxwits {text(1003, 40)} vrystiness {text(1004, 40)} quuxwitted": True,
        f"{text(1005, 5_000)} {text(1006, 2_000, 100)}": True,
        text(1007, 100): False,
        text(1008, 20_000): False,
    }
    docs_df = table(spark, list(enumerate(expected)))
    assert (
        collect_as_dict(score_toxicity(docs_df, model), "text", "is_toxic") == expected
    )


def test_edge_case_rows_are_not_toxic(model, awkward_rows, awkward_docs):
    rows = score_toxicity(
        with_conflicting_columns(awkward_docs, "toxicity"), model
    ).collect()
    assert len(rows) == len(awkward_rows) and all(map(has_clashing_columns, rows))
    assert all(0 <= row.toxicity < 0.5 for row in rows)


@pytest.mark.parametrize(
    "labels",
    [[], [(5, 1)], [(5, 0), (6, 0)], [(1, 1), (3, 1), (None, 1), (4, None), (10, 0)]],
    ids=["none", "only_toxic", "only_ordinary", "nulls_and_blanks"],
)
def test_degenerate_training_data_yields_constant_score(spark, awkward_docs, labels):
    scored_df = score_toxicity(
        awkward_docs, fit_toxicity(awkward_docs, table(spark, labels, LABEL_SCHEMA))
    )
    scores = {score for (score,) in rows_of(scored_df.select("toxicity"))}
    assert len(scores) <= 1 and all(0 <= score <= 1 for score in scores)


def test_sample_respects_size_limits_and_weights_sum_to_class_counts(spark):
    docs_df = table(
        spark, [(n, f"{n:010}" if n < 40 else f"{n:03}") for n in range(100)] * 2
    )
    labels_df = table(spark, [(n, int(n < 40)) for n in range(100)], LABEL_SCHEMA)
    sample = labelled_sample(docs_df, labels_df, "toxic", max_texts=15, max_bytes=50)
    assert (sample.labels.sum(), (~sample.labels).sum()) == (5, 15)
    assert (sample.weights[sample.labels].sum(), sample.weights.sum()) == (40, 100)


def test_classifies_held_out_documents_accurately(spark, samples):
    folder = str(samples / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).where("held_out")
    labelled_df = scored_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    score, predicted, toxic = np.array(
        rows_of(labelled_df, "score", "predicted", "toxic")
    ).T
    # A few sample documents are labelled toxic although they contain no toxic word.
    assert np.heaviside(score[toxic == 1, None] - score[toxic == 0], 0.5).mean() > 0.96
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, corpus_folder, tmp_path):
    scored_df = queries.toxicity_scores(spark, corpus_folder)
    labels_df = queries.read_table(spark, corpus_folder, "labels").join(
        scored_df, "doc_id"
    )
    flipped_df = labels_df.select(
        "doc_id", expr("if(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = queries.read_table(spark, corpus_folder, "documents").repartition(5)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == sorted_rows(
        scored_df
    )
