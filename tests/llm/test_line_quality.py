"""Tests for line-level quality scoring, using synthetic boilerplate lines."""

from itertools import product

import numpy as np
import pytest

from lendkit.llm import queries
from lendkit.llm.crf import ChainModel, fit_chain
from lendkit.llm.line_quality import fit_line_model, score_quality
from tests.comparing import sorted_rows
from tests.llm.brute_force import compute_text_counts
from tests.llm.corpora import (
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def score(model: ChainModel, features: np.ndarray, labels: tuple) -> float:
    transition_score = sum(model.transitions[pair] for pair in zip(labels, labels[1:]))
    return np.dot(features @ model.weights, labels) + transition_score


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    offsets = np.array([0, 0, 1, 8, 8, 14])
    best_paths = [
        max(
            product((0, 1), repeat=len(sequence)),
            key=lambda labels: score(model, sequence, labels),
        )
        for sequence in np.split(features, offsets[1:-1])
    ]
    assert model.decode(features, offsets).tolist() == list(sum(best_paths, ()))

    all_paths = np.array(list(product((0, 1), repeat=6)))
    weights = np.exp(
        [score(model, features[:6], tuple(labels)) for labels in all_paths]
    )
    transition_counts = np.array(
        [np.bincount(2 * x[:-1] + x[1:], minlength=4) for x in all_paths]
    )
    marginals, expected_transitions = model.expectations(features[:6, None])
    assert marginals.ravel() == pytest.approx(weights @ all_paths / weights.sum())
    assert expected_transitions.ravel() == pytest.approx(
        weights @ transition_counts / weights.sum()
    )


def test_fitted_transitions_improve_accuracy_on_noisy_feature():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.random(300) < 0.5, 20)
    features = np.column_stack([np.ones(6_000), 7 + labels + rng.normal(size=6_000)])
    model = fit_chain(features[:4_000], labels[:4_000])
    decoded = model.decode(features[4_000:], np.array([0, 2_000]))
    assert ((features[4_000:, 1] > 7.5) == labels[4_000:]).mean() < 0.73
    assert (decoded == labels[4_000:]).mean() > 0.88


def content(seed: int, n_lines: int) -> list[str]:
    return [
        f"{generate_text(100 * seed + n, 10 + n % 9).capitalize()}."
        for n in range(n_lines)
    ]


def menu(seed: int, n_lines: int) -> list[str]:
    return [
        generate_text(100 * seed + n, 5 + n % 9).replace(" ", " | ")
        for n in range(n_lines)
    ]


@pytest.fixture(scope="module")
def model(spark) -> ChainModel:
    docs = [(n, "\n".join((content if n % 2 else menu)(n, 6))) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)] * 2 + [(None, 1), (1, None), (999, 0)]
    return fit_line_model(table(spark, docs), table(spark, labels, LABEL_SCHEMA))


def test_keeps_documents_based_on_content_line_ratio(spark, model):
    mostly_content = [*menu(70, 2), "", *content(71, 8), *menu(72, 1)]
    mostly_boilerplate = [*content(73, 2), *menu(74, 12)]
    docs_df = table(
        spark,
        [
            (1, "\n".join(mostly_content)),
            (2, "\n".join(mostly_boilerplate)),
            (3, content(75, 1)[0]),
        ],
    )
    result_df = score_quality(docs_df, model)
    assert sorted_rows(
        result_df, "doc_id", "boilerplate_lines", "base_failed", "kept"
    ) == [
        (1, [0, 1, 11], False, True),
        (2, list(range(2, 14)), False, False),
        (3, [], True, False),
    ]


def test_text_counts_match_brute_force_on_edge_cases(model, awkward_rows, awkward_docs):
    result = score_quality(
        with_conflicting_columns(awkward_docs, "kept", "n_words"), model
    ).collect()
    assert len(result) == len(awkward_rows) and all(map(has_clashing_columns, result))
    for row in result:
        assert compute_text_counts(row.text).items() <= row.asDict().items()
        assert 0 <= row.content_share <= 1 and not (row.kept and row.base_failed)


@pytest.mark.parametrize(
    "labels", [[], [(3, 0)], [(5, 1)]], ids=["none", "blank", "only_good"]
)
def test_falls_back_to_base_rules_without_boilerplate_examples(
    spark, awkward_docs, labels
):
    model = fit_line_model(awkward_docs, table(spark, labels, LABEL_SCHEMA))
    assert score_quality(awkward_docs, model).where("kept = base_failed").isEmpty()


def test_predictions_match_labels_on_held_out_sample_documents(spark, corpus_folder):
    docs_df, labels_df = (
        queries.read_table(spark, corpus_folder, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df, fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_rows = (
        scored_df.join(labels_df, "doc_id")
        .where("doc_id % 2 = 1 AND NOT base_failed")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.kept == quality for row in held_out_rows if row.quality == quality]
            )
            > 0.9
        )


def test_text_counts_match_brute_force_on_sample_corpus(
    spark, corpus_folder, corpus_rows
):
    result = sorted(queries.quality_verdicts(spark, corpus_folder).collect())
    for row, (_, text) in zip(result, corpus_rows, strict=True):
        assert compute_text_counts(text).items() <= row.asDict().items()
