import sys
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from lendkit.llm import language, queries
from lendkit.llm.language import fit_profiles, identify_language, filter_known_languages
from tests.comparing import rows_of, sorted_rows
from tests.llm.brute_force import detect_language, rank_ngrams
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    has_clashing_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijklé", "cc": "αβγσ漢"}
TRAINING_ROWS = [
    (generate_text(n, 100, letters), lang)
    for lang, letters in ALPHABETS.items()
    for n in range(9)
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "aa"), ("123", "digits"), ("zzz " * 999, None)]
    return fit_profiles(
        table(spark, TRAINING_ROWS + invalid_rows, LABELLED_TEXT_SCHEMA), size=120
    )


def test_predictions_match_brute_force_out_of_place_distance(
    spark, profiles, awkward_rows
):
    texts_by_lang = {
        lang: [text for text, label in TRAINING_ROWS if label == lang]
        for lang in ALPHABETS
    }
    ranks = {lang: rank_ngrams(texts, 120) for lang, texts in texts_by_lang.items()}
    held_out_rows = [
        (0, generate_text(50, 30, letters).upper()) for letters in ALPHABETS.values()
    ]
    rows = awkward_rows + held_out_rows if awkward_rows else []
    docs_df = with_conflicting_columns(table(spark, rows), "lang_pred")
    result = identify_language(docs_df, profiles).collect()
    assert len(result) == len(rows) and all(map(has_clashing_columns, result))
    for row in result:
        lang, score = detect_language(row.text, ranks, 120)
        assert (row.lang_pred, row.lang_score) == (lang, pytest.approx(score))


def test_fit_profiles_handles_null_blank_and_duplicate_rows(spark):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a",
        "ab",
        "a b",
        "ΑΣ",
        "Σ",
        "İİ",
        "𐐀𠀀",
    ]
    labels = ["aa", "bb", None]
    rows = [(text, labels[n % 3]) for n, text in enumerate(texts)] + [
        (texts[4], "bb")
    ] * 3
    model = fit_profiles(table(spark, rows, LABELLED_TEXT_SCHEMA), size=300)
    assert model.languages == ("aa", "bb")
    truncated_texts = [(text or "")[:2_000] for text in texts]
    for lang, scores in zip(model.languages, model.scores(pa.array(truncated_texts)).T):
        ranks = {
            lang: rank_ngrams([text for text, label in rows if label == lang], 300)
        }
        expected = [detect_language(text, ranks, 300) for text in truncated_texts]
        assert scores.tolist() == [
            score if label == lang else -1 for label, score in expected
        ]


def test_lowercases_all_unicode_uppercase_characters(spark):
    uppercase_chars = [
        char for char in map(chr, range(sys.maxunicode + 1)) if char != char.lower()
    ]
    texts = [f"{char}a{char}a{char}" for char in uppercase_chars]
    model = fit_profiles(
        table(spark, [(text, "aa") for text in texts], LABELLED_TEXT_SCHEMA),
        size=20_000,
    )
    ranks = {"aa": rank_ngrams(texts, 20_000)}
    result = identify_language(table(spark, list(enumerate(texts))), model).collect()
    assert len(result) == len(texts)
    for row in result:
        assert (row.lang_pred, row.lang_score) == detect_language(
            row.text, ranks, 20_000
        )


def test_batch_scores_match_individual_scores(profiles):
    texts = ["", "", "42", "  ab", "...", "", "a", "ab", "ab", "12 34", "1 漢", ""]
    individual_scores = [
        profiles.scores(pa.array([text]))[0].tolist() for text in texts
    ]
    assert profiles.scores(pa.array(texts)).tolist() == individual_scores
    assert profiles.scores(pa.array([], pa.string())).shape == (0, len(ALPHABETS))


def test_peak_memory_per_character_is_bounded_for_long_text(profiles):
    text = generate_text(1, 100_000)
    profiles.scores(pa.array(["the first call builds the table of letters"]))
    tracemalloc.start()
    try:
        profiles.scores(pa.array([text]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 30 * len(text)


def test_ties_resolve_to_first_language_and_empty_profiles_return_undetermined(spark):
    docs_df = table(spark, [("same", "zz"), ("same", "aa")], LABELLED_TEXT_SCHEMA)
    for training_df, expected in [(docs_df, ("aa", 1)), (docs_df.limit(0), ("und", 0))]:
        result_df = identify_language(docs_df, fit_profiles(training_df))
        assert (
            rows_of(result_df, "lang_pred", "lang_score", "lang_margin")
            == [(*expected, 0)] * 2
        )
        assert filter_known_languages(docs_df, fit_profiles(training_df)).isEmpty()


def test_drops_documents_in_unknown_languages(spark, profiles):
    rows = [
        (1, generate_text(70, 60, ALPHABETS["bb"])),
        (2, generate_text(71, 60, "жзиклм")),
        (3, "42"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "lang_score")
    assert rows_of(filter_known_languages(docs_df, profiles)) == rows_of(
        docs_df.where("doc_id = 1")
    )


def test_fit_profiles_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_profiles(table(spark, TRAINING_ROWS, LABELLED_TEXT_SCHEMA))


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_folder, tmp_path
):
    predictions_df = queries.predicted_languages(spark, corpus_folder)
    docs_df = queries.read_table(spark, corpus_folder, "documents").join(
        predictions_df, "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in docs_df.where("held_out").collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) > 0.98 * len(is_correct)

    relabelled_df = docs_df.select(
        "doc_id", "text", expr("if(held_out, 'xx', lang) AS lang")
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_rows(
        queries.predicted_languages(spark, str(tmp_path))
    ) == sorted_rows(predictions_df)
