"""Test language identification on synthetic languages and held-out documents."""

import zlib

import pytest

from tallymark.llm import language, queries
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows, rows_of, read_table_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"north": "abcdefgh", "south": "efghiklmé", "east": "бвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 200, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(10)
    ]
    edge_cases = [
        (None, None, "north"),
        (50, "", "south"),
        (51, "xyz " * 50, None),
        (52, "abcabc " * 20, "east"),
    ]
    return language.train(
        documents(spark, rows + edge_cases + edge_cases, LABELLED_SCHEMA)
    )


def predict_languages(spark, model, texts):
    predictions = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.identify().alias("found"))
        .collect()
    )
    return [tuple(row.found) for row in sorted(predictions)]


def test_classifies_unseen_words_by_character_features(spark, model):
    predictions = predict_languages(
        spark,
        model,
        [random_text(77, 30, letters).upper() for letters in ALPHABETS.values()]
        + ["ж"],
    )
    assert [lang for lang, _ in predictions] == [*ALPHABETS, "east"]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_known_word_takes_precedence_over_character_features(spark, model):
    assert [
        lang for lang, _ in predict_languages(spark, model, ["abcabc", "acbbca"])
    ] == ["east", "north"]


def test_prediction_uses_full_text(spark, model):
    text = f"{random_text(1, 5000, ALPHABETS['north'])} {random_text(2, 40_000, ALPHABETS['east'])}"
    assert predict_languages(spark, model, [text])[0][0] == "east"


def test_texts_without_letters_or_known_terms_score_zero(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " 12 … 🙂", "́", "漢字", "xyz"]
    )
    assert predictions == [("und", 0)] * 4 + [("east", 0)] * 2
    assert predict_languages(spark, model, [None]) == [("und", 0)]


def test_filter_keeps_identified_rows_unchanged(spark, model):
    identifiable_rows = [
        (1, random_text(5, 40, "abcd")),
        (1, random_text(5, 40, "abcd")),
        (None, random_text(6, 40, "бвг")),
    ]
    result = language.filter_identified_language(
        documents(spark, [*identifiable_rows, (2, None), (3, "42"), (4, "漢字")]), model
    )
    assert_same_rows(rows_of(result), rows_of(documents(spark, identifiable_rows)))


def test_model_respects_term_limit(spark):
    rows = [
        (seed, random_text(seed, 3000, letters), lang)
        for seed, (lang, letters) in enumerate(ALPHABETS.items())
    ]
    small_model = language.train(
        documents(spark, rows, LABELLED_SCHEMA), model_terms=900
    )
    assert 0 < sum(len(level.terms) for level in small_model.levels.values()) <= 900


def test_empty_model_identifies_nothing_and_keeps_all_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_model = language.train(documents(spark, [], LABELLED_SCHEMA))
    assert set(predict_languages(spark, empty_model, ["words", None])) == {("und", 0)}
    assert language.filter_identified_language(docs, empty_model).count() == len(
        EDGE_CASE_ROWS
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    result = queries.language_id(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "string",
        "double",
    ]
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    correct = [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) / len(correct) >= 0.99
