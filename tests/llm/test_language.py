"""Tests for language identification on synthetic languages and held-out documents."""

from zlib import crc32

import numpy as np
import pytest

from tallymill.llm.language import (
    UNDETERMINED,
    fit_language_model,
    filter_by_language_score,
    predict_language,
)
from tallymill.llm.queries import document_languages
from tests.llm.corpus import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_rows, write_tables

TEXTS_WITHOUT_LETTERS = [*BLANK_TEXTS, "12 34 — !!! 🙂", "́ 1́"]


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    invalid_rows = [
        (None, "unlabelled words", None),
        (1, None, "silent"),
        (2, "42", "numeric"),
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows + invalid_rows)), vocabulary
    )


def predict_languages(spark, model, texts):
    rows = collect_tuples(
        documents(spark, texts).select("doc_id", predict_language(spark, model))
    )
    return [
        tuple(prediction.values())
        for _, prediction in sorted(rows, key=lambda row: row[0])
    ]


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == sorted(SYLLABLES)
    assert np.exp(model.log_probs).sum(axis=1) == pytest.approx(1)


def test_classifies_unseen_texts_ignoring_case_and_symbols(spark, model):
    texts = [
        generate_text(99, 5, lang).upper().replace(" ", " ### 12 ")
        for lang in SYLLABLES
    ]
    assert predict_languages(spark, model, texts) == [
        (lang, pytest.approx(1)) for lang in SYLLABLES
    ]


def test_long_texts_are_not_truncated(spark, model):
    prefix = generate_text(1, 20_000, "soft")
    predictions = predict_languages(
        spark, model, [prefix, f"{prefix} {generate_text(2, 60_000, 'hard')}"]
    )
    assert [lang for lang, _ in predictions] == ["soft", "hard"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*TEXTS_WITHOUT_LETTERS, *EDGE_CASE_TEXTS]
    for text, (lang, score) in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        if text in TEXTS_WITHOUT_LETTERS:
            assert (lang, score) == (UNDETERMINED, 0)
        else:
            assert lang in SYLLABLES and 1 / 3 <= score <= 1


def test_breaks_ties_by_language_name(spark, vocabulary):
    tied_model = fit_language_model(
        documents(spark, [(1, "same", "b"), (1, "same", "a")]), vocabulary
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("a", 0.5)]


def test_untrained_model_predicts_undetermined(spark, vocabulary):
    untrained_model = fit_language_model(documents(spark, []), vocabulary)
    assert predict_languages(spark, untrained_model, ["words"]) == [(UNDETERMINED, 0)]
    filtered_docs = filter_by_language_score(
        documents(spark, ["words", *TEXTS_WITHOUT_LETTERS]), untrained_model
    )
    assert collect_tuples(filtered_docs.select("text")) == [("words",)]


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, "lami"), (1, "lami"), (2, "?"), (3, None)])
    )
    assert_same_rows(filter_by_language_score(docs, model), docs.where("doc_id = 1"))


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (i, generate_text(i, 9), "secret" if is_held_out(i) else "soft", None, None)
        for i in range(20)
    ]
    actual = document_languages(spark, write_tables(tmp_path, documents=rows))
    assert_same_rows(actual, [(i, is_held_out(i), "soft", 1.0) for i in range(20)])


def test_held_out_accuracy(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder, "documents")
    }
    predictions = document_languages(spark, sample_folder).collect()
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
