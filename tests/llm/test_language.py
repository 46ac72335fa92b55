"""Tests that language identification trains only on labeled data and scores every row."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from crossfoot.llm import language
from crossfoot.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    odd_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 60, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return fit_language_model(
        documents([*rows, (None, None, "en"), (1, "zzz qqq", None)])
    )


def test_identifies_language_of_unseen_short_texts(model):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 8, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(rows), model), "lang", "lang_pred", "score"
    )
    assert all(
        expected == predicted and 0.9 < score <= 1
        for expected, predicted, score in predictions
    )


def test_each_language_has_a_distribution_over_observed_buckets(model):
    observed_buckets = model.log_probabilities.any(0)
    assert model.languages == ("de", "en", "ru")
    assert np.exp(model.log_probabilities[:, observed_buckets]).sum(1) == pytest.approx(
        1, abs=1e-4
    )
    assert np.exp(model.log_priors) == pytest.approx(np.array([20, 21, 20]) / 61)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = random.Random(3)
    texts = [
        "e",
        generate_text(rng, 30_000, "en") + generate_text(rng, 90_000, "ru"),
        "",
        "ß",
        "n",
    ]
    batch_predictions = model.predict(pa.array(texts)).to_pylist()
    assert batch_predictions == [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]
    assert batch_predictions[1]["lang_pred"] == "ru"


def test_handles_edge_case_rows_and_conflicting_columns(model):
    predictions_df = identify_languages(
        with_conflicting_columns(documents(odd_rows()), "score lang_pred"), model
    )
    predictions = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert len(predictions) == len(odd_rows())
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(doc_id, 0) for doc_id in (None, -5, -4, -3, -2)]


def test_breaks_ties_alphabetically():
    docs = documents([(1, "same", "b"), (2, "same", "a")])
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_handles_empty_tables(model):
    assert identify_languages(documents([]), model).isEmpty()
    predictions_df = identify_languages(
        documents([(1, "text")]), fit_language_model(documents([]))
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_rejects_too_many_languages(monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="distinct"):
        fit_language_model(documents([(1, "a", "en"), (2, "b", "de")]))
