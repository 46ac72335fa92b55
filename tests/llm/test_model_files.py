"""Tests that models produce identical scores after a save/load round trip."""

from __future__ import annotations

import random

import pytest

from crossfoot.llm.language import LanguageModel, fit_language_model, identify_languages
from crossfoot.llm.model_files import ModelStore
from crossfoot.llm.quality_classifier import fit_quality_classifier, score_quality
from crossfoot.llm.quality_rules import apply_quality_rules, fit_quality_rules
from crossfoot.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import documents, make_labels_df, generate_text
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        (lambda docs, _: fit_language_model(docs), identify_languages),
        (fit_quality_classifier, score_quality),
        (fit_quality_rules, apply_quality_rules),
        (fit_toxicity_model, score_toxicity),
    ],
)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, fit, apply):
    rng, rows = random.Random(1), [(-1, None, None)]
    for n, language in enumerate(["en", "de", "ru"] * 30):
        # Append a made-up insult to documents with a positive label.
        rows.append(
            (n, generate_text(rng, 60, language) + " ГНУРК!" * 4 * (n % 2), language)
        )
    docs = documents(rows)
    model = fit(docs, make_labels_df((n, n % 2) for n in range(90)))
    ModelStore(spark, str(tmp_path)).save(model)

    loaded_model = ModelStore(spark, str(tmp_path)).load(type(model))
    before, after = (apply(docs, m).toArrow() for m in (model, loaded_model))
    assert (
        collect_sorted_rows(after) == collect_sorted_rows(before)
        and len(before["score"].unique()) > 1
    )


def test_saved_model_is_not_refitted_or_overwritten(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    model = store.load_or_fit(LanguageModel, lambda: fit_language_model(documents([])))
    assert (
        store.load_or_fit(LanguageModel, lambda: pytest.fail("fitted twice")).languages
        == ()
    )
    with pytest.raises(FileExistsError):
        store.save(model)
