"""Tests toxicity detection on multilingual and obfuscated text, using synthetic insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from crossfoot.llm.lexicon import CERTAIN, UNLABELLED
from crossfoot.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    extract_toxicity_features,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_labels_df,
    odd_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_column, collect_sorted_rows

INSULTS = ["blorgo", "snivlet", "гнурк", "idiot"]


def make_labeled_corpus(seed: int, insults=INSULTS):
    """Return documents and their labels. Every fifth document is toxic."""
    rng, rows = random.Random(seed), []
    for doc_id in range(300):
        words = generate_text(
            rng, rng.randint(30, 200), rng.choice(["en", "ru"])
        ).split()
        for _ in range(0 if doc_id % 5 else 2 + len(words) // 50):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((doc_id, " ".join(words)))
    return documents(rows), make_labels_df(
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows
    )


@pytest.fixture(scope="module")
def model():
    return fit_toxicity_model(*make_labeled_corpus(1))


@pytest.mark.parametrize(
    "insults",
    [INSULTS, ["bl0rg0", "SNIVLET!!", "«Гнурк»", "idiooooot"], ["imbecile", "cretin"]],
)
def test_drops_unseen_toxic_documents_and_keeps_clean_ones(model, insults):
    docs = with_conflicting_columns(make_labeled_corpus(2, insults)[0], "score")
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id % 5 > 0")
    )


def test_lexicon_learns_insults_but_not_neutral_words(model):
    levels = model.lexicon.levels_of(pa.array(["blorgo", "гнурк", "th", "never seen"]))
    assert levels[:, UNLABELLED].tolist() == [CERTAIN, CERTAIN, 0, 0]


def test_toxic_near_duplicates_do_not_add_neutral_words_to_lexicon():
    rng, (docs, labels) = random.Random(3), make_labeled_corpus(1)
    text = f"{generate_text(rng, 150)} marmalade idiot"
    near_duplicates = [
        (doc_id, apply_random_edits(rng, text, 2)) for doc_id in range(1000, 1060)
    ]
    docs = docs.union(documents(near_duplicates))
    labels = labels.union(make_labels_df((doc_id, 1) for doc_id, _ in near_duplicates))
    assert (
        not fit_toxicity_model(docs, labels)
        .lexicon.levels_of(pa.array(["marmalade"]))
        .any()
    )


def test_features_are_computed_per_document(model):
    texts = pa.array(["YOU are a bl0rgo!", "idiot a b c d you", "idiot idiot", ""])
    features = extract_toxicity_features(texts, model.lexicon, np.full(4, UNLABELLED))
    expected = {
        "certain_density": [1 / 4, 1 / 6, 1, 0],
        "aimed_density": [1 / 4, 0, 0, 0],
        "distinct_hits": [1, 1, 1, 0],
        "largest_burst": [1, 1, 2, 0],
        "obfuscated_hit_density": [1 / 4, 0, 0, 0],
        "capital_rate": [3 / 17, 0, 0, 0],
        "exclamation_rate": [1 / 17, 0, 0, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected


def test_edge_case_rows_are_scored_as_non_toxic(model):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(odd_rows()), "score label"), model
    )
    scores = collect_sorted_column(scored_df, "score")
    assert len(scores) == len(odd_rows()) and 0 <= scores[0] and scores[-1] < 0.7


def test_handles_empty_input(model):
    assert score_toxicity(documents([]), model).isEmpty()
    untrained = fit_toxicity_model(documents([]), make_labels_df([]))
    assert collect_sorted_column(
        score_toxicity(documents([(1, "idiot")]), untrained), "score"
    ) == [0]
