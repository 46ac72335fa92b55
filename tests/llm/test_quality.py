"""Tests that the quality classifier and rules separate unseen high- and low-quality documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm.quality_classifier import (
    FtrlConfig,
    fit_quality_classifier,
    extract_ngram_features,
    score_quality,
)
from crossfoot.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    drop_low_quality,
    fit_quality_rules,
    compute_text_counts,
)
from crossfoot.llm.training import sample_labelled_examples
from tests.llm.corpus import (
    documents,
    make_labels_df,
    odd_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_column, collect_sorted_rows

# Synthetic corruptions that turn a list of words into low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:10] for _ in range(9)),
]


def make_labeled_corpus(seed: int):
    """Return documents and their labels. Documents with odd IDs are high quality."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(60, 200)) for _ in range(160)]
    rows = [
        (n, t if n % 2 else rng.choice(TEXT_CORRUPTIONS)(t.split()))
        for n, t in enumerate(texts)
    ]
    return documents(rows), make_labels_df((doc_id, doc_id % 2) for doc_id, _ in rows)


@pytest.fixture(scope="module")
def classifier():
    return fit_quality_classifier(
        *make_labeled_corpus(1), ftrl=FtrlConfig(examples_per_shard=60)
    )


@pytest.fixture(scope="module")
def rules():
    return fit_quality_rules(*make_labeled_corpus(1))


def counted_by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = [*zip(words, words[1:], words[2:])]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_training_examples_are_capped_and_deduplicated_by_text():
    docs = documents(
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "d"), (None, "e"), (6, "f")]
    )
    labels = make_labels_df(
        [(1, 0), (2, 1), (3, 0), (3, 0), (4, None), (None, 1), (9, 1)]
    )
    assert collect_sorted_rows(
        sample_labelled_examples(with_conflicting_columns(docs, "label"), labels, 9)
    ) == [("", 0), ("a", 1)]
    assert (
        sample_labelled_examples(*make_labeled_corpus(1), max_examples=25).count() == 25
    )


def test_classifier_separates_unseen_documents(classifier):
    scores = collect_sorted_rows(
        score_quality(make_labeled_corpus(2)[0], classifier), "doc_id", "score"
    )
    assert all(score > 0.7 if doc_id % 2 else score < 0.3 for doc_id, score in scores)


def test_ftrl_updates_match_published_algorithm():
    ftrl, labels = FtrlConfig(), [1, 0, 1]
    features = extract_ngram_features(pa.array(["a b a", "b | c", "a c"]))
    z, n = Counter(), Counter()
    for start, stop, label in zip(features.bounds, features.bounds[1:], labels):
        x = dict(zip(features.columns[start:stop], features.values[start:stop]))
        inverse_rate = {
            i: (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2 for i in x
        }
        w = {
            i: (abs(z[i]) > ftrl.l1)
            * (math.copysign(ftrl.l1, z[i]) - z[i])
            / inverse_rate[i]
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i, value in x.items():
            g = error * value
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / ftrl.alpha * w[i]
            n[i] += g * g
    state = np.zeros((2, features.columns.max() + 1))
    ftrl.learn(state, features, labels)
    assert state[:, [*z]] == pytest.approx(np.array([[*z.values()], [n[i] for i in z]]))


def test_classifier_scores_edge_case_rows(classifier):
    scored_df = score_quality(
        with_conflicting_columns(documents(odd_rows()), "score"), classifier
    )
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert len(scores) == len(odd_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-5] == dict(scores)[-4] and dict(scores)[2**40] > 0.7


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab#é𠮷  \n\n\t\r\x0b\x00\x1c\u00a0", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_text_counts_match_reference_implementation(texts):
    counts = compute_text_counts(pa.array(texts))
    assert [*zip(*map(counts.get, REPORTED_COUNTS))] == [*map(counted_by_hand, texts)]


def test_rules_keep_only_high_quality_unseen_documents(rules):
    docs = with_conflicting_columns(make_labeled_corpus(2)[0], "kept score")
    assert collect_sorted_rows(drop_low_quality(docs, rules)) == collect_sorted_rows(
        docs.filter("doc_id % 2 = 1")
    )


def test_rules_report_exact_counts_for_edge_case_rows(rules):
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(odd_rows()), "n_words kept"), rules
    )
    expected = sort_rows(
        (doc_id, *counted_by_hand(text)) for doc_id, text in odd_rows()
    )
    assert collect_sorted_rows(result_df, "doc_id", *REPORTED_COUNTS) == expected


def test_only_fixed_thresholds_apply_without_labels():
    def make_text(num_words: int, num_repeated: int) -> str:
        return " ".join(
            ["x"] * num_repeated + [f"w{n}" for n in range(num_words - num_repeated)]
        )

    docs = documents(
        enumerate(
            [
                make_text(49, 0),
                make_text(50, 0),
                make_text(50, 25),
                make_text(50, 26),
                None,
            ]
        )
    )
    result_df = apply_quality_rules(docs, fit_quality_rules(docs, make_labels_df([])))
    flags = [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "base_failed", "kept")
    ]
    assert flags == [
        (failed, not failed) for failed in (True, False, False, True, True)
    ]


def test_handles_empty_input(classifier, rules):
    assert score_quality(documents([]), classifier).isEmpty()
    assert apply_quality_rules(documents([]), rules).isEmpty()
    untrained = fit_quality_classifier(documents([]), make_labels_df([]))
    assert collect_sorted_column(
        score_quality(documents([(1, "text")]), untrained), "score"
    ) == [0.5]
