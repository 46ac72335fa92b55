"""Tests that near-duplicate clustering matches a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from crossfoot.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from crossfoot.llm.weighted_sampling import draw_consistent_samples
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    odd_rows,
    sort_rows,
    normalize_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_column, get_physical_plan, collect_sorted_rows


def cluster_brute_force(rows, idf_floor: float = 0.5) -> list[tuple]:
    shingles = {}
    for text in {text or "" for _, text in rows}:
        words = normalize_words(text)
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[text] = Counter(" ".join(words[n : n + 5]) for n in starts)
    doc_freq = Counter(shingle for counts in shingles.values() for shingle in counts)
    min_idf = idf_floor * (1 + math.log((1 + len(shingles)) / 2))
    idf = {
        s: max(min_idf, 1 + math.log((1 + len(shingles)) / (1 + n)))
        for s, n in doc_freq.items()
    }
    weights = {
        text: sum(n * idf[s] for s, n in counts.items())
        for text, counts in shingles.items()
    }

    clusters = {text: {text} for text in shingles}
    for left, right in combinations(sorted(shingles, key=len), 2):
        overlap = shingles[left] & shingles[right]
        overlap_weight = sum(n * idf[s] for s, n in overlap.items())
        overlap_count = overlap.total()
        if overlap and (
            overlap_weight >= 0.8 * (weights[left] + weights[right] - overlap_weight)
            or 5 * overlap_count
            >= 4 * (shingles[left].total() + shingles[right].total() - overlap_count)
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))

    def get_cluster_id_and_size(text):
        ids = [
            doc_id
            for doc_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None), len(
            ids
        )

    return sort_rows((doc_id, *get_cluster_id_and_size(text)) for doc_id, text in rows)


def make_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate near-threshold duplicates, chained edits, shared boilerplate and repeated shingles."""
    base_texts = [generate_text(rng, num_words) for num_words in (40, 150, 150, 400)]
    texts = base_texts + [
        apply_random_edits(rng, base, rng.randint(0, 6))
        for base in base_texts
        for _ in range(25)
    ]
    texts.append(generate_text(rng, 200))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    footer = generate_text(rng, 100)
    phrase = generate_text(rng, 12) + " "
    texts += [f"{generate_text(rng, rng.randint(1, 60))} {footer}" for _ in range(30)]
    texts += [phrase * repeats for repeats in (2, 5, 6, 20, 22)]
    return texts + ["Two words", "two, WORDS!", "two words more"]


@pytest.mark.parametrize(("seed", "matching"), [(1, MatchingConfig())])
def test_clusters_match_brute_force(seed, matching):
    rng = random.Random(seed)
    texts = make_near_duplicate_texts(rng)
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *odd_rows()]
    docs = with_conflicting_columns(documents(rows), "digest root class_id block bytes")
    actual = cluster_near_duplicates(docs, matching).toArrow()
    expected = cluster_brute_force(rows, matching.idf_floor)
    assert collect_sorted_rows(actual, "doc_id", "class_id", "class_size") == expected
    for doc_id, class_id, is_duplicate in collect_sorted_rows(
        actual, "doc_id", "class_id", "is_duplicate"
    ):
        assert is_duplicate == (doc_id != class_id)


def test_detects_duplicates_that_dominate_the_corpus():
    words = generate_text(random.Random(6), 200).split()
    rows = [
        (n, " ".join([*words[:n], f"edit{n}", *words[n + 1 :]])) for n in range(200)
    ]
    assert set(
        collect_sorted_column(cluster_near_duplicates(documents(rows)), "class_id")
    ) == {0}


def test_deduplication_keeps_one_unmodified_row_per_cluster():
    text, other_text = (generate_text(random.Random(seed), 300) for seed in (4, 5))
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (None, other_text),
    ]
    docs = with_conflicting_columns(documents(rows), "document digest is_duplicate")
    expected_df = with_conflicting_columns(
        documents([rows[1], rows[4]]), "document digest is_duplicate"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected_df
    )


def test_deduplication_avoids_document_shuffle_with_few_duplicates():
    text, other_text = (generate_text(random.Random(seed), 300) for seed in (4, 5))
    rows = [(3, text), (2, text + " more"), (None, text), (None, other_text), (2, None)]
    deduplicated_df = drop_near_duplicates(documents(rows))
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [rows[1], *rows[3:]]
    )


def test_empty_input_produces_no_clusters():
    assert cluster_near_duplicates(documents([])).isEmpty()


@pytest.mark.parametrize("size", [3, 1000])
def test_sample_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**64, size, np.uint64)
    weights_a = rng.exponential(5, size)
    weights_b = weights_a * rng.uniform(0.3, 2, size)
    matches = np.equal(
        *(
            np.array(draw_consistent_samples(keys, w, 8000), object)
            for w in (weights_a, weights_b)
        )
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.all(0).mean() == pytest.approx(similarity, abs=0.02)
