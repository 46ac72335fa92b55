"""Tests that join-based searches return the same results as brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from crossfoot.operators.edit_distance import nearest_within_two_edits
from crossfoot.operators.graph import connected_components
from crossfoot.operators.incidents import group_incidents
from crossfoot.operators.similar_sets import find_signature_matches, find_similar_pairs
from crossfoot.operators.substring import find_substring_matches
from tests.support import (
    edit_distance,
    failure,
    make_dataframe,
    make_ledger_df,
    collect_sorted_rows,
)


@pytest.fixture(params=[1, 2])
def rng(request):
    return random.Random(request.param)


def random_text(rng, alphabet: str, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


@pytest.mark.parametrize("few", [0, 1000])
def test_phrases_of_every_length_are_found_at_every_offset(rng, monkeypatch, few):
    monkeypatch.setattr("crossfoot.operators.substring.FEW_PHRASES", few)
    texts = [random_text(rng, "ab%_\\\n𠮷", 90) for _ in range(40)]
    phrases = {random_text(rng, "ab%_", 9) for _ in range(100)} | set(texts)
    for text in texts * 12:
        start = rng.randint(0, len(text))
        phrases.add(text[start : start + rng.randint(1, 30)])

    matches_df = find_substring_matches(
        make_dataframe("phrase string", zip([*phrases, None])),
        make_dataframe("text_id int, text string", enumerate(texts)),
    )
    expected = [
        (p, n) for p in phrases for n, text in enumerate(texts) if p and p in text
    ]
    assert collect_sorted_rows(matches_df) == sorted(expected)


def test_nearest_match_is_correct_among_many_similar_candidates(rng):
    def random_name():
        return random_text(rng, "aab𠮷\t", 5), random_text(rng, "abc", 4)

    queries = [random_name() for _ in range(400)] + [(None, "a"), ("a" * 700, "")]
    candidates = [
        (*random_name(), candidate_id)
        for candidate_id in rng.sample(range(-50, 50), 60)
    ]
    expected = []
    for query in {query for query in queries if None not in query}:
        distance, candidate_id = min(
            (sum(map(edit_distance, query, row)), row[2]) for row in candidates
        )
        if distance <= 2:
            expected.append((*query, candidate_id, distance))

    matches_df = nearest_within_two_edits(
        make_dataframe("a string, b string", queries),
        make_dataframe("a string, b string, n bigint", candidates + [("a", None, -99)]),
        ["a", "b"],
        "n",
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)
    assert {row[3] for row in expected} == {0, 1, 2}


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_pairs_match_brute_force_jaccard(rng, threshold):
    days = range(-40, 160)
    sets = []
    for size in (3, 8, 10, 11, 12, 17, 23, 24, 27, 30, 36, 60, 140):
        base_set = set(rng.sample(days, size))
        for _ in range(20):
            dropped = rng.sample(sorted(base_set), rng.randint(0, size // 6))
            added = rng.sample(days, rng.randint(0, size // 4))
            sets.append(base_set.difference(dropped).union(added))

    expected = [
        [i, j]
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if len(left & right) >= max(10, threshold * len(left | right))
    ]
    sets_df = make_dataframe(
        "set_id bigint, members array<int>", enumerate(map(sorted, sets))
    )
    assert (
        sorted(
            map(sorted, collect_sorted_rows(find_similar_pairs(sets_df, threshold, 10)))
        )
        == expected
    )


def test_signature_join_scales_linearly_for_unrelated_sparse_sets():
    def count_joined_rows(num_sets: int) -> int:
        rng = random.Random(num_sets)
        sets = [(n, rng.sample(range(180), 12), 12) for n in range(num_sets)]
        sets_df = make_dataframe("set_id bigint, members array<int>, size int", sets)
        return find_signature_matches(sets_df, Fraction(4, 5), 10).count()

    assert count_joined_rows(20_000) < 4.1 * count_joined_rows(5_000)


def test_connected_components_handles_chains_stars_and_rings(rng):
    nodes = rng.sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    ring = nodes[290:]
    star_edges = [(star[0], node) for node in star]
    edges = [*zip(chain, chain[1:]), *star_edges, *zip(ring, ring[1:] + ring)]
    components_df = connected_components(
        make_dataframe("a int, b int", edges + edges[:5]), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_incidents_group_checks_transitively_and_count_identical_histories():
    failure_days = {
        "a": range(0, 20),
        "b": range(2, 22),
        "b twin": range(2, 22),
        "c": range(4, 24),
        "apart": range(40, 60),
        "rare": range(9),
        "rare twin": range(9),
    }
    rows = [
        (message, offset)
        for message, offsets in failure_days.items()
        for offset in offsets
    ]
    ledger_df = make_ledger_df(
        *[failure(n, message, on=offset) for n, (message, offset) in enumerate(rows)]
    )
    assert collect_sorted_rows(group_incidents(ledger_df)) == [
        ("a", "a", 4, 2),
        ("apart", "apart", 1, 0),
        ("b", "a", 4, 3),
        ("b twin", "a", 4, 3),
        ("c", "a", 4, 2),
        ("rare", "rare", 1, 0),
        ("rare twin", "rare twin", 1, 0),
    ]
