"""Tests that the suffix array search matches a brute-force sliding window search."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_longest_matches,
    measure_contamination,
)
from crossfoot.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    documents,
    odd_rows,
    sort_rows,
    normalize_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_column, make_dataframe, collect_sorted_rows

METRIC_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark_df(items):
    return make_dataframe("item_id bigint, text string", items)


def compute_expected_metrics(rows, items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = normalize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    metrics = []
    for doc_id, text in rows:
        words = tuple(normalize_words(text))
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        metrics.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted_ids,
                0 < len(words) <= 20 * len(hit_positions),
            )
        )
    return sort_rows(metrics)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=80), st.integers(1, 20))
def test_suffixes_are_sorted_to_requested_depth(symbols, depth):
    padded = symbols + [0] * (depth + 1)
    order = SuffixArray(np.array(symbols + [0]), depth).order
    prefixes = [padded[start : start + depth] for start in order]
    assert sorted(order) == [*range(len(symbols) + 1)] and prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(shard_bytes=3_000, block_bytes=900)]
)
def test_metrics_match_sliding_window_reference(overlap):
    rng = random.Random(1)
    texts = [
        generate_text(rng, num_words) for num_words in (3, 12, 13, 14, 30, 60, 60, 100)
    ] + ["la " * 20]
    items = [*enumerate(texts, 5), (5, texts[0]), (99, texts[4])]
    items += [(None, "ONE"), (1, None), (2, "?")]
    rows = [*odd_rows(), (500, "La " * 50), (501, texts[2][:30]), (502, texts[2][30:])]
    for doc_id in range(80):
        parts = [generate_text(rng, rng.choice([0, 20, 400]))]
        for words in rng.choices([text.split() for text in texts], k=rng.randint(0, 3)):
            start = rng.choice([0, rng.randrange(len(words))])
            parts += [" - ".join(words[start : start + rng.randint(10, 40)]).title()]
        rows.append((doc_id, " ".join(parts)))
    docs = with_conflicting_columns(
        documents(rows), "n_words matches digest more_matches item_ids n_hit"
    )
    metrics_df = measure_contamination(docs, make_benchmark_df(items), overlap)
    assert collect_sorted_rows(metrics_df, *METRIC_COLUMNS) == compute_expected_metrics(
        rows, items
    )


def test_reports_match_offsets_and_threshold_is_inclusive():
    item_words = [f"w{n}" for n in range(30)]
    rows = [(n, " ".join(["x"] * 7 + item_words[4:19] + ["y"] * n)) for n in (278, 279)]
    docs = with_conflicting_columns(documents(rows), "matches")
    benchmark = make_benchmark_df([(8, " ".join(item_words))])
    expected_match = {"doc_word": 7, "length": 15, "item_id": "8", "item_word": 4}
    actual = collect_sorted_rows(
        measure_contamination(docs, benchmark), "doc_id", "matches"
    )
    assert actual == [(278, [expected_match]), (279, [expected_match])]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(docs.filter("doc_id = 279"))


def test_finds_longest_match_per_suffix_across_shards():
    rng = random.Random(2)
    texts, items = (
        ["".join(rng.choices("abc", k=k)) for _ in range(12)] for k in (90, 15)
    )
    items.append("z" + texts[3][10:50])
    matches = find_longest_matches(
        documents((n, " ".join(text)) for n, text in enumerate(texts)),
        make_benchmark_df((n, " ".join(item)) for n, item in enumerate(items)),
        OverlapConfig(shard_bytes=400, block_bytes=300),
    ).collect()
    assert len(matches) == sum(map(len, items)) - 1
    for item_id, item_word, length, doc_id, doc_word in matches:
        suffix = items[int(item_id)][item_word:]
        assert texts[doc_id][doc_word : doc_word + length] == suffix[:length]
        assert length == len(suffix) or not any(
            suffix[: length + 1] in text for text in texts
        )


def test_handles_empty_tables():
    assert measure_contamination(documents([]), make_benchmark_df([(1, "a")])).isEmpty()
    metrics_df = measure_contamination(
        documents([(1, "a"), (2, None)]), make_benchmark_df([])
    )
    assert collect_sorted_column(metrics_df, "contaminated") == [False, False]
