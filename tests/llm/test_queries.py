"""Tests the built-in corpus queries on sample tables against brute-force results or held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from crossfoot.llm import queries
from crossfoot.llm.quality_rules import REPORTED_COUNTS
from tests.llm.corpus import compute_crc32, library_ids, normalize_words
from tests.llm.test_decontamination import compute_expected_metrics
from tests.llm.test_licenses import find_phrase_spans
from tests.llm.test_near_duplicates import cluster_brute_force
from tests.llm.test_quality import counted_by_hand
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.support import (
    get_test_data_dir,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
)


def get_column_by_id(data_dir: str, table: str, column: str) -> dict:
    return {
        next(iter(row.values())): row[column] for row in read_records(data_dir, table)
    }


@pytest.fixture(scope="module")
def texts(sample_folder):
    return sorted(get_column_by_id(sample_folder, "documents", "text").items())


@pytest.mark.parametrize(
    ("query", "fold", "truth", "guess", "accuracy"),
    [
        (queries.language_id, (4, 2), ("documents", "lang"), "lang_pred", 0.99),
        (queries.quality_classifier, (5, 0), ("labels", "quality"), "predicted", 0.97),
        (queries.toxicity, (3, 1), ("labels", "toxic"), "predicted", 0.95),
    ],
)
def test_held_out_accuracy(
    spark, sample_folder, texts, query, fold, truth, guess, accuracy
):
    result = query(spark, sample_folder)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    rows = collect_sorted_rows(result, "doc_id", "held_out", guess)
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1])
        for doc_id, _ in texts
    ]
    assert [row[:2] for row in rows] == expected_split
    labels = get_column_by_id(sample_folder, *truth)
    is_correct = [
        labels[doc_id] == prediction
        for doc_id, held_out, prediction in rows
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 50


def test_near_duplicates(spark):
    data_dir = get_test_data_dir("sf0.001")
    actual = collect_sorted_rows(
        queries.near_duplicates(spark, data_dir), "doc_id", "class_id", "class_size"
    )
    assert actual == cluster_brute_force(
        [*get_column_by_id(data_dir, "documents", "text").items()]
    )


def test_decontamination(spark, sample_folder, texts):
    expected_metrics = compute_expected_metrics(
        texts, get_column_by_id(sample_folder, "benchmark", "text").items()
    )
    result = queries.decontamination(spark, sample_folder)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert collect_sorted_rows(result.drop("longest_match")) == [
        (
            *counts,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for *counts, items, contaminated in expected_metrics
    ]


def test_token_files(spark, sample_folder, texts):
    expected, start = [], 0
    for doc_id, text in texts:
        token_ids = library_ids(text) + [2]
        expected.append((doc_id, start, len(token_ids), compute_crc32(token_ids)))
        start += len(token_ids)
    assert collect_sorted_rows(queries.token_files(spark, sample_folder)) == expected


def test_sequence_packing(spark, sample_folder, texts):
    expected = []
    for doc_id, text in texts:
        token_ids = library_ids(text) + [0]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece = token_ids[start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(piece), compute_crc32(piece))
            )
    result = queries.sequence_packing(spark, sample_folder).toArrow()
    assert collect_sorted_rows(result.drop(["sequence_id", "offset"])) == expected
    used_capacity = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        result, "sequence_id", "offset", "length"
    ):
        assert offset == used_capacity[sequence_id] and offset + length <= 2048
        used_capacity[sequence_id] += length
    assert len(used_capacity) < sum(used_capacity.values()) / 2048 + 2


def test_quality_rules(spark, sample_folder, texts):
    result = queries.quality_rules(spark, sample_folder).toArrow()
    expected = [(doc_id, *counted_by_hand(text)) for doc_id, text in texts]
    assert collect_sorted_rows(result, "doc_id", *REPORTED_COUNTS) == expected
    labels = get_column_by_id(sample_folder, "labels", "quality")
    for doc_id, base_failed, is_kept in collect_sorted_rows(
        result, "doc_id", "base_failed", "kept"
    ):
        assert is_kept == (not base_failed and labels.get(doc_id, is_kept))


def test_stratified_shards(spark, sample_folder, texts):
    result = queries.stratified_shards(spark, sample_folder)
    assert not any(
        keyword in get_physical_plan(result) for keyword in ("Python", "Arrow", "RDD")
    )
    assert_shards_balanced_and_contiguous(result, 24)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(result, "doc_id", "size", "text_crc32") == expected


def test_license_scan(spark, sample_folder, texts):
    result = queries.license_scan(spark, sample_folder)
    assert not any(
        keyword in get_physical_plan(result) for keyword in ("Python", "Arrow", "RDD")
    )
    expected = []
    for doc_id, text in texts:
        spans = find_phrase_spans(text)
        first, last = (spans[0][0], spans[-1][0]) if spans else (None, None)
        labels = ",".join(sorted({label for *_, label in spans}))
        expected.append(
            (doc_id, len(normalize_words(text)), len(spans), first, last, labels)
        )
    assert collect_sorted_rows(result.drop("labels", "score")) == expected
