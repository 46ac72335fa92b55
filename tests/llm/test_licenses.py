"""Tests that the license scan detects every exact phrase as well as edited license notices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crossfoot.llm.license_templates import COMMON_NAMES, NOTICES, LicenseTemplate
from crossfoot.llm.licenses import scan_licenses
from crossfoot.session import scoped_settings
from tests.llm.corpus import (
    documents,
    odd_rows,
    sort_rows,
    normalize_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_column, collect_sorted_rows

LICENSE_GRANT_WORDS = normalize_words(NOTICES[0].text)


def find_phrase_spans(
    text: str | None, templates=COMMON_NAMES
) -> list[tuple[int, int, str]]:
    words = normalize_words(text)
    phrases = [
        (normalize_words(template.text), template.label) for template in templates
    ]
    return sorted(
        (start, start + len(phrase), label)
        for phrase, label in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


def test_finds_phrases_at_exact_offsets():
    rng = random.Random(1)
    words = "MIT mit license LICENSE licenses apache general public MİT é".split()
    separators = [" ", "-", ".\n", "_", "\u00a0"]
    rows = odd_rows() + [(900, "mit license " * 4), (900, "General Public License")]
    for n in range(150):
        rows.append(
            (n, "".join(w + rng.choice(separators) for w in rng.choices(words, k=n)))
        )
    templates = (
        *COMMON_NAMES,
        LicenseTemplate("short", "Apache"),
        LicenseTemplate("long", "mit license " * 3),
    )
    docs = with_conflicting_columns(
        documents(rows), "words document spans labels score place size hash"
    )
    actual = [
        (row.doc_id, row.n_words, sorted((s.start, s.stop, s.label) for s in row.spans))
        for row in scan_licenses(docs, templates).collect()
    ]
    expected = [
        (doc_id, len(normalize_words(text)), find_phrase_spans(text, templates))
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_detects_every_notice_with_full_score():
    results_df = scan_licenses(
        documents((n, notice.text) for n, notice in enumerate(NOTICES))
    )
    expected = [(n, [notice.label], 1.0) for n, notice in enumerate(NOTICES)]
    assert collect_sorted_rows(results_df, "doc_id", "labels", "score") == expected


def test_matches_edited_notice_as_one_span_and_ignores_fragments():
    filler = normalize_words(generate_text(random.Random(2), 40))
    swapped = [
        w
        for n in range(0, len(LICENSE_GRANT_WORDS), 8)
        for w in LICENSE_GRANT_WORDS[n + 4 : n + 8] + LICENSE_GRANT_WORDS[n : n + 4]
    ]
    texts = [
        filler
        + LICENSE_GRANT_WORDS[:12]
        + ["three", "more", "words"]
        + LICENSE_GRANT_WORDS[12:30]
        + LICENSE_GRANT_WORDS[32:]
        + filler,
        LICENSE_GRANT_WORDS + filler + LICENSE_GRANT_WORDS,
        LICENSE_GRANT_WORDS[:25] + filler + LICENSE_GRANT_WORDS[25:],
        swapped,
    ]
    results = sorted(
        scan_licenses(documents(enumerate(map(" ".join, texts)))).collect()
    )
    num_words = len(LICENSE_GRANT_WORDS)
    assert [[(s.start, s.stop, s.coverage) for s in row.spans] for row in results] == [
        [(40, 40 + num_words + 1, (num_words - 2) / num_words)],
        [(0, num_words, 1), (num_words + 40, 2 * num_words + 40, 1)],
        [],
        [],
    ]
    assert (results[2].labels, results[2].score) == ([], 0)


def test_spreads_skewed_duplicate_rows_across_partitions(spark):
    docs = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id",
        "if(id % 3 = 0, 'MIT License', 'none') AS text",
    )
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, large_table_settings):
        by_partition = scan_licenses(docs).groupBy(F.spark_partition_id())
        match_counts = collect_sorted_column(
            by_partition.agg(F.count_if(F.col("score") == 1).alias("found")), "found"
        )
    assert sum(match_counts) == 30_000 and max(match_counts) < 20_000


def test_handles_empty_table_and_rejects_empty_templates():
    assert scan_licenses(documents([])).isEmpty()
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(documents([]), [LicenseTemplate("none", "...")])
