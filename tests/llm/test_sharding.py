"""Tests that shards are balanced by row count and stratified by source."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crossfoot.llm.sharding import assign_shards, write_shards
from crossfoot.operators.joins import HOT_KEY_ROWS
from tests.llm.corpus import documents, odd_rows, sort_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

NUM_SHARDS = 7
DOC_COUNTS_BY_SOURCE = {"web": 2000, "books": 611, None: 90, "rare": 8}


@pytest.fixture(scope="module")
def docs():
    sources = [
        source for source, size in DOC_COUNTS_BY_SOURCE.items() for _ in range(size)
    ]
    return documents((n, "same text", None, source) for n, source in enumerate(sources))


def assert_shards_balanced_and_contiguous(assignments, num_shards: int) -> None:
    shard_slots = collect_sorted_rows(assignments, "shard", "slot")
    sizes = [sum(shard == n for shard, _ in shard_slots) for n in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert shard_slots == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_preserves_source_distribution_per_shard_and_sliding_window(docs):
    assignments = assign_shards(docs, NUM_SHARDS).toArrow()
    assert_shards_balanced_and_contiguous(assignments, NUM_SHARDS)
    counts = Counter(collect_sorted_rows(assignments, "shard", "source"))
    for source, size in DOC_COUNTS_BY_SOURCE.items():
        assert all(
            abs(counts[shard, source] - size / NUM_SHARDS) < 2
            for shard in range(NUM_SHARDS)
        )
    ordered_sources = [
        source
        for *_, source in collect_sorted_rows(assignments, "shard", "slot", "source")
    ]
    for start in range(0, len(ordered_sources) - 100, 37):
        assert (
            abs(
                ordered_sources[start : start + 100].count("books")
                - 100 * 611 / len(ordered_sources)
            )
            < 2
        )


def test_order_depends_on_seed_not_partitioning(docs):
    baseline_rows = collect_sorted_rows(
        assign_shards(docs, NUM_SHARDS), "shard", "slot", "doc_id"
    )
    repartitioned_df = assign_shards(docs.repartition(5), NUM_SHARDS, slices=1)
    assert (
        collect_sorted_rows(repartitioned_df, "shard", "slot", "doc_id")
        == baseline_rows
    )
    reseeded_rows = collect_sorted_rows(
        assign_shards(docs, NUM_SHARDS, seed=1), "shard", "slot", "doc_id"
    )
    assert len(set(baseline_rows) & set(reseeded_rows)) < 20


def test_small_sources_are_distributed_across_all_shards(docs):
    unique_source = F.when(F.col("doc_id") % 4 == 0, F.col("doc_id").cast("string"))
    assignments = assign_shards(
        docs.withColumn("source", unique_source), NUM_SHARDS
    ).dropna(subset="source")
    sizes = Counter(collect_sorted_rows(assignments, "shard"))
    assert len(sizes) == NUM_SHARDS and max(sizes.values()) < 1.5 * min(sizes.values())


@pytest.mark.parametrize("hot_id", [None, -1])
def test_hot_key_is_distributed_across_all_shards(spark, hot_id):
    doc_id = F.when(F.col("id") % 3 == 0, hot_id).otherwise(F.col("id")).alias("doc_id")
    docs = spark.range(3 * HOT_KEY_ROWS).select(doc_id, F.lit("web").alias("source"))
    assignments = assign_shards(docs, NUM_SHARDS).toArrow()
    assert_shards_balanced_and_contiguous(assignments, NUM_SHARDS)
    assert collect_sorted_rows(assignments, "doc_id") == collect_sorted_rows(
        docs, "doc_id"
    )
    counts = Counter(collect_sorted_rows(assignments, "shard", "doc_id"))
    for shard in range(NUM_SHARDS):
        assert counts[shard, hot_id] == pytest.approx(
            HOT_KEY_ROWS / NUM_SHARDS, rel=0.15
        )


def test_preserves_edge_case_rows_and_conflicting_columns():
    docs = with_conflicting_columns(
        documents(odd_rows()), "shard slot row rank total slice count key"
    )
    assignments = assign_shards(docs, 24).toArrow()
    assert_shards_balanced_and_contiguous(assignments, 24)
    assert assignments.column_names == docs.columns
    assert collect_sorted_rows(assignments, "doc_id", "text", "rank") == sort_rows(
        (*r, "mine") for r in odd_rows()
    )


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, NUM_SHARDS), str(tmp_path / "shards"))
    slots = [
        pq.read_table(f"{tmp_path}/shards/shard={n}")["slot"] for n in range(NUM_SHARDS)
    ]
    assert [column.to_pylist() for column in slots] == [[*range(387)]] * NUM_SHARDS


def test_handles_empty_input_and_rejects_zero_shards(docs):
    assert assign_shards(documents([]), NUM_SHARDS).isEmpty()
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(docs, 0)
