"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

A corpus has about as many distinct shingles as words, so their frequencies are too expensive to
broadcast or join row by row. Instead, distinct texts are hash-partitioned into blocks of bounded
size. Each block pre-aggregates its shingle counts and sends them as arrays to one reducer per hash
range. Reducers return totals only for the few shingles found in more than one text. This limits
skew: a very common shingle costs one entry per block, and a heavily duplicated text one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    flatten_list_array,
    is_run_start,
    segment_sums,
    chunk_texts,
    sanitize_text,
    write_wide_stage,
)
from crossfoot.llm.words import lookup_word_indices, split_lowercase_words
from crossfoot.session import scoped_settings, get_shuffle_partitions
from crossfoot.sources.shipping import ship_library

BLOCKS_PER_TASK = 16

_COUNTS_SCHEMA = "block long, shingles array<long>, texts array<long>"
_VECTORS_SCHEMA = (
    "digest binary, shingles array<long>, tf array<int>, idf array<float>, "
    "private_count long, private_weight double, mean_idf double"
)


@dataclass(frozen=True)
class TfIdfWeighting:
    """Shingle size and IDF settings for a corpus. `texts` is the number of distinct texts."""

    texts: int
    shingle_words: int
    idf_floor: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the smoothed IDF, floored at `idf_floor` times the IDF of a unique shingle."""
        max_idf = 1 + math.log((1 + self.texts) / 2)
        idf = 1 + np.log((1 + self.texts) / (1 + doc_freqs))
        return np.maximum(idf, self.idf_floor * max_idf).astype(np.float32)


def text_digest() -> Column:
    """Return a 128-bit digest of each row's text."""
    return F.substring(F.unhex(F.sha2(sanitize_text(), 256)), 1, 16).alias("digest")


def build_shingle_vectors(
    docs: DataFrame, weighting: TfIdfWeighting, min_shared_ratio: float, num_blocks: int
) -> DataFrame:
    """Materialize a vector per distinct text sharing at least `min_shared_ratio` of its shingles.

    Other texts cannot reach that Jaccard similarity with any text, even when weighted, because
    unshared shingles have the highest IDF. Shingles are weighted by `tf * idf`, and duplicate texts
    count once. A vector lists only shingles that also occur in another text; the rest can never
    match and are aggregated into `private_count` and `private_weight`.
    """
    spark = docs.sparkSession
    ship_library(spark)
    blocks = (
        docs.select(sanitize_text())
        .groupBy(F.pmod(F.xxhash64("text"), F.lit(num_blocks)).alias("block"))
        .agg(F.collect_set("text").alias("texts"))
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                yield _count_block_shingles(
                    block_id, texts.values, weighting.shingle_words, num_blocks
                )

    def vectorize(texts: pa.Table, totals: pa.Table) -> pa.Table:
        return _vectorize_block(texts, totals, weighting, min_shared_ratio)

    num_partitions = max(get_shuffle_partitions(spark), num_blocks // BLOCKS_PER_TASK)
    # Each task gets only a few ranges, so hash partitioning them would cause skew.
    totals = (
        blocks.mapInArrow(count_shingles, f"hash_range int, {_COUNTS_SCHEMA}")
        .repartitionById(num_partitions, "hash_range")
        .groupBy("hash_range")
        .applyInArrow(_sum_range_counts, _COUNTS_SCHEMA)
    )
    texts = blocks.select(
        F.col("block").alias("home"), F.explode_outer("texts").alias("text")
    )
    cogrouped = (
        texts.select("*", text_digest())
        .groupBy("home")
        .cogroup(totals.groupBy("block"))
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return write_wide_stage(cogrouped.applyInArrow(vectorize, _VECTORS_SCHEMA))


def _term_frequencies(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their term frequencies and the per-text offsets."""
    shingles, tf, sizes = [], [], []
    for chunk in chunk_texts(texts):
        hashes, text_indices = split_lowercase_words(texts[chunk]).ngrams(shingle_words)
        for text_hashes in np.split(hashes, np.flatnonzero(is_run_start(text_indices))):
            text_hashes.sort()
        run_starts = np.flatnonzero(is_run_start(hashes) | is_run_start(text_indices))
        shingles.append(hashes[run_starts].view(np.int64))
        tf.append(np.diff(run_starts, append=len(hashes)).astype(np.int32))
        sizes.append(
            np.bincount(text_indices[run_starts], minlength=chunk.stop - chunk.start)
        )
    return (
        np.concatenate(shingles),
        np.concatenate(tf),
        sizes_to_offsets(np.concatenate(sizes)),
    )


def _count_block_shingles(
    block_id: int, texts: pa.Array, shingle_words: int, num_ranges: int
) -> pa.RecordBatch:
    """Count each shingle's document frequency within a block, returning one row per hash range."""
    shingles, doc_freqs = np.unique(
        _term_frequencies(texts, shingle_words)[0], return_counts=True
    )
    hash_ranges = ((shingles >> 32) + (1 << 31)) * num_ranges >> 32
    range_starts = np.flatnonzero(is_run_start(hash_ranges))
    offsets = np.append(range_starts, len(shingles))
    return pa.record_batch(
        {
            "hash_range": hash_ranges[range_starts].astype(np.int32),
            "block": np.full(len(range_starts), block_id),
            "shingles": to_list_array(shingles, offsets),
            "texts": to_list_array(doc_freqs, offsets),
        }
    )


def _sum_range_counts(counts: pa.Table) -> pa.Table:
    """Return global document frequencies for each block's shingles that occur in multiple texts."""
    shingles, offsets = flatten_list_array(counts["shingles"])
    order = np.argsort(shingles, kind="stable")
    run_starts = np.flatnonzero(is_run_start(shingles[order]))
    sums = np.add.reduceat(flatten_list_array(counts["texts"])[0][order], run_starts)
    doc_freqs = np.empty(len(shingles), np.int64)
    doc_freqs[order] = np.repeat(sums, np.diff(run_starts, append=len(order)))
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    totals = {
        "block": counts["block"],
        "shingles": to_list_array(shingles[shared_indices], offsets),
        "texts": to_list_array(doc_freqs[shared_indices], offsets),
    }
    return pa.table(totals).filter(np.diff(offsets) > 0)


def _vectorize_block(
    texts: pa.Table,
    totals: pa.Table,
    weighting: TfIdfWeighting,
    min_shared_ratio: float,
) -> pa.Table:
    text_array = texts["text"].combine_chunks()
    shingles, tf, offsets = _term_frequencies(text_array, weighting.shingle_words)
    freq_indices = lookup_word_indices(
        pa.array(shingles), pa.array(flatten_list_array(totals["shingles"])[0])
    )
    # Shingles missing from `totals` map to the last entry, a document frequency of 1.
    doc_freqs = np.append(flatten_list_array(totals["texts"])[0], 1)
    idf = weighting.idf(doc_freqs)[freq_indices]
    weights = tf * idf
    shared_indices = np.flatnonzero(freq_indices >= 0)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    total_weight = segment_sums(weights, offsets)
    private_weight = segment_sums(weights * (freq_indices < 0), offsets)
    n_total = segment_sums(tf, offsets)
    n_shared = segment_sums(tf[shared_indices], shared_offsets)
    vectors = {
        "digest": texts["digest"],
        "shingles": to_list_array(shingles[shared_indices], shared_offsets),
        "tf": to_list_array(tf[shared_indices], shared_offsets),
        "idf": to_list_array(idf[shared_indices], shared_offsets),
        "private_count": (n_total - n_shared).astype(np.int64),
        "private_weight": private_weight,
        "mean_idf": total_weight / np.maximum(n_total, 1),
    }
    return pa.table(vectors).filter(
        (n_total > 0) & meets_min_ratio(n_shared, n_total, min_shared_ratio)
    )


def meets_min_ratio(
    numerator: np.ndarray, denominator: np.ndarray, min_ratio: float
) -> np.ndarray:
    """Check `numerator >= min_ratio * denominator`, with a tolerance so exact ties always pass."""
    return numerator >= (min_ratio - 1e-9) * denominator
