"""Shared training utilities for the learned filters: labelled examples and the sigmoid function."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.llm.batches import to_list_array, apply_text_udf, sanitize_text
from crossfoot.llm.words import HASH_MULTIPLIER, split_lowercase_words
from crossfoot.sources.scratch import materialize_parquet

MAX_EXAMPLES = 20_000

_NUM_MINHASH_BANDS = 12


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text` and `label` (0 or 1) for up to `max_examples` documents, sampled by id hash.

    `labels` has `doc_id` and `label`; rows with a null in either are ignored. Rows are deduplicated
    by id and by text, keeping the max label, so a heavily duplicated text cannot dominate a model.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col("label").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return materialize_parquet(
        texts.groupBy(sanitize_text()).agg(F.max("label").alias("label"))
    )


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove most near-duplicates from `sample_labelled_examples` output using a coarse MinHash.

    Otherwise, edited copies of a single text would count as independent evidence for each of its
    words.
    """
    text_hash = F.xxhash64("text")
    band_keys = F.explode_outer(
        apply_text_udf(examples.sparkSession, _minhash_band_keys, "array<long>")
    )
    duplicates = (
        examples.select(text_hash.alias("name"), "label", band_keys.alias("key"))
        .withColumn("first", F.min("name").over(Window.partitionBy("label", "key")))
        .filter(F.col("name") > F.col("first"))
        .select("name")
    )
    return examples.join(
        F.broadcast(materialize_parquet(duplicates)), text_hash == F.col("name"), "anti"
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _minhash_band_keys(texts: pa.Array) -> pa.ListArray:
    """Return LSH band keys per text, each the sum of two MinHash values over its word trigrams."""
    hashes, text_indices = split_lowercase_words(texts).ngrams(3)
    min_hashes = np.full((2 * _NUM_MINHASH_BANDS, len(texts)), np.iinfo(np.uint64).max)
    for row in min_hashes:
        hashes *= HASH_MULTIPLIER
        np.minimum.at(row, text_indices, hashes)
    keys = (min_hashes[::2] + min_hashes[1::2]).T.ravel().view(np.int64)
    return to_list_array(keys, np.arange(len(texts) + 1) * _NUM_MINHASH_BANDS)
