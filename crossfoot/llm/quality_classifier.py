"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013.
Training runs on shards of the examples in parallel, and the shard updates are averaged after each
step (iterative parameter mixing). The weight vector has a fixed size, so scoring is a plain scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from crossfoot.llm.batches import apply_text_udf, segment_sums, chunk_texts
from crossfoot.llm.sparse import CsrMatrix
from crossfoot.llm.training import MAX_EXAMPLES, sample_labelled_examples, sigmoid
from crossfoot.llm.words import ALPHANUMERIC, PUNCTUATION, split_words
from crossfoot.sources.shipping import ship_library

BUCKET_BITS = 20
NGRAM_SIZES = (1, 2)

_BIAS, _DITTO, _FIRST_HASHED = 0, 1, 2
_TOKEN_KINDS = ALPHANUMERIC + 2 * PUNCTUATION


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL learning rate `alpha / (beta + sqrt(n))`, regularization and training schedule."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    mixing_steps: int = 3
    passes_per_step: int = 2
    examples_per_shard: int = 2_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from adjusted gradient sums `z` and squared gradient sums `n`."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, features: CsrMatrix, labels: np.ndarray) -> None:
        """Update `state` (rows `z` and `n`) in place, one example at a time."""
        for start, stop, label in zip(features.bounds, features.bounds[1:], labels):
            columns = features.columns[start:stop]
            values = features.values[start:stop]
            z, n = state[:, columns]
            weights = self.weights(z, n)
            gradient = (sigmoid(weights @ values) - label) * values
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
            state[:, columns] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model with one weight per feature bucket."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        return sigmoid(extract_ngram_features(texts).dot(self.weights))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityClassifier:
    """Train on at most `max_examples` documents labelled in `labels` (`doc_id`, `label`).

    The result does not depend on partitioning. With no training examples, every score is 0.5.
    """
    spark = docs.sparkSession
    ship_library(spark)
    examples = sample_labelled_examples(docs, labels, max_examples).withColumn(
        "draw", F.xxhash64("text")
    )
    num_shards = max(1, math.ceil(examples.count() / ftrl.examples_per_shard))
    shards = examples.withColumn("shard", F.pmod("draw", F.lit(num_shards))).groupBy(
        "shard"
    )
    state = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for _ in range(ftrl.mixing_steps):
        updates = _aggregate_shard_updates(spark, shards, state, ftrl)
        mean_updates = (
            np.stack([updates["z"].to_numpy(), updates["n"].to_numpy()]) / num_shards
        )
        state[:, updates["bucket"].to_numpy()] += mean_updates
    return QualityClassifier(ftrl.weights(*state))


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add or replace the `score` column with the predicted probability of label 1.

    Null or empty texts are scored on the bias term alone. Long texts are not truncated, identical
    texts get identical scores, and empty input returns no rows.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    scores = apply_text_udf(
        spark, lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return docs.withColumn("score", scores)


def extract_ngram_features(texts: pa.Array) -> CsrMatrix:
    """Return L2-normalized hashed n-gram counts and a constant bias feature for each text.

    Runs of punctuation count as words. A word that repeats either of the previous two also
    increments a shared repetition feature, so repetition is detected for words unseen in training.
    """
    words = split_words(pc.utf8_lower(texts), _TOKEN_KINDS)
    row_indices = np.arange(len(texts) + 1)
    feature_keys = [row_indices[:-1] << BUCKET_BITS | _BIAS]
    for size in NGRAM_SIZES:
        hashes, ngram_rows = words.ngrams(size)
        buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
        feature_keys.append(
            ngram_rows << BUCKET_BITS | np.maximum(buckets, _FIRST_HASHED)
        )
    for lag in (1, 2):
        is_repeated = (words.ids[:-lag] == words.ids[lag:]) & (
            words.remaining[:-lag] > lag
        )
        feature_keys.append(words.owners[:-lag][is_repeated] << BUCKET_BITS | _DITTO)
    unique_keys, counts = np.unique(np.concatenate(feature_keys), return_counts=True)
    offsets = np.searchsorted(unique_keys, row_indices << BUCKET_BITS)
    values = counts / np.repeat(
        np.sqrt(segment_sums(counts**2, offsets)), np.diff(offsets)
    )
    values[offsets[:-1]] = 1.0
    return CsrMatrix(offsets, unique_keys & ((1 << BUCKET_BITS) - 1), values)


def _aggregate_shard_updates(
    spark: SparkSession, shards: GroupedData, state: np.ndarray, ftrl: FtrlConfig
) -> pa.Table:
    """Train on each shard and sum the `z` and `n` deltas, returning at most one row per bucket."""
    broadcast_state = spark.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        batches = [
            (extract_ngram_features(texts[chunk]), labels[chunk])
            for chunk in chunk_texts(texts)
        ]
        local_state = broadcast_state.value.astype(np.float64)
        for batch in batches * ftrl.passes_per_step:
            ftrl.learn(local_state, *batch)
        local_state -= broadcast_state.value
        buckets = np.flatnonzero(local_state.any(0))
        return pa.table(
            {
                "bucket": buckets,
                "z": local_state[0, buckets],
                "n": local_state[1, buckets],
            }
        )

    updates = shards.applyInArrow(train_shard, "bucket long, z double, n double")
    sums = (
        updates.groupBy("bucket")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.unpersist()
    return sums
