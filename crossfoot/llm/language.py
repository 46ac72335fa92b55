"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts per batch, then aggregates the counts in Spark.
The model is a fixed-size matrix, so scoring is a scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.batches import (
    to_struct_array,
    sizes_to_offsets,
    apply_text_udf,
    flatten_text_bytes,
    chunk_texts,
    sanitize_text,
    with_struct_fields,
)
from crossfoot.llm.sparse import CsrMatrix
from crossfoot.llm.words import byte_mask
from crossfoot.sources.shipping import ship_library

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 18
# Caps the size of the broadcast matrix, which takes 1 MiB per language.
MAX_LANGUAGES = 256

_WINDOW_CHARACTERS = 1 << 17
# Odd constants for multiply-shift hashing, one per n-gram position.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# Map non-letter ASCII characters to zero, so n-grams containing only those hash to bucket 0.
_BLANKED = (np.arange(256) * byte_mask(rb"[a-z\x80-\xFF]")).astype(np.uint8).tobytes()


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram bucket log-probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its posterior probability for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = np.tile(self.log_priors, (len(texts), 1))
            for counts in count_ngrams(texts):
                log_joint += np.column_stack(
                    [counts.dot(row) for row in self.log_probabilities]
                )
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_joint = log_joint[has_letters]
            labels[has_letters] = np.array(self.languages, object)[log_joint.argmax(1)]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(1, keepdims=True)
            ).sum(1)
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def fit_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping rows where `lang` is null.

    N-grams not seen in training do not contribute to any language's score. Raises `ValueError`
    if there are more than `MAX_LANGUAGES` distinct labels.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), sanitize_text()).dropna(
        subset="lang"
    )
    label_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = tuple(label_counts)

    ship_library(docs.sparkSession)
    totals = (
        labelled_df.mapInArrow(
            lambda batches: _count_buckets(batches, languages),
            "language int, bucket int, n long",
        )
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    is_observed = counts.any(0)
    smoothed = counts[:, is_observed] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_observed] = np.log(
        smoothed / smoothed.sum(1, keepdims=True)
    )
    doc_counts = np.array([*label_counts.values()], float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the predicted language `lang_pred` and its probability `score`.

    Predicts `und` with score 0 if the text is null, empty or has no letters, or if the model has
    no languages. Ties are broken by language name. Long texts are not truncated, duplicate rows
    get identical results, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, predictions, ["lang_pred", "score"])


def count_ngrams(texts: pa.Array) -> Iterator[CsrMatrix]:
    """Yield size-limited text-by-bucket matrices that sum to the full n-gram counts."""
    padding = LONGEST_NGRAM - 1
    # Left-pad each text with spaces so that n-grams never span two texts.
    padded = pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " " * padding)
    offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    masked_bytes = flatten_text_bytes(padded)[0].tobytes().translate(_BLANKED) + bytes(
        padding
    )
    code_points = np.frombuffer(masked_bytes.decode().encode("utf-32-le"), "<u4")
    for start in range(0, offsets[-1], _WINDOW_CHARACTERS):
        size = min(_WINDOW_CHARACTERS, offsets[-1] - start)
        hashes = np.zeros(size, np.uint32)
        buckets = np.empty((size, LONGEST_NGRAM), np.intp)
        for position, multiplier in enumerate(_MULTIPLIERS):
            hashes += (
                code_points[start + position : start + position + size] * multiplier
            )
            buckets[:, position] = (hashes * multiplier) >> (32 - BUCKET_BITS)
        yield CsrMatrix(
            np.clip(offsets - start, 0, size) * LONGEST_NGRAM, buckets.ravel()
        )


def _count_buckets(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals = np.zeros(1 << BUCKET_BITS, np.int64)
            for chunk in chunk_texts(texts):
                for counts in count_ngrams(texts[chunk]):
                    totals += np.bincount(counts.columns, minlength=len(totals))
            buckets = 1 + np.flatnonzero(totals[1:]).astype(np.int32)
            language_ids = np.full_like(buckets, languages.index(language.as_py()))
            yield pa.record_batch(
                {"language": language_ids, "bucket": buckets, "n": totals[buckets]}
            )
