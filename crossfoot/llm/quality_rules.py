"""Quality rules: two fixed thresholds, then gradient-boosted trees over document statistics.

Features that only indicate low quality have monotonic constraints. Even with noisy labels, more
symbols, uppercase letters or repetition never increase a document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from crossfoot.llm.batches import (
    to_struct_array,
    apply_text_udf,
    is_run_start,
    with_struct_fields,
)
from crossfoot.llm.training import MAX_EXAMPLES, sample_labelled_examples, sigmoid
from crossfoot.llm.trees import (
    FALLING,
    FREE,
    BoostingConfig,
    Features,
    Forest,
    collect_features,
    fit_forest,
)
from crossfoot.llm.words import (
    UPPERCASE,
    CHARACTER_STARTS,
    NOT_SPACE,
    PUNCTUATION,
    Words,
    byte_histograms,
    byte_mask,
    factorize_pairs,
    split_words,
)

MONOTONE_CONSTRAINTS = {
    "log_words": FREE,
    "mean_word_length": FREE,
    "words_per_line": FREE,
    "distinct_word_share": FREE,
    "digit_share": FREE,
    "symbols_per_word": FALLING,
    "punctuation_share": FALLING,
    "capital_share": FALLING,
    "duplicate_line_share": FALLING,
    "repeated_word_share": FALLING,
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_RESULT_FIELDS = dict.fromkeys(REPORTED_COUNTS, "long") | {
    "base_failed": "boolean",
    "kept": "boolean",
    "score": "double",
}
_SYMBOLS = byte_mask(rb"[#*$%&|<>]")
_DIGITS = byte_mask(rb"[0-9]")
_NON_NEWLINE = byte_mask(rb"[^\n]")


@dataclass(frozen=True)
class QualityRules:
    """A fitted tree ensemble, its minimum passing score and the fixed thresholds."""

    forest: Forest
    min_score: float = 0.5
    min_words: int = 50
    max_repeated_percent: int = 50

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Evaluate each text and return the columns documented in `apply_quality_rules`."""
        counts = compute_text_counts(texts)
        scores = sigmoid(self.forest.margins(compute_quality_features(counts)))
        too_short = counts["n_words"] < self.min_words
        too_repetitive = (
            100 * counts["n_repeat_words"]
            > self.max_repeated_percent * counts["n_words"]
        )
        base_failed = too_short | too_repetitive
        reported_counts = {name: counts[name] for name in REPORTED_COUNTS}
        passed = ~base_failed & (scores >= self.min_score)
        return to_struct_array(
            **reported_counts, base_failed=base_failed, kept=passed, score=scores
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityRules:
    """Train on at most `max_examples` documents labelled in `labels` (`doc_id`, `label`).

    Label 1 means good quality. With no training examples, the trees reject nothing and only the
    fixed thresholds apply.
    """
    features = apply_text_udf(
        docs.sparkSession,
        lambda texts: to_struct_array(
            **compute_quality_features(compute_text_counts(texts))
        ),
        ", ".join(f"{name} double" for name in MONOTONE_CONSTRAINTS),
    )
    training_data = collect_features(
        sample_labelled_examples(docs, labels, max_examples), features
    )
    return QualityRules(fit_forest(*training_data, MONOTONE_CONSTRAINTS, boosting))


def apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add or replace the quality columns below. Words are split on ASCII whitespace.

    - `n_words` and `word_chars`: the number of words and of code points in those words
    - `n_symbols`: occurrences of the characters `#*$%&|<>`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words in any trigram that occurs more than once in the text
    - `base_failed`: whether the text fails a fixed threshold, as null and empty texts do
    - `score`: the predicted probability that the text is good quality
    - `kept`: whether the text passes the fixed thresholds and `score` reaches `min_score`

    Values equal to a threshold pass. Counts are exact for texts of any length, duplicate rows get
    identical results, and empty input returns no rows.
    """
    return with_struct_fields(docs, _evaluate_rules(docs, rules), [*_RESULT_FIELDS])


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as `kept`, unchanged."""
    return docs.filter(_evaluate_rules(docs, rules)["kept"])


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact word, line, repetition and character class counts for each text."""
    words = split_words(texts, NOT_SPACE)
    lines = split_words(texts, _NON_NEWLINE)
    is_nonblank = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    doc_word_ids = factorize_pairs(words.owners, words.ids)
    byte_counts = byte_histograms(texts)
    counts = {
        "n_words": words.counts,
        "n_distinct_words": words.sums(_is_first_occurrence(doc_word_ids)),
        "n_repeat_words": words.sums(_in_repeated_trigram(words, doc_word_ids)),
        "n_lines": lines.sums(is_nonblank),
        "n_dup_lines": lines.sums(
            is_nonblank
            & ~_is_first_occurrence(factorize_pairs(lines.owners, lines.ids))
        ),
        "word_chars": byte_counts @ (NOT_SPACE & CHARACTER_STARTS),
        "n_symbols": byte_counts @ _SYMBOLS,
        "n_punctuation": byte_counts @ PUNCTUATION,
        "n_capitals": byte_counts @ UPPERCASE,
        "n_digits": byte_counts @ _DIGITS,
    }
    return {name: values.astype(np.int64) for name, values in counts.items()}


def compute_quality_features(counts: dict[str, np.ndarray]) -> Features:
    """Compute the tree ensemble's features from the output of `compute_text_counts`."""
    num_words, num_lines, num_chars = (
        np.maximum(counts[name], 1) for name in ("n_words", "n_lines", "word_chars")
    )
    return {
        "log_words": np.log(num_words),
        "mean_word_length": counts["word_chars"] / num_words,
        "words_per_line": counts["n_words"] / num_lines,
        "distinct_word_share": counts["n_distinct_words"] / num_words,
        "digit_share": counts["n_digits"] / num_chars,
        "symbols_per_word": counts["n_symbols"] / num_words,
        "punctuation_share": counts["n_punctuation"] / num_chars,
        "capital_share": counts["n_capitals"] / num_chars,
        "duplicate_line_share": counts["n_dup_lines"] / num_lines,
        "repeated_word_share": counts["n_repeat_words"] / num_words,
    }


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> Column:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    return apply_text_udf(docs.sparkSession, rules.judge, schema)


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each id. Ids must be numbered in order of first appearance."""
    return is_run_start(np.maximum.accumulate(ids))


def _in_repeated_trigram(words: Words, doc_word_ids: np.ndarray) -> np.ndarray:
    """Flag words that belong to a repeated trigram.

    `doc_word_ids` are never shared between texts, so only repeats within a text are detected.
    """
    starts = np.flatnonzero(words.remaining >= 3)
    trigram_ids = factorize_pairs(
        factorize_pairs(doc_word_ids[starts], words.ids[starts + 1]),
        words.ids[starts + 2],
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(doc_word_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated
