"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The features measure the density of lexicon matches, whether they target the reader, and the use of
uppercase, punctuation and obfuscated words. The model is small, so scoring is a map-only scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from crossfoot.llm.batches import to_struct_array, apply_text_udf
from crossfoot.llm.lexicon import (
    ABUSIVE_WORDS,
    CERTAIN,
    LIKELY,
    UNLABELLED,
    WEAK,
    Lexicon,
    fit_lexicon,
    tokenize_and_normalize,
)
from crossfoot.llm.training import (
    MAX_EXAMPLES,
    sample_labelled_examples,
    deduplicate_examples,
)
from crossfoot.llm.trees import (
    FREE,
    RISING,
    BoostingConfig,
    Calibration,
    Features,
    Forest,
    collect_features,
    fit_calibration,
    fit_forest,
)
from crossfoot.llm.words import (
    UPPERCASE,
    CHARACTER_STARTS,
    PUNCTUATION,
    byte_histograms,
    byte_mask,
    lookup_word_indices,
)

THRESHOLD = 0.7
CALIBRATION_FOLDS = 4
# A lexicon match targets the reader if a second-person pronoun occurs within this many words.
TARGET_WINDOW_WORDS = 4
# Size of the sliding window in which lexicon matches count as one burst.
BURST_WINDOW_WORDS = 100

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = tuple("""
    you your yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi te ton ta tes vous votre
    tú ti tus usted ustedes vosotros
    """.split())

MONOTONE_CONSTRAINTS = {
    "certain_density": RISING,
    "likely_density": RISING,
    "weak_density": RISING,
    "distinct_hits": RISING,
    "largest_burst": RISING,
    "aimed_density": RISING,
    "second_person_rate": FREE,
    "capital_rate": FREE,
    "shouted_word_rate": FREE,
    "punctuation_rate": FREE,
    "exclamation_rate": FREE,
    "obfuscation_rate": RISING,
    "obfuscated_hit_density": RISING,
}

_EXCLAMATIONS = byte_mask(rb"[!?]")


@dataclass(frozen=True)
class ToxicityModel:
    """A size-limited lexicon, the boosted trees trained on its features, and their calibration."""

    lexicon: Lexicon
    forest: Forest
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = extract_toxicity_features(
            texts, self.lexicon, np.full(len(texts), UNLABELLED)
        )
        return self.calibration(self.forest.margins(features))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    given_words: Sequence[str] = ABUSIVE_WORDS,
    boosting: BoostingConfig = BoostingConfig(),
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is toxic) on at most `max_examples` documents.

    Calibration is fitted on out-of-fold margins. If there are no toxic examples, every score
    is 0.
    """
    examples = deduplicate_examples(
        sample_labelled_examples(docs, labels, max_examples)
    )
    lexicon = fit_lexicon(examples, given_words)
    feature_column = apply_text_udf(
        docs.sparkSession,
        lambda texts, label: to_struct_array(
            **extract_toxicity_features(texts, lexicon, label.to_numpy())
        ),
        ", ".join(f"{name} double" for name in MONOTONE_CONSTRAINTS),
        "label",
    )
    features, targets = collect_features(examples, feature_column)

    margins = np.zeros(len(targets))
    for fold in range(CALIBRATION_FOLDS):
        is_holdout = np.arange(len(targets)) % CALIBRATION_FOLDS == fold
        train_features = {
            name: values[~is_holdout] for name, values in features.items()
        }
        forest = fit_forest(
            train_features, targets[~is_holdout], MONOTONE_CONSTRAINTS, boosting
        )
        margins[is_holdout] = forest.margins(features)[is_holdout]
    forest = fit_forest(features, targets, MONOTONE_CONSTRAINTS, boosting)
    return ToxicityModel(lexicon, forest, fit_calibration(margins, targets))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with each row's probability of being toxic.

    Null or empty texts are scored with all-zero features. Long texts are not truncated, and
    identical texts get identical scores. Empty input gives empty output.
    """
    return docs.withColumn("score", _score_texts(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs.filter(_score_texts(docs, model) < threshold)


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon, labels: np.ndarray
) -> Features:
    """Compute the features listed in `MONOTONE_CONSTRAINTS`.

    `labels` is used only to select which set of `Lexicon` levels applies to each text.
    """
    words, normalized_vocab, obfuscation_mask = tokenize_and_normalize(texts)
    levels = lexicon.levels_of(normalized_vocab)[words.ids, labels[words.owners]]
    is_hit = levels >= LIKELY
    is_obfuscated = obfuscation_mask[words.ids]
    is_pronoun = (lookup_word_indices(normalized_vocab, pa.array(SECOND_PERSON)) >= 0)[
        words.ids
    ]
    is_all_caps = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)[
        words.ids
    ]

    # Pad the positions between texts so that no window spans two texts.
    positions = np.arange(len(words.ids)) + BURST_WINDOW_WORDS * words.owners
    hits = positions[is_hit]
    hit_text_indices = words.owners[is_hit]
    is_targeted = (
        _count_between(
            positions[is_pronoun],
            hits - TARGET_WINDOW_WORDS,
            hits + TARGET_WINDOW_WORDS + 1,
        )
        > 0
    )
    max_burst = np.zeros(len(texts))
    np.maximum.at(
        max_burst,
        hit_text_indices,
        _count_between(hits, hits, hits + BURST_WINDOW_WORDS),
    )
    distinct_hit_texts = np.unique(hit_text_indices << 32 | words.ids[is_hit]) >> 32

    histograms = byte_histograms(texts)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(histograms @ CHARACTER_STARTS, 1)
    return {
        "certain_density": words.sums(levels >= CERTAIN) / n_words,
        "likely_density": words.sums(is_hit) / n_words,
        "weak_density": words.sums(levels >= WEAK) / n_words,
        "distinct_hits": np.bincount(distinct_hit_texts, minlength=len(texts)).astype(
            float
        ),
        "largest_burst": max_burst,
        "aimed_density": np.bincount(
            hit_text_indices[is_targeted], minlength=len(texts)
        )
        / n_words,
        "second_person_rate": words.sums(is_pronoun) / n_words,
        "capital_rate": histograms @ UPPERCASE / n_chars,
        "shouted_word_rate": words.sums(is_all_caps) / n_words,
        "punctuation_rate": histograms @ PUNCTUATION / n_chars,
        "exclamation_rate": histograms @ _EXCLAMATIONS / n_chars,
        "obfuscation_rate": words.sums(is_obfuscated) / n_words,
        "obfuscated_hit_density": words.sums(is_obfuscated & is_hit) / n_words,
    }


def _count_between(
    positions: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, stops) - np.searchsorted(positions, starts)


def _score_texts(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )
