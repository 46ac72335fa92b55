"""Toxicity lexicon built from English seed words and words in any language learned from labels."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.batches import to_list_array, apply_text_udf
from crossfoot.llm.words import (
    ALPHANUMERIC,
    Words,
    byte_mask,
    lookup_word_indices,
    split_words,
)

# Common English insults and swear words.
ABUSIVE_WORDS = tuple("""
    arsehole asshole bastard bitch bullshit clown cretin dickhead disgusting dumb dumbass fool
    freak fuck fucker fucking idiot idiotic idiots imbecile jerk loser losers moron moronic morons
    pathetic prick scum scumbag shit slut stupid trash twat ugly wanker whore worthless
    """.split())

WEAK, LIKELY, CERTAIN = 1, 2, 3
# Minimum log-likelihood ratio against the base rate for each of the levels above.
EVIDENCE_THRESHOLDS = (3.5, 7.0, 14.0)
MIN_TOXIC_SHARE = 0.6
MAX_LEARNED_WORDS = 20_000
# Column of `Lexicon.levels` for unlabelled texts. Training texts use their label, 0 or 1.
UNLABELLED = 2

_WORD_BYTES = ALPHANUMERIC | byte_mask(rb"[@$*]")
_EDGE_PUNCTUATION = "@$*¡¿«»‘’“”„…"
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$*]",
        r"[013457@$*]\pL",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Words and their toxicity levels for clean training, toxic training and unlabelled texts.

    Training texts use leave-one-out levels. Otherwise a text's rare words would leak its label,
    and the model would overfit to the lexicon.
    """

    words: pa.Array
    levels: np.ndarray

    def levels_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the three levels of each normalized token, or zeros for unknown tokens."""
        indices = lookup_word_indices(tokens, self.words)
        token_levels = np.zeros((len(indices), 3), np.int8)
        token_levels[indices >= 0] = self.levels[indices[indices >= 0]]
        return token_levels


def tokenize_and_normalize(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words, their normalized vocabulary and a mask of its obfuscated entries."""
    words = split_words(texts, _WORD_BYTES)
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _EDGE_PUNCTUATION)).cast(
        pa.string()
    )
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", token.translate(_LEETSPEAK_TABLE))
        for token in normalized.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        normalized, is_obfuscated, pa.array(deobfuscated, pa.string())
    )
    return words, normalized, is_obfuscated.to_numpy(zero_copy_only=False)


def fit_lexicon(
    examples: DataFrame, seed_words: Sequence[str] = ABUSIVE_WORDS
) -> Lexicon:
    """Extend `seed_words` with up to `MAX_LEARNED_WORDS` words most associated with label 1."""
    num_toxic, num_texts = examples.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    base_rate = (num_toxic + 0.5) / (num_texts + 1)
    tokens = apply_text_udf(
        examples.sparkSession, _extract_normalized_words, "array<string>"
    )
    word_counts = (
        examples.select("label", F.explode(F.array_distinct(tokens)).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    llr_columns = {
        "in_clean": _log_likelihood_ratio(
            toxic_count, F.greatest(clean_count - 1, F.lit(0)), base_rate
        ),
        "in_toxic": _log_likelihood_ratio(toxic_count - 1, clean_count, base_rate),
        "in_unlabelled": _log_likelihood_ratio(toxic_count, clean_count, base_rate),
    }
    learned_words = (
        word_counts.filter((toxic_count > 1) & (F.col("word") != ""))
        .withColumns(llr_columns)
        .filter(F.col("in_clean") >= EVIDENCE_THRESHOLDS[0])
        .orderBy(F.desc("in_unlabelled"), "word")
        .limit(MAX_LEARNED_WORDS)
        .toArrow()
    )
    llr_scores = np.column_stack(
        [learned_words[name].to_numpy() for name in llr_columns]
    )
    levels = np.vstack(
        [
            np.full((len(seed_words), 3), CERTAIN),
            np.digitize(llr_scores, EVIDENCE_THRESHOLDS),
        ]
    )
    words = pa.array(
        [*map(str.lower, seed_words), *learned_words["word"].to_pylist()], pa.string()
    )
    return Lexicon(words, levels.astype(np.int8))


def _extract_normalized_words(texts: pa.Array) -> pa.ListArray:
    words, normalized, _ = tokenize_and_normalize(texts)
    row_word_keys = np.unique(words.owners << 32 | words.ids)
    offsets = np.searchsorted(row_word_keys, np.arange(len(texts) + 1) << 32)
    return to_list_array(normalized.take(row_word_keys & 0xFFFFFFFF), offsets)


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a word's observed toxic rate against the base rate."""
    toxic_rate = F.try_divide(toxic_count, toxic_count + clean_count)
    toxic_term = toxic_count * F.log(toxic_rate / base_rate)
    clean_term = F.when(
        clean_count > 0, clean_count * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0.0)
    return F.when(
        (toxic_count > 1) & (toxic_rate >= MIN_TOXIC_SHARE), toxic_term + clean_term
    ).otherwise(0.0)
