"""Vectorized tokenization of text batches, without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crossfoot.llm.batches import sizes_to_offsets, segment_sums, flatten_text_bytes

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_mask(pattern: bytes) -> np.ndarray:
    """Return a mask marking which of the 256 byte values match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = byte_mask(rb"[^\x20\x09-\x0D]")
# Treat all non-ASCII bytes as letters so that multi-byte characters are never split.
ALPHANUMERIC = byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
PUNCTUATION = NOT_SPACE & ~ALPHANUMERIC
UPPERCASE = byte_mask(rb"[A-Z]")
CHARACTER_STARTS = byte_mask(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded as `ids` into `vocabulary`.

    The words of text `i` are at positions `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return segment_sums(values, self.bounds)

    def window_starts(self, size: int) -> np.ndarray:
        """Return a mask of words that start a `size`-word window. A shorter text is one window."""
        return (self.remaining >= size) | (self.remaining == self.counts[self.owners])

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash and the text index of each n-gram of `size` words."""
        num_words = len(self.ids)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        ngram_hashes = np.zeros(num_words, np.uint64)
        for offset in range(size):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes += padded[offset : offset + num_words] * (
                self.remaining > offset
            )
        is_start = self.window_starts(size)
        return ngram_hashes[is_start], self.owners[is_start]


def split_words(texts: pa.Array, class_table: np.ndarray) -> Words:
    """Tokenize texts into maximal runs of bytes of the same class.

    `class_table` maps each byte value to a class. Class 0 marks delimiters.
    """
    data, text_offsets = flatten_text_bytes(texts)
    classes = np.frombuffer(
        data.tobytes().translate(class_table.astype(np.uint8).tobytes()), np.uint8
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    encoded_words = pa.LargeStringArray.from_buffers(
        len(word_runs),
        pa.py_buffer(sizes_to_offsets(boundaries[word_runs + 1] - starts)),
        pa.py_buffer(data[classes > 0]),
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return Words(encoded_words.dictionary, encoded_words.indices.to_numpy(), bounds)


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and tokenize into runs of digits, letters and non-ASCII characters."""
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs from two arrays of 31-bit ids as 0-based codes, in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def byte_histograms(texts: pa.Array) -> np.ndarray:
    """Count each byte value per text. Multiply by a `byte_mask` to count a character class."""
    data, offsets = flatten_text_bytes(texts)
    flat_bins = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets))
    flat_bins += data
    return np.bincount(flat_bins, minlength=256 * len(texts)).reshape(-1, 256)
