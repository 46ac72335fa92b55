"""Encode texts to token ids using a tokenizer file from the `tokenizers` library.

Many tokenizers ignore case and whitespace, and encode each word and punctuation run independently.
For those, each worker caches token ids per word and calls the library only on cache misses, which
gives the same ids several times faster. Other tokenizers fall back to encoding full texts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crossfoot.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    flatten_list_array,
    release_memory,
    flatten_text_bytes,
    chunk_texts,
)
from crossfoot.llm.words import NOT_SPACE, byte_mask, split_words
from crossfoot.sources.shipping import ship_library

# Each entry takes about 60 bytes. A worker resets its cache once it exceeds this limit.
MAX_CACHED_WORDS = 2_000_000

_CHUNK_BYTES = 5 << 20
_LIBRARY_CALL_BYTES = 1 << 16
# Words made of these lowercase Latin, Greek and Cyrillic letters can go directly to the tokenizer's
# model. Skipping normalization and pre-tokenization makes this four times faster.
_PLAIN_LETTERS = "".join(
    re.findall("[a-zß-öø-ÿα-ωа-я]", "".join(map(chr, range(0x500))))
)
# Used to detect whether case, whitespace or adjacent words affect a tokenizer's output.
_PROBE_TEXT = (
    " The cat's  hat ,\t1 2\nof the\r\n\nΟΔΟΣ e \u0301x\x0b' s\x0c! ? 漢 字 "
    f"END. so, no!?) a.b x#$%&*;: {_PLAIN_LETTERS} "
)
_LOWERCASE_LETTERS = byte_mask(rb"[a-z]")
_TRAILING_PUNCTUATION = byte_mask(rb"[.,;:!?#$%&*]")
# Normalization composes some accents with a lowercase letter but not its uppercase, as in "ǰ".
_COMBINING_ACCENT_PATTERN = r"(?-i:[A-Z]\pM)"

EncodeFn = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, pa.ListArray]]
]


def make_batch_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> EncodeFn:
    """Build an executor-side function that yields row chunks with the token ids of their `text`.

    `end_id` is appended to each text; the tokenizer adds no special tokens. The tokenizer file is
    read on the driver and broadcast, so executors do not need a local copy.
    """
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                release_memory()
                yield batch[chunk], to_list_array(
                    ids_with_eos, offsets + np.arange(len(offsets))
                )

    return encode


def ids_checksum(spark: SparkSession, ids_col: str) -> Column:
    """Compute the CRC-32 of each list in `ids_col`, with each id as four little-endian bytes."""
    ship_library(spark)

    @F.arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_list_array(id_lists)
        ids_per_row = np.split(values.astype("<i4", copy=False), offsets[1:-1])
        return pa.array(map(zlib.crc32, ids_per_row), pa.int64())

    return compute_checksums(ids_col)


class _TokenCache:
    """A token id cache keyed by 128-bit word hash. Words evicted by a collision are re-encoded."""

    def __init__(self, max_words: int) -> None:
        self.slots = np.zeros(4 * max_words, np.int32)
        # Empty slots point to entry 0, a sentinel that matches no word.
        self.digests = array("q", [0, 0])
        self.bounds = array("i", [0, 0])
        self.ids = array("i")

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids for distinct `words`, encoding and caching any misses."""
        hashes = map(xxhash.xxh3_128_digest, np.asarray(words.cast(pa.large_binary())))
        digests = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        slots = digests[:, 0] % len(self.slots)
        entries = self.slots[slots]
        misses = np.flatnonzero(
            (np.reshape(self.digests, (-1, 2))[entries] != digests).any(1)
        )
        ids, offsets = flatten_list_array(encode(words.take(misses)))
        entries[misses] = len(self) + np.arange(len(misses))
        self.digests.frombytes(digests[misses].tobytes())
        self.bounds.frombytes((len(self.ids) + offsets[1:]).astype(np.int32).tobytes())
        self.ids.frombytes(ids.tobytes())
        self.slots[slots[misses]] = entries[misses]
        return to_list_array(np.asarray(self.ids), np.asarray(self.bounds)).take(
            entries
        )


class Encoder:
    """A tokenizer wrapper that caches token ids per word."""

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model_letters = {
            ord(letter): self._prepared(letter) for letter in _PLAIN_LETTERS
        }
        self.max_words = max_words
        self.memory = _TokenCache(max_words)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.delicate = "|".join(
            [
                _COMBINING_ACCENT_PATTERN,
                *(re.escape(token.content) for token in added_tokens),
            ]
        )
        probe = pa.array(
            [_PROBE_TEXT + " ".join(token.content for token in added_tokens)]
        )
        self.is_wordwise = self._by_words(probe).equals(self._ask(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return flatten_list_array(
            self._by_words(texts) if self.is_wordwise else self._ask(texts)
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        if len(self.memory) > self.max_words:
            self.memory = _TokenCache(self.max_words)
        words = split_words(self._simplified(texts), NOT_SPACE)
        vocabulary_ids = self.memory.ids_of(words.vocabulary, self._ask_about_words)
        ids, offsets = flatten_list_array(vocabulary_ids.take(words.ids))
        return to_list_array(ids, offsets[words.bounds])

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Lowercase texts and split off trailing punctuation, unless it could change their ids."""
        normalized = _separate_punctuation(pc.ascii_lower(texts))
        skip_normalization = pc.match_substring_regex(
            texts, self.delicate, ignore_case=True
        )
        return pc.if_else(skip_normalization, texts.cast(normalized.type), normalized)

    def _ask_about_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$"))
        plain = np.flatnonzero(is_plain)
        other = np.flatnonzero(~is_plain)
        ids = pa.concat_arrays(
            [self._ask_model(words.take(plain)), self._ask(words.take(other))]
        )
        return ids.take(np.argsort(np.concatenate([plain, other])))

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text with the full tokenizer pipeline."""
        encoded_chunks = [_to_id_lists([])]
        for chunk in chunk_texts(texts, _LIBRARY_CALL_BYTES):
            batch = np.asarray(texts[chunk]).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_chunks.append(
                _to_id_lists([encoding.ids for encoding in encodings])
            )
        return pa.concat_arrays(encoded_chunks)

    def _ask_model(self, words: pa.Array) -> pa.ListArray:
        """Encode words made of `_PLAIN_LETTERS` directly with the tokenizer's model."""
        normalized = (word.translate(self.model_letters) for word in np.asarray(words))
        tokenized = map(self.tokenizer.model.tokenize, normalized)
        return _to_id_lists([[token.id for token in tokens] for tokens in tokenized])

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter


def _to_id_lists(id_lists: list[list[int]]) -> pa.ListArray:
    ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
    return to_list_array(ids, sizes_to_offsets([*map(len, id_lists)]))


def _separate_punctuation(texts: pa.Array) -> pa.LargeStringArray:
    """Insert a space wherever trailing punctuation directly follows a lowercase letter."""
    data, offsets = flatten_text_bytes(texts)
    is_punct = np.frombuffer(
        data.tobytes().translate(_TRAILING_PUNCTUATION.tobytes()), bool
    )
    punct_positions = 1 + np.flatnonzero(is_punct[1:])
    insert_at = punct_positions[_LOWERCASE_LETTERS[data[punct_positions - 1]]]
    buffers = offsets + np.searchsorted(insert_at, offsets), np.insert(
        data, insert_at, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the worker's encoder, cached across tasks.

    Tokenizer parallelism is disabled by default because each task has only one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
