"""Benchmark decontamination using suffix arrays of the training text.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. Words are compared by value, not
by hash, after lowercasing A to Z and removing ASCII punctuation. The corpus is not shuffled.

The benchmark is broadcast in size-limited blocks. Most benchmarks fit in one block; each
additional block requires another pass over the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.batches import (
    to_list_array,
    to_struct_array,
    chunk_by_size,
    apply_text_udf,
    concat_ranges,
    chunk_texts,
    unique_column_name,
    sanitize_text,
)
from crossfoot.llm.shingles import text_digest
from crossfoot.llm.suffix_array import SEPARATOR, SuffixArray
from crossfoot.llm.words import Words, lookup_word_indices, split_lowercase_words
from crossfoot.operators.joins import lookup
from crossfoot.sources.scratch import materialize_parquet
from crossfoot.sources.shipping import ship_library

_NO_WORD_ID = -1
_OCCURRENCE_BATCH_SIZE = 1 << 20
_MATCH_SCHEMA = "struct<doc_word: long, length: long, item_id: string, item_word: long>"


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds and size limits that bound task memory.

    A match must span at least `window_words` words, or the entire item if it is shorter. A
    document is contaminated if matches cover at least `min_percent` of its words.
    """

    window_words: int = 13
    min_percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Tokenized benchmark items that are broadcast together."""

    item_ids: pa.Array
    words: Words


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Measure overlap with `benchmark` (`item_id`, `text`), adding or overwriting these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match
    - `matches`: maximal exact matches, each with its `length`, string `item_id` and zero-based
      start positions (`doc_word`, `item_word`), sorted by position in the document
    - `item_ids`: the distinct non-null IDs of the matched items, sorted as strings
    - `contaminated`: whether coverage reaches `min_percent` (inclusive)

    Null or empty texts and items have no words and never match. Matches never cross document or
    item boundaries, and long texts are not truncated. Duplicate rows get identical results, and
    empty input produces empty output. With an empty benchmark, no document is contaminated.
    """
    df, n_words, matches, temp_cols = _find_matches(docs, benchmark, config)
    matches_df = df.withColumns({"n_words": n_words, "matches": matches}).drop(
        *temp_cols
    )
    return matches_df.withColumn(
        "n_hit", _count_covered_words(F.col("matches"))
    ).withColumns(
        {
            "item_ids": F.sort_array(
                F.array_distinct(F.array_compact("matches.item_id"))
            ),
            "contaminated": _is_contaminated(F.col("n_hit"), F.col("n_words"), config),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `measure_contamination` would flag, leaving the rest unchanged."""
    df, n_words, matches, temp_cols = _find_matches(docs, benchmark, config)
    return df.filter(
        ~_is_contaminated(_count_covered_words(matches), n_words, config)
    ).drop(*temp_cols)


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find the longest match for each item suffix (`item_id`, `item_word`), with no minimum length.

    Returns the match `length` and the location of one occurrence (`doc_id`, `doc_word`). Suffixes
    whose first word does not occur in the corpus are omitted.
    """
    ship_library(docs.sparkSession)
    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text())

    def search_block(block: Broadcast) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in chunk_texts(batch["text"], config.shard_bytes):
                    yield _ShardMatcher(batch["text"][shard], block.value).longest(
                        batch["doc_id"][shard]
                    )

        matches_df = texts_df.mapInArrow(
            search_shards,
            "item_id string, item_word long, length long, doc_id long, doc_word long",
        )
        return materialize_parquet(_get_longest_per_suffix(matches_df))

    match_dfs = [
        search_block(_broadcast_block(items_df))
        for items_df in _partition_benchmark(benchmark, config.block_bytes)
    ]
    return _get_longest_per_suffix(reduce(DataFrame.union, match_dfs))


class _ShardMatcher:
    """Searches a shard's suffix array for benchmark items encoded with the shard's vocabulary."""

    def __init__(self, texts: pa.Array, block: _BenchmarkBlock) -> None:
        self.block = block
        self.words = split_lowercase_words(texts)
        self.symbols, self.doc_starts = _concat_with_separator(
            self.words.ids + 1, self.words, SEPARATOR
        )
        self.index = SuffixArray(self.symbols, depth=block.words.counts.max(initial=0))
        vocab_indices = lookup_word_indices(
            block.words.vocabulary, self.words.vocabulary
        )
        item_symbols = np.where(vocab_indices < 0, _NO_WORD_ID, vocab_indices + 1)[
            block.words.ids
        ]
        self.test, self.item_starts = _concat_with_separator(
            item_symbols, block.words, _NO_WORD_ID
        )

    def longest(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Return the longest match in this shard for each benchmark suffix."""
        lengths, positions = np.zeros((2, len(self.test)), np.int64)
        for length, suffixes, starts, _ in self.index.search(self.test):
            lengths[suffixes], positions[suffixes] = length, self.index.order[starts]
        suffixes = np.flatnonzero(lengths)
        item_indices, item_words = _locate_positions(suffixes, self.item_starts)
        doc_indices, doc_words = _locate_positions(positions[suffixes], self.doc_starts)
        return pa.record_batch(
            {
                "item_id": self.block.item_ids.take(item_indices),
                "item_word": item_words,
                "length": lengths[suffixes],
                "doc_id": doc_ids.take(doc_indices),
                "doc_word": doc_words,
            }
        )

    def matches(self, window_words: int) -> pa.StructArray:
        """Return the word count and maximal matches for each document."""
        seeds = np.hstack(
            [np.zeros((3, 0), np.int64), *self._match_starts(window_words)]
        )
        positions, suffixes, lengths = seeds[:, np.argsort(seeds[0])]
        active = np.arange(len(positions))
        while len(active):
            active_lengths = lengths[active]
            can_extend = (
                self.symbols[positions[active] + active_lengths]
                == self.test[suffixes[active] + active_lengths]
            )
            active = active[can_extend]
            lengths[active] += 1
        item_indices, item_words = _locate_positions(suffixes, self.item_starts)
        matches = to_struct_array(
            doc_word=_locate_positions(positions, self.doc_starts)[1],
            length=lengths,
            item_id=self.block.item_ids.take(item_indices),
            item_word=item_words,
        )
        offsets = np.searchsorted(positions, self.doc_starts)
        return to_struct_array(
            n_words=self.words.counts, matches=to_list_array(matches, offsets)
        )

    def _match_starts(self, window_words: int) -> Iterator[np.ndarray]:
        """Yield the shard positions, item suffixes and lengths of windows that start a match."""
        items = self.block.words
        window_lengths = np.minimum(
            items.remaining, window_words
        ) * items.window_starts(window_words)
        window_lengths, _ = _concat_with_separator(window_lengths, items, 0)
        for length, suffixes, starts, stops in self.index.search(self.test):
            is_full_window = window_lengths[suffixes] == length
            suffixes, starts, sizes = (
                suffixes[is_full_window],
                starts[is_full_window],
                (stops - starts)[is_full_window],
            )
            for chunk in chunk_by_size(sizes, _OCCURRENCE_BATCH_SIZE):
                positions = self.index.order[concat_ranges(starts[chunk], sizes[chunk])]
                item_positions = suffixes[chunk].repeat(sizes[chunk])
                is_match_start = (
                    self.symbols[positions - 1] != self.test[item_positions - 1]
                )
                yield np.stack(
                    [positions, item_positions, np.full_like(positions, length)]
                )[:, is_match_start]


def _concat_with_separator(
    values: np.ndarray, words: Words, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert `separator` after each text's per-word values and return the array and its offsets."""
    return np.insert(values, words.bounds[1:], separator), words.bounds + np.arange(
        len(words.bounds)
    )


def _locate_positions(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map positions in `_concat_with_separator` output to text indices and word offsets."""
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    return text_indices, positions - offsets[text_indices]


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks of up to roughly `block_bytes`."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text()
    ).distinct()
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items_df.filter(block_id == i) for i in range(n_blocks)]


def _broadcast_block(items_df: DataFrame) -> Broadcast:
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    return items_df.sparkSession.sparkContext.broadcast(
        _BenchmarkBlock(item_ids, split_lowercase_words(texts))
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, Column, Column, list[str]]:
    """Return the DataFrame, its word counts and sorted matches, and temporary columns to drop."""

    def search_block(items_df: DataFrame) -> Column:
        block = _broadcast_block(items_df)
        return apply_text_udf(
            docs.sparkSession,
            lambda texts: _ShardMatcher(texts, block.value).matches(
                config.window_words
            ),
            f"n_words long, matches array<{_MATCH_SCHEMA}>",
            chunk_bytes=config.shard_bytes,
        )

    first_block, *extra_blocks = _partition_benchmark(benchmark, config.block_bytes)
    first_result = search_block(first_block)
    matches, temp_cols = first_result["matches"], []
    if extra_blocks:
        digest_col, extra_matches_col = temp_cols = [
            unique_column_name(docs, name) for name in ("digest", "more_matches")
        ]
        digest = text_digest().alias(digest_col)
        match_dfs = [
            materialize_parquet(
                docs.select(
                    digest,
                    F.explode(search_block(items_df)["matches"]).alias(
                        extra_matches_col
                    ),
                ).distinct()
            )
            for items_df in extra_blocks
        ]
        grouped = reduce(DataFrame.union, match_dfs).groupBy(digest_col)
        extra_matches_df = grouped.agg(
            F.collect_list(extra_matches_col).alias(extra_matches_col)
        )
        docs = lookup(docs.select("*", digest), extra_matches_df, [digest_col])
        matches = F.concat(matches, F.coalesce(extra_matches_col, F.array()))
    return docs, first_result["n_words"], F.sort_array(matches), temp_cols


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start position."""

    def merge_match(acc: Column, match: Column) -> Column:
        stop = F.greatest(acc["stop"], match["doc_word"] + match["length"])
        n_new_words = stop - F.greatest(acc["stop"], match["doc_word"])
        return F.struct(stop.alias("stop"), (acc["words"] + n_new_words).alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("stop"), zero.alias("words")), merge_match
    )["words"]


def _is_contaminated(n_hit: Column, n_words: Column, config: OverlapConfig) -> Column:
    return (n_hit > 0) & (100 * n_hit >= config.min_percent * n_words)


def _get_longest_per_suffix(matches_df: DataFrame) -> DataFrame:
    longest_match = F.max(F.struct("length", "doc_id", "doc_word")).alias("best")
    suffix_keys = ("item_id", "item_word")
    return (
        matches_df.groupBy(*suffix_keys)
        .agg(longest_match)
        .select(*suffix_keys, "best.*")
    )
