"""A word-level suffix array for one shard of training text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from crossfoot.llm.batches import is_run_start

SEPARATOR = 0


class SuffixArray:
    """The suffixes of `symbols`, sorted by at least their first `depth` symbols.

    Symbols must be positive, except for the `SEPARATOR` after every document, including the last.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.symbols = symbols
        self.order = _sort_suffixes(symbols, depth)

    def search(
        self, query: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search all suffixes of `query` at once, extending matches one symbol at a time.

        For each match length starting at 1, yield the length, the query suffixes that still match,
        and the start and stop of their match ranges in `order`. Negative symbols never match.
        `query` must end with one and contain at most `depth` consecutive non-negative symbols.
        """
        suffixes = np.arange(len(query))
        starts = np.zeros_like(suffixes)
        stops = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            targets = query[suffixes + length]
            starts = self._first_from(targets, length, starts, stops)
            stops = self._first_from(targets + 1, length, starts, stops)
            has_match = starts < stops
            suffixes = suffixes[has_match]
            starts = starts[has_match]
            stops = stops[has_match]
            length += 1
            yield length, suffixes, starts, stops

    def _first_from(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each range's lower bound: the first suffix whose symbol at `offset` is >= target."""
        low, high = low.copy(), high.copy()
        while len(active_ranges := np.flatnonzero(low < high)):
            mid = (low[active_ranges] + high[active_ranges]) // 2
            is_below = self.symbols[self.order[mid] + offset] < targets[active_ranges]
            low[active_ranges[is_below]] = mid[is_below] + 1
            high[active_ranges[~is_below]] = mid[~is_below]
        return low


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    ranks = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    prefix_length = 1
    while len(tied) and prefix_length < max(depth, 2):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        is_group_start = is_run_start(keys[sort_indices])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order
