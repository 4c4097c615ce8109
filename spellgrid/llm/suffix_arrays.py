"""In-memory suffix array construction and search."""

from __future__ import annotations

import numpy as np

from spellgrid.llm.vectors import is_run_start

# Sequences are compared one window at a time, so they need this many symbols of trailing padding.
PADDING = 64


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build a suffix array by prefix doubling, optionally stopping once ``depth`` symbols are sorted.

    Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    base = max(size, rank.max()) + 1
    order = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank[np.minimum(suffixes + prefix_length, size)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_start = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_start) + 1
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        prefix_length = 2 * prefix_length
        if depth is not None and prefix_length >= depth:
            break
    return order


def common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the LCP length of each suffix pair from two padded sequences, capped at ``limits``."""
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    offset = 0
    width = 8 if len(active) > 256 else PADDING
    while len(active):
        left_windows = _sliding_windows(left, width)[left_starts[active] + offset]
        mismatches = (
            left_windows
            != _sliding_windows(right, width)[right_starts[active] + offset]
        )
        n_matched = mismatches.argmax(axis=1)
        is_full_match = (n_matched == 0) & ~mismatches[:, 0]
        lengths[active] = offset + n_matched + width * is_full_match
        offset, width = offset + width, PADDING
        active = active[is_full_match & (limits[active] > offset)]
    return np.minimum(lengths, limits)


class SuffixIndex:
    """Vectorised binary search for many patterns in the suffix array of one sequence.

    Each pattern is a slice of the padded sequence ``queries``, given by ``starts`` and ``lengths``.
    The indexed sequence must end with a sentinel that does not occur in any pattern.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.order = build_suffix_array(symbols)
        self._symbols = np.pad(symbols, (0, PADDING))

    def longest_matches(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each pattern's longest matching prefix and the position of one match."""
        rank = self._rank(queries, starts, lengths, after_matches=False)
        lower, upper = (
            self.order.take(rank + offset, mode="clip") for offset in (-1, 0)
        )
        lower_lcp = common_prefix_lengths(
            self._symbols, lower, queries, starts, lengths
        )
        upper_lcp = common_prefix_lengths(
            self._symbols, upper, queries, starts, lengths
        )
        return np.maximum(lower_lcp, upper_lcp), np.where(
            lower_lcp > upper_lcp, lower, upper
        )

    def occurrences(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of ``order`` whose suffixes start with each pattern."""
        lower_bound = self._rank(queries, starts, lengths, after_matches=False)
        return lower_bound, self._rank(queries, starts, lengths, after_matches=True)

    def _rank(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_matches: bool,
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            query_starts = starts[active]
            query_lengths = lengths[active]
            suffixes = self.order[mid]
            lcp = common_prefix_lengths(
                self._symbols, suffixes, queries, query_starts, query_lengths
            )
            is_smaller = self._symbols[suffixes + lcp] < queries[query_starts + lcp]
            search_right = np.where(lcp == query_lengths, after_matches, is_smaller)
            low[active[search_right]] = mid[search_right] + 1
            high[active[~search_right]] = mid[~search_right]
        return low


def _sliding_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    shape = len(symbols) - width + 1, width
    return np.ndarray(shape, symbols.dtype, symbols, 0, symbols.strides * 2)
