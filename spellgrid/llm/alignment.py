"""Vectorised edit distance threshold checks for batches of sequence pairs."""

from __future__ import annotations

import numpy as np

from spellgrid.llm.vectors import (
    is_run_start,
    segment_ids,
    slice_by_weight,
    concat_ranges,
)

_INF_DISTANCE = 1 << 29
_CELLS_PER_BATCH = 1 << 18
_INITIAL_SLACK = 4


def within_edit_distance(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's edit distance is at most ``max_edits``. The result is exact.

    ``starts`` and ``lengths`` have one row per pair, and locate its two sequences in ``symbols``.
    A narrow band confirms most matches. The band is then widened until it covers every alignment
    path that could be within the limit, but only for pairs with enough symbols in common.
    """
    length_order = np.argsort(lengths, axis=1)
    starts, lengths = (
        np.take_along_axis(x, length_order, axis=1) for x in (starts, lengths)
    )
    max_slack = (max_edits - (lengths[:, 1] - lengths[:, 0])) // 2
    is_match = np.zeros(len(max_edits), bool)
    candidates = np.flatnonzero(
        lengths[:, 1] - _count_common_symbols(symbols, starts, lengths) <= max_edits
    )
    slack_limit = _INITIAL_SLACK
    while len(candidates):
        slack = np.minimum(max_slack[candidates], slack_limit)
        distances = banded_edit_distances(
            symbols, starts[candidates], lengths[candidates], slack
        )
        is_match[candidates] = distances <= max_edits[candidates]
        candidates = candidates[
            ~is_match[candidates] & (max_slack[candidates] > slack_limit)
        ]
        slack_limit *= 8
    return is_match


def banded_edit_distances(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, slack: np.ndarray
) -> np.ndarray:
    """Compute edit distances in a band extending at least ``slack`` past both DP matrix corners.

    Each pair's shorter sequence must come first. Pairs with similar band widths are batched.
    """
    widths = lengths[:, 1] - lengths[:, 0] + 2 * slack + 1
    padding = int(widths.max())
    width_buckets = np.frexp(widths)[1]
    padded = np.pad(symbols, padding)
    distances = np.empty(len(slack), np.int64)
    longest_first = np.argsort(-lengths[:, 0])
    for bucket in np.unique(width_buckets):
        bucket_pairs = longest_first[width_buckets[longest_first] == bucket]
        for batch_slice in slice_by_weight(widths[bucket_pairs], _CELLS_PER_BATCH):
            pairs = bucket_pairs[batch_slice]
            batch_args = starts[pairs] + padding, lengths[pairs], slack[pairs]
            distances[pairs] = _align_batch(padded, *batch_args, widths[pairs].max())
    return distances


def _align_batch(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    slack: np.ndarray,
    width: int,
) -> np.ndarray:
    # Each cell stores its distance minus its column index, so insertions become a running minimum.
    band = np.where(
        np.arange(width) < slack[:, None], _INF_DISTANCE, -slack[:, None]
    ).astype(np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, width)
    left_starts = starts[:, :1]
    right_starts = starts[:, 1] - slack
    active_counts = np.searchsorted(-lengths[:, 0], -np.arange(lengths[0, 0]))
    for row, count in enumerate(active_counts.tolist()):
        prev_row = band[:count]
        cells = prev_row + (
            windows[right_starts[:count] + row] != symbols[left_starts[:count] + row]
        )
        np.minimum(cells[:, :-1], prev_row[:, 1:] + 2, out=cells[:, :-1])
        np.minimum.accumulate(cells, axis=1, out=prev_row)
    end_cols = lengths[:, 1] - lengths[:, 0] + slack
    return band[np.arange(len(band)), end_cols] + end_cols


def _count_common_symbols(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count the symbols each pair shares regardless of order (multiset intersection size)."""
    alphabet_size = int(symbols.max(initial=0)) + 1
    sequence_ids = segment_ids(lengths.ravel())
    flat_symbols = symbols[concat_ranges(starts.ravel(), lengths.ravel())]
    packed_keys = np.sort(
        ((sequence_ids >> 1) * alphabet_size + flat_symbols) << 1 | sequence_ids & 1
    )
    run_starts = np.flatnonzero(is_run_start(packed_keys >> 1))
    right_counts = np.add.reduceat(packed_keys & 1, run_starts)
    common_counts = np.minimum(
        right_counts, np.diff(run_starts, append=len(packed_keys)) - right_counts
    )
    return np.bincount(
        (packed_keys[run_starts] >> 1) // alphabet_size, common_counts, len(starts)
    )
