"""Small NumPy idioms that the operators' tasks share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers that spreads every bit (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Extend the hashes of sequences by one more element each."""
    return mix64(earlier * np.uint64(0x9E3779B97F4A7C15) + later)


def seeded_keys(seed: int, count: int) -> np.ndarray:
    """Odd pseudo-random 64-bit keys that do not depend on the version of NumPy."""
    seeds = np.full(count, seed % 2**64, np.uint64)
    return combine_hashes(seeds, np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(
        1
    )


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of the given lengths start when laid end to end, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length``."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_segments(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the piece that holds each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative 64-bit keys in ascending order, and the position that each came from.

    Sorting values is several times faster than ``argsort``, so each key carries its position in
    its low bits. Keys too wide for that are ordered by their high bits, which leaves the few that
    agree in those to a merge sort. Equal keys keep their order.
    """
    if not len(keys):
        return keys, np.empty(0, np.int64)
    least, bits = keys.min(), len(keys).bit_length()
    lost = max(int(keys.max() - least).bit_length() + bits - 64, 0)
    tagged = (keys - least).view(np.uint64)
    tagged >>= lost
    tagged <<= bits
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    order = (tagged & ((1 << bits) - 1)).view(np.int64)
    if not lost:
        tagged >>= bits
        tagged += int(least)
        return tagged.view(keys.dtype), order
    ascending = keys.take(order)
    if len(falls := np.flatnonzero(ascending[1:] < ascending[:-1])):
        tagged >>= bits
        tied = np.unique(tagged[falls])
        starts = np.searchsorted(tagged, tied)
        places = concat_ranges(
            starts, np.searchsorted(tagged, tied, side="right") - starts
        )
        mended = places[np.argsort(ascending[places], kind="stable")]
        ascending[places], order[places] = ascending[mended], order[mended]
    return ascending, order


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit`` or hold a single element."""
    offsets, start = offsets_of(weights), 0
    while start < len(weights):
        stop = max(int(find_segments(offsets, offsets[start] + limit)), start + 1)
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that overlapping or touching spans cover, in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > stops[:-1]
    return starts[gaps[:-1]], stops[gaps[1:]]
