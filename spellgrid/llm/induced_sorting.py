"""Build a shard's suffix and longest common prefix (LCP) arrays by external induced sorting.

A suffix is *S-type* if it sorts before the next one and *L-type* otherwise; an S-type suffix after
an L-type one is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, one ascending scan of a
priority queue sorts the L-type suffixes and one descending scan sorts the S-type suffixes. The LMS
suffixes are sorted by ranking the substrings between them and recursing on the text of ranks.

Every array that grows with the shard is memory-mapped and processed in batches, so memory usage
is independent of shard size. Queues are read and written sequentially; the text also needs random
access, so sorting is fastest when it fits in the page cache.

See Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction",
2011, and Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory", 2013.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

from spellgrid.llm.suffix_arrays import (
    PADDING,
    common_prefix_lengths,
    build_suffix_array,
)
from spellgrid.llm.vectors import is_run_start

MAX_DEPTH = np.iinfo(np.int16).max - 1

# Sorted suffixes, and the LCP length of each with its predecessor.
Batch = tuple[np.ndarray, np.ndarray]

_UNKNOWN = -1
_BATCH_ITEMS = 1 << 16


@dataclass(frozen=True)
class ArraySpiller:
    """Spills arrays longer than ``memory_items`` to anonymous temp files, freed with the task."""

    folder: str
    memory_items: int = 1 << 20

    @property
    def batch_items(self) -> int:
        return min(self.memory_items, _BATCH_ITEMS)

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if size <= self.memory_items:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def concatenate(self, chunks: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
        """Concatenate the corresponding arrays of all chunks into memory-mapped arrays."""
        with ExitStack() as stack:
            files = []
            for chunk in chunks:
                files = files or [
                    stack.enter_context(tempfile.TemporaryFile(dir=self.folder))
                    for _ in chunk
                ]
                for file, array in zip(files, chunk):
                    file.write(array.tobytes())
            return [
                np.asarray(np.memmap(f, a.dtype, "r+")) for f, a in zip(files, chunk)
            ]

    def batches(self, size: int) -> list[slice]:
        step = self.batch_items
        return [slice(start, min(start + step, size)) for start in range(0, size, step)]


def sorted_suffixes(
    symbols: np.ndarray, alphabet: int, depth: int, spill: ArraySpiller
) -> Iterator[Batch]:
    """Yield all suffixes sorted by their first ``depth`` symbols, with LCPs capped at ``depth``.

    ``symbols`` must be less than ``alphabet`` and be followed by ``PADDING``, which is not sorted.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 1 to {MAX_DEPTH}")
    if len(symbols) > PADDING:
        text = _LevelText(symbols, alphabet, depth, spill)
        yield from _induced_sort(text, _sort_lms_suffixes(text), with_prefixes=True)


class _LevelText:
    """The symbols, suffix types and per-symbol type counts for one recursion level.

    In attribute names, ``small``, ``large`` and ``valley`` mean S-type, L-type and LMS.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet: int, depth: int, spill: ArraySpiller
    ) -> None:
        self.symbols = symbols
        self.depth = depth
        self.spill = spill
        self.size = size = len(symbols) - PADDING
        self.index = np.int32 if size < 2**31 - PADDING else np.int64
        self.is_small = spill.zeros(size, bool)
        for batch in reversed(spill.batches(size - 1)):
            current = symbols[batch]
            following = symbols[1:][batch]
            run_ends = np.flatnonzero(current != following)
            types = np.append(
                (current < following)[run_ends], self.is_small[batch.stop]
            )
            self.is_small[batch] = types.repeat(
                np.diff(run_ends, prepend=-1, append=len(current) - 1)
            )

        counts = [spill.zeros(alphabet, np.int64) for _ in range(3)]
        self.n_large, self.n_small, self.n_valleys = counts
        lms_positions = spill.zeros(size // 2 + 1, self.index)
        self.valley_count = 0
        for batch in spill.batches(size):
            current = symbols[batch].astype(np.intp)
            is_s_type = self.is_small[batch]
            is_lms = is_s_type & ~np.append(
                self.is_small[max(batch.start - 1, 0)], is_s_type[:-1]
            )
            for count, type_mask in zip(counts, (~is_s_type, is_s_type, is_lms)):
                np.add.at(count, current, type_mask.astype(np.int64))
            batch_lms = np.flatnonzero(is_lms) + batch.start
            lms_positions[self.valley_count : self.valley_count + len(batch_lms)] = (
                batch_lms
            )
            self.valley_count += len(batch_lms)
        lms_positions[self.valley_count] = size
        self.valleys = lms_positions[: self.valley_count + 1]

    def shared(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        return _shared(self.symbols, left, right, limit)


def _shared(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    limits = np.minimum(len(symbols) - PADDING - np.maximum(left, right), limit)
    return common_prefix_lengths(symbols, left, symbols, right, limits)


class _SuffixQueue:
    """A disk-backed priority queue of (suffix, LCP) tuples.

    Tuples are popped in order of their first symbol; on ties, induced tuples precede seeds, each
    in FIFO order. The number of tuples per symbol is known in advance, so each symbol appends to
    its own bucket, and popping reads the file sequentially.
    """

    def __init__(self, text: _LevelText, descending: bool) -> None:
        self._text, spill = text, text.spill
        induced_counts, seed_counts = (
            (text.n_small, text.n_large)
            if descending
            else (text.n_large, text.n_valleys)
        )
        self._starts, self._induced_ends, self._seed_ends = (
            spill.zeros(len(induced_counts), np.int64) for _ in range(3)
        )
        self._size = 0
        direction = slice(None, None, -1 if descending else 1)
        for batch in spill.batches(len(induced_counts)):
            sizes = induced_counts[direction][batch] + seed_counts[direction][batch]
            starts = self._size + np.cumsum(sizes) - sizes
            self._starts[direction][batch] = self._induced_ends[direction][batch] = (
                starts
            )
            self._seed_ends[direction][batch] = (
                starts + induced_counts[direction][batch]
            )
            self._size += int(sizes.sum())
        # Suffix positions are stored 1-based so that zero marks an empty slot.
        self._suffixes = spill.zeros(self._size, text.index)
        self._shared = spill.zeros(self._size + 1, np.int16)
        self._head, self._lookahead = 0, 1

    def __bool__(self) -> bool:
        return self._head < self._size

    def push(
        self, suffixes: np.ndarray, lcp: np.ndarray | None, seeds: bool = False
    ) -> None:
        """Append tuples already grouped by first symbol; each group's first LCP is unknown."""
        ends = self._seed_ends if seeds else self._induced_ends
        symbols = self._text.symbols[suffixes]
        run_starts = is_run_start(symbols).nonzero()[0]
        sizes = np.diff(run_starts, append=len(symbols))
        buckets = symbols[run_starts]
        slots = (ends[buckets] - run_starts).repeat(sizes) + np.arange(len(symbols))
        ends[buckets] += sizes
        self._suffixes[slots] = suffixes + 1
        if lcp is not None:
            lcp[run_starts] = _UNKNOWN
            self._shared[slots] = lcp

    def pop(self) -> Batch:
        """Pop the next batch, stopping at the first empty slot so no later push can precede it."""
        if not self._suffixes[self._head]:
            self._push_repeats()
        window = self._suffixes[self._head : self._head + self._lookahead]
        gap = int(window.argmin())
        count = len(window) if window[gap] else gap
        suffixes = window[:count].astype(np.intp) - 1
        lcp = self._shared[self._head : self._head + count]
        if len(unknown := (lcp == _UNKNOWN).nonzero()[0]):
            previous = self._suffixes[np.maximum(unknown + self._head - 1, 0)] - 1
            lcp[unknown] = self._text.shared(
                previous, suffixes[unknown], self._text.depth
            )
        self._head += count
        self._lookahead = min(4 * count + 1024, self._text.spill.batch_items)
        return suffixes, lcp

    def backwards(self) -> Iterator[Batch]:
        """Yield all tuples in reverse order, with LCPs relative to that order."""
        for batch in reversed(self._text.spill.batches(self._size)):
            yield self._suffixes[batch][::-1].astype(np.intp) - 1, self._shared[1:][
                batch
            ][::-1]

    def _push_repeats(self) -> None:
        """Induce the suffixes within runs of the current symbol, several positions at a time."""
        symbols = self._text.symbols
        batch_items = self._text.spill.batch_items
        symbol = symbols[self._suffixes[self._head - 1] - 1]
        cursor = self._starts[symbol]
        end = self._head
        steps = 4
        while cursor < end:
            sources = self._suffixes[cursor : min(cursor + batch_items, end)] - 1
            cursor += len(sources)
            steps = min(4 * steps, batch_items // len(sources)) if cursor == end else 1
            candidates = sources - np.arange(1, steps + 1)[:, None]
            is_match = (candidates >= 0) & (
                symbols.take(candidates, mode="clip") == symbol
            )
            in_run = np.logical_and.accumulate(is_match)
            induced = candidates[in_run]
            self._suffixes[end : end + len(induced)] = induced + 1
            self._shared[end : end + len(induced)] = _UNKNOWN
            end += len(induced)
            cursor += len(induced) - np.count_nonzero(in_run[-1])


def _induced_sort(
    text: _LevelText, lms_batches: Iterable[Batch], with_prefixes: bool
) -> Iterator[Batch]:
    """Induce the L-type suffixes from the LMS suffixes, then the full order from the L-type ones."""

    def iter_l_type_suffixes() -> Iterator[Batch]:
        for suffixes, lcp in _induce_pass(
            text, lms_batches, False, with_prefixes
        ).backwards():
            l_type_indices = np.flatnonzero(~text.is_small[suffixes])
            yield suffixes[l_type_indices], lcp[l_type_indices]

    return _induce_pass(text, iter_l_type_suffixes(), True, with_prefixes).backwards()


def _induce_pass(
    text: _LevelText, seeds: Iterable[Batch], descending: bool, with_prefixes: bool
) -> _SuffixQueue:
    """Seed and drain a queue, inducing from each popped suffix the one a position earlier."""
    queue = _SuffixQueue(text, descending)
    for suffixes, lcp in seeds:
        queue.push(suffixes, lcp if with_prefixes else None, seeds=True)
    if not descending:
        queue.push(np.array([text.size - 1]), None)
    sorts_after = np.less if descending else np.greater
    while queue:
        suffixes, lcp = queue.pop()
        prev_symbols = text.symbols[suffixes - 1]
        sources = (
            sorts_after(prev_symbols, text.symbols[suffixes]) & (suffixes > 0)
        ).nonzero()[0]
        if len(sources):
            sources = sources[prev_symbols[sources].argsort(kind="stable")]
            induced_lcp = None
            if with_prefixes:
                induced_lcp = np.minimum(_segment_minima(lcp, sources) + 1, text.depth)
            queue.push(suffixes[sources] - 1, induced_lcp)
    return queue


def _segment_minima(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the range minimum over ``(indices[i - 1], indices[i]]`` wherever indices ascend."""
    widths = np.ones(len(indices), np.intp)
    np.maximum(indices[1:] - indices[:-1], 1, out=widths[1:])
    levels = np.frexp(widths)[1] - 1
    sparse_table = np.empty((levels.max() + 1, len(values)), values.dtype)
    sparse_table[0] = values
    for level in range(1, len(sparse_table)):
        shift = 1 << (level - 1)
        prev_row = sparse_table[level - 1]
        np.minimum(prev_row[shift:], prev_row[:-shift], out=sparse_table[level, shift:])
    flat = sparse_table.ravel()
    ends = levels * len(values) + indices
    return np.minimum(flat[ends], flat[ends - widths + (1 << levels)])


def _sort_lms_suffixes(text: _LevelText) -> Iterator[Batch]:
    """Sort the LMS suffixes via the reduced text, converting its LCPs from ranks to symbols."""
    if not text.valley_count:
        return
    ranks, alphabet_size = _rank_lms_substrings(text)
    # LMS positions are at least two symbols apart.
    depth, previous = (text.depth + 1) // 2, 0
    fits_in_memory = text.valley_count <= text.spill.memory_items
    sort = _sort_in_memory if fits_in_memory else sorted_suffixes
    for lms_indices, rank_lcp in sort(ranks, alphabet_size, depth, text.spill):
        suffixes = text.valleys[lms_indices]
        min_lcp = np.minimum(
            text.valleys[lms_indices + rank_lcp] - suffixes, text.depth
        )
        preceding = np.append(previous, suffixes[:-1])
        yield suffixes, min_lcp + text.shared(
            preceding + min_lcp, suffixes + min_lcp, text.depth - min_lcp
        )
        previous = suffixes[-1]


def _sort_in_memory(
    symbols: np.ndarray, _: int, depth: int, spill: ArraySpiller
) -> Iterator[Batch]:
    suffix_array = build_suffix_array(symbols[:-PADDING], depth)
    previous = np.append(len(suffix_array), suffix_array[:-1])
    for batch in spill.batches(len(suffix_array)):
        yield suffix_array[batch], _shared(
            symbols, previous[batch], suffix_array[batch], depth
        )


def _rank_lms_substrings(text: _LevelText) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring and the number of distinct ranks."""
    spill = text.spill
    lms_index_lookup = spill.zeros(text.size // 2 + 1, text.index)

    def iter_lms_by_first_symbol() -> Iterator[Batch]:
        for batch in spill.batches(text.valley_count):
            lms_positions = text.valleys[batch]
            lms_index_lookup[lms_positions // 2] = np.arange(batch.start, batch.stop)
            yield lms_positions[
                text.symbols[lms_positions].argsort(kind="stable")
            ], None

    ranks = spill.zeros(text.valley_count + PADDING, text.index)
    num_distinct = previous = previous_length = 0
    for suffixes, _ in _induced_sort(
        text, iter_lms_by_first_symbol(), with_prefixes=False
    ):
        prev_is_greater = text.symbols[suffixes - 1] > text.symbols[suffixes]
        lms_positions = suffixes[
            text.is_small[suffixes] & prev_is_greater & (suffixes > 0)
        ]
        if len(lms_positions):
            lms_indices = lms_index_lookup[lms_positions // 2]
            lengths = np.minimum(
                text.valleys[lms_indices + 1] - lms_positions + 1, text.depth
            )
            lcp = text.shared(
                np.append(previous, lms_positions[:-1]), lms_positions, lengths
            )
            is_new = (lcp < lengths) | (
                lengths != np.append(previous_length, lengths[:-1])
            )
            ranks[lms_indices] = num_distinct + np.cumsum(is_new) - 1
            num_distinct += np.count_nonzero(is_new)
            previous = lms_positions[-1]
            previous_length = lengths[-1]
    return ranks, num_distinct
