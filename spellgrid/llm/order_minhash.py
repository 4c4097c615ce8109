"""Order MinHash: locality-sensitive hashing that accounts for both shingle overlap and order.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
2019.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spellgrid.llm.vectors import (
    combine_hashes,
    offsets_of,
    is_run_start,
    segment_ids,
    slice_by_weight,
    mix64,
    seeded_keys,
    concat_ranges,
)

_WORDS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 30) - 1)
_SELECTED_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OrderMinHash:
    """Compute ``sketches`` hashes, each from the ``picks`` lowest-hashing shingles in text order.

    A shingle is ``shingle_words`` consecutive words tagged with an occurrence index, so repeats are
    distinct. Two texts with shingle Jaccard similarity ``J`` and the same shingle order collide in
    a given sketch with probability about ``J ** picks``.

    The defaults are tuned for a word edit similarity of 0.8. One edit changes up to
    ``shingle_words`` shingles, so editing every fifth word changes every 5-gram, while bigrams keep
    ``J`` at 3/7 or more. Even then the false negative rate is below 1 in 1,000, unless the texts
    are so repetitive that edits shift many occurrence indices.
    """

    shingle_words: int = 2
    picks: int = 3
    sketches: int = 96
    seed: int = 0

    def sketch(self, word_hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit sketches per text, given the concatenated word hashes."""
        offsets = offsets_of(word_counts)
        batch_sketches = [
            self._sketch(
                *self._shingles(
                    word_hashes[offsets[batch.start] : offsets[batch.stop]],
                    word_counts[batch],
                )
            )
            for batch in slice_by_weight(
                word_counts + 2 * self.shingle_words, _WORDS_PER_BATCH
            )
        ]
        return np.vstack(batch_sketches).view(np.int64)

    def _shingles(
        self, word_hashes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return occurrence-tagged shingle hashes and the shingle count per text.

        Short texts are padded to at least ``picks`` shingles.
        """
        # Pad both ends; otherwise one edit could leave a short text with too few intact shingles.
        padding = self.shingle_words - 1
        padded_lengths = np.maximum(word_counts + 2 * padding, padding + self.picks)
        starts = offsets_of(padded_lengths)
        shingle_counts = padded_lengths - self.shingle_words + 1
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1] + padding, word_counts)] = word_hashes
        window_hashes = np.zeros(len(padded) - self.shingle_words + 1, np.uint64)
        for offset, multiplier in enumerate(
            seeded_keys(self.seed + 1, self.shingle_words)
        ):
            window_hashes += padded[offset : offset + len(window_hashes)] * multiplier
        shingles = window_hashes[concat_ranges(starts[:-1], shingle_counts)]

        positions = np.arange(len(shingles), dtype=np.uint64)
        text_shingle_keys = combine_hashes(
            shingles, segment_ids(shingle_counts).view(np.uint64)
        )
        position_bits = np.uint64(len(positions).bit_length())
        order = (
            np.sort(text_shingle_keys << position_bits | positions)
            & ((1 << position_bits) - 1)
        ).view(np.int64)
        occurrence = np.empty_like(positions)
        occurrence[order] = positions - np.maximum.accumulate(
            positions * is_run_start(text_shingle_keys[order])
        )
        return combine_hashes(shingles, occurrence), shingle_counts

    def _sketch(self, shingles: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
        starts = offsets_of(shingle_counts)[:-1]
        positions = np.arange(len(shingles), dtype=np.uint64)
        multipliers = seeded_keys(self.seed, self.sketches)
        selected_positions = np.empty(
            (len(shingle_counts), self.sketches, self.picks), np.int64
        )
        sort_keys = np.empty_like(shingles)
        for sketch_index, multiplier in enumerate(multipliers):
            # Pack the position into the low bits so that the minimum also gives the argmin.
            np.multiply(shingles, multiplier, out=sort_keys)
            sort_keys &= ~_POSITION_MASK
            sort_keys |= positions
            for rank in range(self.picks):
                selected_positions[:, sketch_index, rank] = (
                    np.minimum.reduceat(sort_keys, starts) & _POSITION_MASK
                )
                sort_keys[selected_positions[:, sketch_index, rank]] = (
                    _SELECTED_SENTINEL
                )
        signatures = mix64(multipliers)
        for shingle_indices in np.moveaxis(np.sort(selected_positions), -1, 0):
            signatures = combine_hashes(signatures, shingles[shingle_indices])
        return signatures
