"""Locality-sensitive hashing of unit vectors with the E8 lattice.

See Conway and Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and codes",
1982, and Jégou, Amsaleg, Schmid and Gros, "Query adaptative locality sensitive hashing", 2008.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from spellgrid.llm.vectors import combine_hashes, seeded_keys


def _shortest_vectors() -> np.ndarray:
    integer_points = [
        point for point in product((-1, 0, 1), repeat=8) if sum(map(abs, point)) == 2
    ]
    half_integer_points = [
        point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0
    ]
    return np.array(integer_points + half_integer_points)


# Offsets from a lattice point to its 240 nearest neighbours.
NEIGHBOURS = _shortest_vectors()

# Lattice scale, as a multiple of the distance between two vectors at the similarity threshold.
_CELL_WIDTH = 9
_TRIALS = 2000
_ROWS_PER_CELL = 64


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: all-integer or all-half-integer points with an even sum."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(-1) <= np.square(
        points - half_integer
    ).sum(-1)
    return np.where(use_integer[..., None], integer, half_integer)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(-1, keepdims=True)
    parity = rounded.sum(-1, keepdims=True) % 2
    return rounded + is_max_error * parity * np.where(error < 0, -1, 1)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH where a cell is the tuple of lattice points of ``blocks`` projections.

    In each of ``tables``, a vector hashes to its own cell and the ``probes`` nearest other cells.
    """

    width: float
    blocks: int
    tables: int
    probes: int = 3
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_rows: int, threshold: float, recall: float, seed: int = 0
    ) -> LatticeHash:
        """Choose parameters that give few unrelated rows per cell and ``recall`` at the threshold.

        With Gaussian projections, the per-table collision probability depends only on distance, so
        an estimate from synthetic pairs holds for any data. Closer pairs collide more often.
        """
        distance = max(math.sqrt(2 - 2 * threshold), 0.05)
        width = _CELL_WIDTH * distance
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (16 * _TRIALS, 8))
        unrelated = points + rng.normal(0, math.sqrt(2) / width, points.shape)
        false_positive_rate = (
            (nearest_lattice_points(points) == nearest_lattice_points(unrelated))
            .all(-1)
            .mean()
        )
        log_num_cells = math.log(max(num_rows / _ROWS_PER_CELL, 1))
        blocks = max(
            math.ceil(log_num_cells / -math.log(max(false_positive_rate, 1 / _TRIALS))),
            1,
        )

        single_table = cls(width, blocks, 1, seed=seed)
        points = rng.uniform(0, 2, (_TRIALS, 1, blocks, 8))
        left_cells = single_table._cells_of(points)
        right_cells = single_table._cells_of(
            points + rng.normal(0, distance / width, points.shape)
        )
        collision_prob = (
            (left_cells[:, :, None] == right_cells[:, None, :]).any((1, 2)).mean()
        )
        log_miss_prob = math.log1p(-np.clip(collision_prob, 1 / _TRIALS, 0.8))
        return replace(
            single_table, tables=math.ceil(math.log1p(-recall) / log_miss_prob)
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit cell keys of each unit vector across all tables."""
        rng = np.random.RandomState(self.seed)
        shifts = rng.uniform(0, 2, (self.tables, self.blocks, 8))
        projection = rng.standard_normal((vectors.shape[1], shifts.size)) / self.width
        step = max(8192 // (self.tables * self.blocks), 1)
        batches = (
            vectors[start : start + step] @ projection
            for start in range(0, len(vectors), step)
        )
        return np.vstack(
            [self._cells_of(p.reshape(-1, *shifts.shape) + shifts) for p in batches]
        )

    def _cells_of(self, points: np.ndarray) -> np.ndarray:
        # Keys are linear in the coordinates, so computing a neighbour's key takes one addition.
        factors = (
            seeded_keys(self.seed, 8 * self.blocks)
            .view(np.int64)
            .reshape(self.blocks, 8)
        )
        key_offsets = (factors @ (2 * NEIGHBOURS.T).astype(np.int64)).ravel()
        nearest = nearest_lattice_points(points)
        base_keys = ((2 * nearest).astype(np.int64) * factors).sum((2, 3))[..., None]
        scores = ((points - nearest).reshape(-1, 8) @ NEIGHBOURS.T).reshape(
            *base_keys.shape[:2], -1
        )
        keys = [base_keys]
        for _ in range(self.probes):
            closest = scores.argmax(-1, keepdims=True)
            np.put_along_axis(scores, closest, -np.inf, -1)
            keys.append(base_keys + key_offsets[closest])
        table_ids = np.arange(self.tables, dtype=np.uint64)[:, None]
        cells = combine_hashes(table_ids, np.concatenate(keys, -1).view(np.uint64))
        return cells.view(np.int64).reshape(len(points), -1)
