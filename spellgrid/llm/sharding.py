"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

The permutation is never stored. The seed and row count are enough to map a row to its slot and
back, for example to resume training in the middle of a shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.frames import materialize, unique_column_name
from spellgrid.llm.vectors import offsets_of, mix64, seeded_keys

_FEISTEL_ROUNDS = 8
# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed bijection on ``0 .. size - 1``.

    The Feistel network's domain is rounded up to a power of four. Out-of-range results are
    re-encrypted until they are in range (cycle walking), which averages fewer than four passes.
    """

    size: int
    seed: int = 0

    def position_of(self, row_numbers: ArrayLike) -> np.ndarray:
        round_keys = seeded_keys(self.seed, _FEISTEL_ROUNDS)
        return self._walk(
            row_numbers, lambda values: self._encipher(values, round_keys)
        )

    def row_at(self, positions: ArrayLike) -> np.ndarray:
        round_keys = seeded_keys(self.seed, _FEISTEL_ROUNDS)[::-1]
        return self._walk(positions, lambda values: self._encipher(values, round_keys))

    def _walk(
        self, indices: ArrayLike, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.atleast_1d(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << half_bits) | left


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order_by: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing any existing columns with those names.

    Rows are numbered from 0 by ``order_by``, nulls first. Ties are broken by a hash of the whole
    row, and duplicate rows each get their own slot. The row at permuted position ``p`` goes to slot
    ``p // n_shards`` of shard ``p % n_shards``, so slots are contiguous and shard sizes differ by
    at most one row. The result is independent of the input partitioning. Empty input produces an
    empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("row_number", "shard", "slot")
    tiebreaker_col = unique_column_name(df, "tie")
    hashed_df = df.withColumn(tiebreaker_col, F.xxhash64(F.to_json(F.struct("*"))))
    sorted_df = hashed_df.repartitionByRange(
        order_by, tiebreaker_col
    ).sortWithinPartitions(order_by, tiebreaker_col)
    indexed_df = materialize(
        sorted_df.drop(tiebreaker_col).withColumn(
            "row_number", F.monotonically_increasing_id()
        )
    )

    partition_sizes = dict(
        indexed_df.groupBy(F.shiftright("row_number", _ROW_BITS)).count().collect()
    )
    offsets = offsets_of(
        [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)]
    )
    permutation = FeistelPermutation(int(offsets[-1]), seed)

    @F.arrow_udf("number LONG, shard INT, slot LONG")
    def compute_assignment(monotonic_ids: pa.Array) -> pa.Array:
        partition_ids, local_indices = np.divmod(
            monotonic_ids.to_numpy(), 1 << _ROW_BITS
        )
        row_numbers = offsets[partition_ids] + local_indices
        slot, shard = np.divmod(permutation.position_of(row_numbers), n_shards)
        fields = {"number": row_numbers, "shard": shard.astype(np.int32), "slot": slot}
        return pa.record_batch(fields).to_struct_array()

    assignment = compute_assignment("row_number")
    return indexed_df.withColumns(
        {
            "row_number": assignment["number"],
            "shard": assignment["shard"],
            "slot": assignment["slot"],
        }
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard; reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
