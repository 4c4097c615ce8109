"""Apply a function to many small, size-bounded groups without one UDF call per group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spellgrid.llm.frames import get_shuffle_partitions
from spellgrid.llm.vectors import is_run_start

_ROWS_PER_BATCH = 1 << 14


def map_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Group by the integer columns ``keys`` and apply ``work`` to each group of two or more rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, n_rows = [], 0
        for result in filter(None, map(work, _iter_groups(batches, keys))):
            buffered.append(result)
            if (n_rows := n_rows + len(result)) >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffered)
                buffered, n_rows = [], 0
        if buffered:
            yield pa.concat_batches(buffered)

    # Tiles are compute-heavy for their size, so small partitions must not be coalesced.
    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            np.any([is_run_start(batch[key].to_numpy()) for key in keys], axis=0)
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise(starts.tolist())
            if stop - start > 1
        )
        pending = [batch[starts[-1] :]]
    yield from (group for group in pending if len(group) > 1)
