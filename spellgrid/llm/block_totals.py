"""Compute corpus-wide totals per key and join them back to the blocks that contain each key.

There are about as many n-grams or anchors as there are words, too many to shuffle as one row
each. Instead, each block pre-aggregates its keys and sends them, sorted and compressed, as one row
per key range. The reducer for a range combines the blocks' values and responds in request order,
so the keys are not shuffled back. Even a hot key is sent only once per block, and there are as
many ranges as blocks, so both request and response groups stay as small as a block.

With millions of blocks, one row per block and range would degrade to one row per key. Each sender
is therefore limited to ``FAN_OUT`` reducers, as in a tree aggregation: groups of blocks first
combine coarse ranges, and each of those reducers then requests finer ranges from the next level,
just as a block would.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.frames import materialize
from spellgrid.llm.texts import release_memory, iter_text_blocks
from spellgrid.llm.vectors import offsets_of, is_run_start, sort_with_indices

# Maps a block's id and rows to its keys (64-bit hashes in ascending order) and their values.
BlockAggregator = Callable[
    [int, pa.RecordBatch], tuple[np.ndarray, Sequence[np.ndarray]]
]

FAN_OUT = 10_000

_PACKET_SCHEMA = "sender LONG, key_range LONG, packet BINARY"


def materialize_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Write rows with a ``text`` column as numbered, compressed blocks, stable across retries."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for block in iter_text_blocks(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            yield pa.record_batch({"payload": [sink.getvalue().to_pybytes()]})

    blocks = rows.mapInArrow(serialize_blocks, "payload BINARY")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize one materialized block into a record batch."""
    release_memory()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()


def aggregate_by_key(
    blocks: DataFrame,
    aggregator: BlockAggregator,
    combiners: Sequence[np.ufunc],
    count_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Aggregate each value column by key and return responses for ``map_blocks_with_totals``.

    ``count_filter`` takes distinct keys and their totals and returns a mask. The ``counted``
    column of the responses then sums to the number of selected keys in the corpus.
    """
    num_senders = max(
        blocks.count(), blocks.sparkSession.sparkContext.defaultParallelism, 2
    )
    num_levels = math.ceil(math.log(num_senders, FAN_OUT))
    fan_out = math.ceil(num_senders ** (1 / num_levels))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                yield _build_request_packets(
                    block_id, *aggregator(block_id, deserialize_block(payload)), fan_out
                )

    def build_responses(requests: pa.Table) -> pa.Table:
        combined = _KeyTotals(requests, combiners)
        num_selected = (
            count_filter(combined.keys, combined.totals).sum() if count_filter else 0
        )
        return combined.answers(combined.totals, num_selected)

    def aggregate_level(requests: DataFrame, level: int) -> DataFrame:
        schema = f"{_PACKET_SCHEMA}, counted LONG"
        if level == num_levels:
            return materialize(
                requests.groupBy("key_range").applyInArrow(build_responses, schema)
            )

        def forward_requests(group_requests: pa.Table) -> pa.Table:
            combined = _KeyTotals(group_requests, combiners)
            group_id = group_requests["group"][0].as_py()
            num_ranges = fan_out ** (level + 1)
            return pa.table(
                _build_request_packets(
                    group_id, combined.keys, combined.totals, num_ranges
                )
            )

        def forward_responses(
            group_requests: pa.Table, group_responses: pa.Table
        ) -> pa.Table:
            totals = _unpack_totals(group_responses, len(combiners))
            return _KeyTotals(group_requests, combiners).answers(
                totals, group_responses["counted"].to_numpy().sum()
            )

        group_id = F.pmod(F.xxhash64("sender"), F.lit(fan_out ** (num_levels - level)))
        grouped = materialize(requests.withColumn("group", group_id)).groupBy(
            "group", "key_range"
        )
        responses = aggregate_level(
            grouped.applyInArrow(forward_requests, _PACKET_SCHEMA), level + 1
        )
        responses = responses.withColumn("coarse", F.expr(f"key_range div {fan_out}"))
        cogrouped = grouped.cogroup(responses.groupBy("sender", "coarse"))
        return materialize(cogrouped.applyInArrow(forward_responses, schema))

    return aggregate_level(blocks.mapInArrow(build_requests, _PACKET_SCHEMA), 1)


def map_blocks_with_totals(
    blocks: DataFrame,
    responses: DataFrame,
    columns: int,
    func: Callable[[int, pa.RecordBatch, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each block's id, its rows, and the totals in the order of its keys."""

    def map_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(
            block["block"][0].as_py(),
            deserialize_block(block["payload"][0]),
            _unpack_totals(block_responses, columns),
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(map_block, schema)
    )


def _build_request_packets(
    sender: int, keys: np.ndarray, values: Sequence[np.ndarray], num_ranges: int
) -> pa.RecordBatch:
    key_range = (((keys >> 32) * num_ranges) >> 32).view(np.int64)
    starts = np.flatnonzero(is_run_start(key_range))
    packets = [
        _compress_columns(
            [
                np.diff(keys[a:b], prepend=np.uint64(0)),
                *[column[a:b] for column in values],
            ]
        )
        for a, b in pairwise([*starts, len(keys)])
    ]
    addresses = {"sender": np.full(len(starts), sender), "key_range": key_range[starts]}
    return pa.record_batch({**addresses, "packet": pa.array(packets, pa.binary())})


class _KeyTotals:
    """The distinct ``keys`` in one reducer's requests, and the ``totals`` of their values."""

    def __init__(self, requests: pa.Table, combiners: Sequence[np.ufunc]) -> None:
        packets = [
            _decompress_columns(packet, 1 + len(combiners))
            for packet in requests["packet"]
        ]
        self._addresses = requests.select(["sender", "key_range"])
        self._bounds = offsets_of([packet.shape[1] for packet in packets])
        keys = np.concatenate(
            [packet[0].view(np.uint64).cumsum() for packet in packets]
        )
        keys, order = sort_with_indices(keys)
        is_new_key = is_run_start(keys)
        starts = np.flatnonzero(is_new_key)
        self._entry = np.empty(len(keys), np.int32)
        self._entry[order] = np.cumsum(is_new_key, dtype=np.int32) - 1
        self.keys = keys[starts]
        self.totals = np.empty((len(combiners), len(starts)), np.int64)
        for column, combiner in enumerate(combiners):
            values = np.concatenate([packet[1 + column] for packet in packets])
            combiner.reduceat(values[order], starts, out=self.totals[column])

    def answers(self, totals: np.ndarray, num_selected: int) -> pa.Table:
        """Build one response of ``totals`` per request. Only the first holds ``num_selected``."""
        packets = [
            _compress_columns(totals.take(self._entry[a:b], axis=1))
            for a, b in pairwise(self._bounds)
        ]
        counts = np.pad([int(num_selected)], (0, len(packets) - 1))
        return self._addresses.append_column("packet", [packets]).append_column(
            "counted", [counts]
        )


def _unpack_totals(responses: pa.Table, columns: int) -> np.ndarray:
    packets = [
        _decompress_columns(packet, columns)
        for packet in responses.sort_by("key_range")["packet"]
    ]
    return np.concatenate([np.empty((columns, 0), np.int64), *packets], axis=1)


def _compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress 64-bit integers by byte plane, so that unused high bytes take almost no space."""
    planes = [
        np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8).T
        for column in columns
    ]
    compressor = zstandard.ZstdCompressor(1).compressobj(
        sum(plane.size for plane in planes)
    )
    parts = [
        compressor.compress(plane.copy())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(parts) + compressor.flush()


def _decompress_columns(packet: pa.BinaryScalar, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packet.as_py()), np.uint8).reshape(
        columns, 8, -1
    )
    return planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
