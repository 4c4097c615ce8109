"""Deduplicate long byte substrings with suffix arrays, keeping the first occurrence.

A corpus is too large for one suffix array, so equal substrings must first be shuffled to the same
shard. Every window of ``min_length`` bytes has an *anchor* (its minimizer, the substring with the
smallest hash), and equal windows have equal anchors. A window whose anchor is unique in the corpus
cannot be a duplicate. The rest are partitioned by their anchor's *home*, the page on which it is
first stored; adjacent windows usually share a home and are shuffled as one passage. Each shard is
suffix-sorted by ``induced_sorting``, and the earliest suffix in each run with a long common prefix
is kept.

A skewed home that is too large for one shard is salted into several parts. The first occurrences
within each part are then deduplicated across parts by 128-bit hash.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid import files
from spellgrid.llm.block_totals import (
    materialize_blocks,
    deserialize_block,
    aggregate_by_key,
    map_blocks_with_totals,
)
from spellgrid.llm.frames import (
    LookupTable,
    digest,
    materialize,
    get_shuffle_partitions,
    tidy,
    with_first_occurrence,
)
from spellgrid.llm.induced_sorting import MAX_DEPTH, ArraySpiller, sorted_suffixes
from spellgrid.llm.suffix_arrays import PADDING
from spellgrid.llm.texts import TextBuffer, select_id_and_text
from spellgrid.llm.vectors import (
    merge_spans,
    offsets_of,
    is_run_start,
    find_segments,
    mix64,
)
from spellgrid.scratch import get_checkpoint_dir

_HASH_BASE = 0x9E3779B97F4A7C15
_PAGE_BITS = 13
_PASSAGE_WINDOWS = 1 << 15
_MIN_PART_SIZE = 1 << 17
_NO_WINDOW, _FIRST, _REPEAT = range(3)
_ORIGIN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("block", "i8"), ("start", "i8"), ("split", "?")]
)


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = 100,
    shard_bytes: int = 6 << 20,
    block_bytes: int = 6 << 20,
    spill: ArraySpiller | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document.
    Occurrences may overlap, are matched against the original input, and never cross documents.
    Returns ``doc_id, n_bytes, n_removed``, the maximal removed ``spans``, and the ``kept`` bytes,
    which may be cut in the middle of a multi-byte character.

    Null text is treated as empty. Null ids sort first and ties are broken by storage order, so the
    first copy of a duplicate row takes precedence. Other columns are ignored, and empty input gives
    empty output. The sort spills to the shared checkpoint directory; if that is not on a mounted
    file system, ``spill`` must point to one.
    """
    if not 2 <= min_length <= MAX_DEPTH:
        raise ValueError(f"min_length must be from 2 to {MAX_DEPTH}")
    spark = documents.sparkSession
    spill = spill or ArraySpiller(
        files.to_local_path(files.qualify_path(spark, get_checkpoint_dir(spark)))
    )
    if spill.folder is None:
        raise ValueError(
            "the shared folder is not mounted on the executors; pass a spill folder"
        )
    blocks = materialize_blocks(select_id_and_text(documents), block_bytes)
    repeats = _find_repeated_windows(blocks, min_length, shard_bytes, spill)

    def deduplicate_block(block: pa.Table, runs: pa.Table) -> pa.Table:
        starts = runs["start"].to_numpy()
        stops = starts + runs["windows"].to_numpy() + min_length - 1
        return _remove_spans(deserialize_block(block["payload"][0]), starts, stops)

    schema = (
        "doc_id LONG, n_bytes LONG, n_removed LONG, "
        "spans ARRAY<STRUCT<start: LONG, length: LONG>>, kept BINARY"
    )
    return (
        blocks.groupBy("block")
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(deduplicate_block, schema)
    )


@tidy
def _find_repeated_windows(
    blocks: DataFrame, length: int, shard_bytes: int, spill: ArraySpiller
) -> DataFrame:
    """Return runs of repeated windows as ``block``, ``start`` offset in it, and ``windows`` count."""
    passages = _find_candidate_passages(blocks, length)
    text_bytes = F.sum(F.octet_length("text"))
    total_bytes = passages.agg(text_bytes).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        get_shuffle_partitions(blocks.sparkSession),
    )
    part_bytes = min(shard_bytes, max(total_bytes / n_shards, _MIN_PART_SIZE))
    homes = passages.groupBy("home").agg(F.ceil(text_bytes / part_bytes).alias("parts"))
    position = F.struct("doc_id", "block", "start")
    salted = LookupTable(homes.filter("parts > 1"), ["home"]).attach(
        passages, ["home"], "heavy", position
    )
    salted = salted.select(
        *passages.columns,
        F.pmod(F.xxhash64(position), F.col("heavy.parts")).alias("part"),
    )

    def mark_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            os.makedirs(spill.folder, exist_ok=True)
            yield from _mark_repeated_windows(
                chain([first_batch], batches), length, spill
            )

    marked = materialize(
        salted.repartition(n_shards, "home", "part")
        .sortWithinPartitions("doc_id", "block", "start")
        .mapInArrow(
            mark_shard, "doc_id LONG, block LONG, start LONG, windows LONG, text BINARY"
        )
    )
    repeats = marked.filter(F.col("text").isNull()).select("block", "start", "windows")
    return repeats.union(
        _find_repeats_across_parts(marked.filter(F.col("text").isNotNull()), length)
    )


def _find_repeats_across_parts(candidates: DataFrame, length: int) -> DataFrame:
    exploded = candidates.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    windows = exploded.select(
        digest(
            F.substring("text", F.col("shift").cast("int") + 1, F.lit(length))
        ).alias("digest"),
        F.struct(
            "doc_id", "block", (F.col("start") + F.col("shift")).alias("start")
        ).alias("at"),
    )
    repeats = with_first_occurrence(
        windows.select("digest.*", "at"), ["high", "low"], "at"
    ).filter("at > first")
    return repeats.select(
        "at.block", "at.start", F.lit(1).cast("long").alias("windows")
    )


@tidy
def _find_candidate_passages(blocks: DataFrame, length: int) -> DataFrame:
    """Return runs of adjacent windows that have non-unique anchors and share a ``home``."""

    def count_anchors(
        block_id: int, block: pa.RecordBatch
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        starts, _, anchors = _split_runs_by_anchor(TextBuffer.of(block["text"]), length)
        distinct, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        # Any page numbering is correct; this one maps a passage's anchors to the same first copy.
        return distinct, [
            counts,
            block_id + (starts[first_indices] >> _PAGE_BITS << 16),
        ]

    def extract_passages(
        block_id: int, block: pa.RecordBatch, totals: np.ndarray
    ) -> pa.Table:
        texts = TextBuffer.of(block["text"])
        starts, stops, anchors = _split_runs_by_anchor(texts, length)
        counts, homes = totals[:, np.unique(anchors, return_inverse=True)[1]]
        starts, stops, homes = starts[counts > 1], stops[counts > 1], homes[counts > 1]
        is_start = (
            is_run_start(homes)
            | (starts != np.roll(stops, 1))
            | (starts % _PASSAGE_WINDOWS == 0)
        )
        starts, stops, raw = (
            starts[is_start],
            stops[np.roll(is_start, -1)] + length - 1,
            texts.data.data,
        )
        doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).min)
        return pa.table(
            {
                "home": homes[is_start],
                "doc_id": doc_ids.take(find_segments(texts.offsets, starts)),
                "block": np.full(len(starts), block_id),
                "start": starts,
                "text": pa.array(
                    [raw[start:stop] for start, stop in zip(starts, stops)], pa.binary()
                ),
            }
        )

    anchor_totals = aggregate_by_key(blocks, count_anchors, [np.add, np.minimum])
    schema = "home LONG, doc_id LONG, block LONG, start LONG, text BINARY"
    return map_blocks_with_totals(blocks, anchor_totals, 2, extract_passages, schema)


def _split_runs_by_anchor(
    texts: TextBuffer, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a block's windows into runs that share an anchor; return starts, stops and anchor hashes."""
    anchor_length = max(2 * length // 3, 1)
    n_candidates = length - anchor_length + 1
    powers, inverse_powers = (
        np.full(
            _PASSAGE_WINDOWS + length, pow(_HASH_BASE, sign, 2**64), np.uint64
        ).cumprod()
        for sign in (1, -1)
    )
    positions = np.arange(len(powers), dtype=np.uint64)
    position_mask = np.uint64((1 << len(powers).bit_length()) - 1)
    window_ends = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[window_ends] = True

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    n_windows = max(len(texts.data) - length + 1, 0)
    for offset in range(0, n_windows, _PASSAGE_WINDOWS):
        data = texts.data[offset : offset + _PASSAGE_WINDOWS + length - 1]
        prefix_sums = np.cumulative_sum(
            powers[: len(data)] * data, include_initial=True
        )
        hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        hashes *= inverse_powers[: len(hashes)] * np.uint64(_HASH_BASE)
        minima = (hashes & ~position_mask) | positions[: len(hashes)]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = np.flatnonzero(
            is_run_start(minima) | is_boundary[offset : offset + len(minima)]
        )
        starts.append(offset + run_starts)
        anchors.append(hashes[minima[run_starts] & position_mask])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    stops = np.append(starts, n_windows)[1:]
    in_bounds = starts < window_ends[find_segments(texts.offsets, starts)]
    return starts[in_bounds], stops[in_bounds], mix64(anchors[in_bounds])


def _mark_repeated_windows(
    batches: Iterator[pa.RecordBatch], length: int, spill: ArraySpiller
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows in a shard's passages, which must be sorted earliest first.

    For a salted home, runs of first occurrences are also yielded, with their ``text``.
    """
    symbols, marks, offsets, origins = spill.concatenate(
        _flatten_passages(batches, length)
    )
    earliest = np.empty(0, np.int64)
    for suffixes, lcp in sorted_suffixes(symbols, 256, length, spill):
        groups = np.cumsum(lcp < length)
        is_window = marks[suffixes] != _NO_WINDOW
        # A batch's last group may continue in the next batch, so carry over its earliest window.
        windows = np.append(earliest, suffixes[is_window])
        window_groups = np.append(np.zeros_like(earliest), groups[is_window])
        group_starts = np.flatnonzero(is_run_start(window_groups))
        earliest = np.minimum.reduceat(windows, group_starts)
        marks[windows] = _REPEAT
        marks[earliest] = _FIRST
        earliest = earliest[window_groups[group_starts] == groups[-1]]

    for chunk in spill.batches(len(marks)):
        starts = chunk.start + np.flatnonzero(is_run_start(marks[chunk]))
        sizes, passage_ids = np.diff(starts, append=chunk.stop), find_segments(
            offsets, starts
        )
        origin = origins[passage_ids]
        is_candidate = (marks[starts] == _FIRST) & origin["split"]
        text = [
            symbols[start : start + size + length - 1].tobytes() if needs_text else None
            for start, size, needs_text in zip(starts, sizes, is_candidate)
        ]
        runs = {
            "doc_id": origin["doc_id"].copy(),
            "block": origin["block"].copy(),
            "start": origin["start"] + starts - offsets[passage_ids],
            "windows": sizes,
            "text": pa.array(text, pa.binary()),
        }
        yield pa.record_batch(runs).filter(is_candidate | (marks[starts] == _REPEAT))


def _flatten_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[list[np.ndarray]]:
    """Yield the passage bytes, per-byte marks, passage offsets and origins of each batch."""
    size = 0
    for batch in batches:
        texts = TextBuffer.of(batch["text"])
        origins = np.empty(len(batch), _ORIGIN_DTYPE)
        for name in ("doc_id", "block", "start"):
            origins[name] = batch[name].to_numpy()
        origins["split"] = batch["part"].is_valid().to_numpy(zero_copy_only=False)
        run_lengths = np.column_stack(
            [texts.lengths - length + 1, np.full(len(batch), length - 1)]
        )
        marks = np.tile(np.uint8([_FIRST, _NO_WINDOW]), len(batch)).repeat(
            run_lengths.ravel()
        )
        yield [texts.data, marks, size + texts.offsets[:-1], origins]
        size += len(texts.data)
    yield [
        np.zeros(PADDING, np.uint8),
        *[np.empty(0, t) for t in (np.uint8, np.int64, _ORIGIN_DTYPE)],
    ]


def _remove_spans(
    block: pa.RecordBatch, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    texts = TextBuffer.of(block["text"])
    # Offset each document by its row index so that spans in adjacent documents are not merged.
    rows = find_segments(texts.offsets, starts)
    starts, stops = merge_spans(starts + rows, stops + rows)
    rows = find_segments(texts.offsets + np.arange(len(texts.offsets)), starts)
    starts, stops = starts - rows, stops - rows

    span_offsets = np.searchsorted(rows, np.arange(len(texts.offsets)))
    removed_before = offsets_of(stops - starts)[span_offsets]
    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
    deduplicated = TextBuffer(texts.data[keep_mask], texts.offsets - removed_before)
    spans = pa.record_batch(
        {"start": starts - texts.offsets[rows], "length": stops - starts}
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "n_removed": np.diff(removed_before),
            "spans": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
            "kept": deduplicated.to_arrow().cast(pa.binary()),
        }
    )
