"""Find benchmark text in a training corpus by searching the corpus's suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is staged in shared storage and streamed in blocks for each shard, so it needs no size
limit.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Words
are compared in full, not by hash. A null or empty text has no words, and matches never cross
document or item boundaries. Each row is checked independently, even if its id is null or
duplicated. Columns other than ``doc_id``, ``item_id`` and ``text`` are ignored, and either table
may be empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid import files
from spellgrid.llm.suffix_arrays import PADDING, SuffixIndex
from spellgrid.llm.texts import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    select_id_and_text,
    iter_text_blocks,
)
from spellgrid.llm.vectors import (
    merge_spans,
    offsets_of,
    segment_ids,
    find_segments,
    slice_by_weight,
    concat_ranges,
)
from spellgrid.scratch import stage

WINDOW = 13
TOLERANCE = 20
SHARD_BYTES = 4 << 20

_ITEM_BLOCK_BYTES = 1 << 20
_OCCURRENCES_PER_BATCH = 1 << 20
_OVERLAP_SCHEMA = (
    "n_words LONG, n_hit LONG, spans ARRAY<STRUCT<start: LONG, length: LONG>>"
)


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    tolerance: int = TOLERANCE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids, contaminated`` for each document.

    A word is a hit if it lies in a match of ``window`` consecutive words of an item, or of a whole
    item that is shorter. ``spans`` are the runs of hits, and ``item_ids`` the distinct matching
    items, sorted as strings; an item with a null id produces hits but is not listed. A document is
    contaminated if at least ``1 / tolerance`` of its words are hits.
    """
    overlap = _compute_overlap(F.col("text"), benchmark, window, shard_bytes)
    overlaps = select_id_and_text(documents).select("doc_id", overlap.alias("overlap"))
    contaminated = _is_contaminated(F.col("overlap"), tolerance)
    return overlaps.select("doc_id", "overlap.*", contaminated.alias("contaminated"))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    overlap = _compute_overlap(
        F.col("text").cast("string"), benchmark, window, SHARD_BYTES
    )
    return documents.filter(~_is_contaminated(overlap, tolerance))


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_length: int = 1,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the longest exact match in the corpus starting at each word of each benchmark item.

    Returns ``item_id, item_start, length, doc_id, doc_start``, measured in words, for matches of
    ``min_length`` or more. Any one of several equally long matches may be returned.
    """
    item_paths = _stage_benchmark_items(benchmark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, shard_bytes):
            shard = _ShardIndex(block["text"])
            for items in _read_item_blocks(item_paths):
                matches = shard.search(items["text"])
                selected = np.flatnonzero(matches.matched >= max(min_length, 1))
                rows = find_segments(shard.offsets, matches.places[selected])
                yield pa.record_batch(
                    {
                        "item_id": items["item_id"].take(matches.items[selected]),
                        "item_start": matches.positions[selected],
                        "length": matches.matched[selected],
                        "doc_id": block["doc_id"].take(rows),
                        "doc_start": matches.places[selected] - shard.offsets[rows],
                    }
                )

    schema = "item_id STRING, item_start LONG, length LONG, doc_id LONG, doc_start LONG"
    item_id = F.col("item_id").cast(benchmark.select("item_id").schema[0].dataType)
    return (
        select_id_and_text(documents)
        .mapInArrow(search_partition, schema)
        .groupBy(item_id.alias("item_id"), "item_start")
        .agg(F.max(F.struct("length", "doc_id", "doc_start")).alias("best"))
        .select("item_id", "item_start", "best.*")
    )


def _is_contaminated(overlap: Column, tolerance: int) -> Column:
    return (overlap["n_hit"] > 0) & (tolerance * overlap["n_hit"] >= overlap["n_words"])


def _compute_overlap(
    text: Column, benchmark: DataFrame, window: int, shard_bytes: int
) -> Column:
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_paths = _stage_benchmark_items(benchmark)

    @F.arrow_udf(f"{_OVERLAP_SCHEMA}, item_ids ARRAY<STRING>")
    def overlap_udf(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], shard_bytes)
        return pa.concat_arrays(
            [_ShardIndex(block["text"]).overlap(item_paths, window) for block in blocks]
        )

    return overlap_udf(text)


def _stage_benchmark_items(benchmark: DataFrame) -> list[str]:
    items = benchmark.select(
        *[F.col(name).cast("string") for name in ("item_id", "text")]
    )
    return [unquote(uri) for uri in stage(items).inputFiles()]


def _read_item_blocks(paths: list[str]) -> Iterator[pa.RecordBatch]:
    def read_batches() -> Iterator[pa.RecordBatch]:
        for filesystem, path in map(files.locate_in_task, paths):
            with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
                yield from parquet_file.iter_batches(1024, use_threads=False)

    return iter_text_blocks(read_batches(), _ITEM_BLOCK_BYTES)


@dataclass(frozen=True)
class _SuffixMatches:
    """The start position and longest match in a shard for each suffix in a block of items."""

    symbols: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    positions: np.ndarray
    item_lengths: np.ndarray
    matched: np.ndarray
    places: np.ndarray


class _ShardIndex:
    """A word-level suffix array over a shard, with a unique sentinel after each document."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts.of(texts, NOT_ALPHANUMERIC)
        sentinels = len(words.vocabulary) + np.arange(len(texts))
        self.index = SuffixIndex(
            np.insert(words.ids, np.cumsum(words.counts), sentinels)
        )
        self.offsets = offsets_of(words.counts + 1)

    def search(self, texts: pa.Array) -> _SuffixMatches:
        words = TokenizedTexts.of(texts, NOT_ALPHANUMERIC)
        query_ids = pc.index_in(self.words.vocabulary, value_set=words.vocabulary)
        vocab_map = np.full(len(words.vocabulary), -1, np.int32)
        vocab_map[query_ids.drop_null().to_numpy()] = pc.indices_nonzero(
            query_ids.is_valid()
        ).to_numpy()
        symbols = np.pad(vocab_map[words.ids], (0, PADDING))
        starts = np.arange(len(words.ids))
        items = segment_ids(words.counts)
        positions = starts - offsets_of(words.counts)[items]
        lengths = words.counts[items]
        match_lengths, match_starts = self.index.longest_matches(
            symbols, starts, lengths - positions
        )
        return _SuffixMatches(
            symbols, starts, items, positions, lengths, match_lengths, match_starts
        )

    def overlap(self, item_paths: list[str], window: int) -> pa.StructArray:
        max_lengths = np.zeros(self.offsets[-1], np.int64)
        pair_tables = [
            pa.table({"row": np.empty(0, np.int64), "item": pa.array([], pa.string())})
        ]
        for items in _read_item_blocks(item_paths):
            for item_indices, positions, lengths in self._occurrences(
                self.search(items["text"]), window
            ):
                np.maximum.at(max_lengths, positions, lengths)
                pairs = np.unique(
                    find_segments(self.offsets, positions) * len(items) + item_indices
                )
                item_ids = items["item_id"].take(pairs % len(items))
                pair_tables.append(
                    pa.table({"row": pairs // len(items), "item": item_ids})
                )

        hits = np.flatnonzero(max_lengths)
        starts, stops = merge_spans(hits, hits + max_lengths[hits])
        rows = find_segments(self.offsets, starts)
        span_offsets = np.searchsorted(starts, self.offsets)
        spans = pa.record_batch(
            {"start": starts - self.offsets[rows], "length": stops - starts}
        )
        doc_items = (
            pa.concat_tables(pair_tables)
            .drop_null()
            .group_by(["row", "item"], use_threads=False)
        )
        doc_items = doc_items.aggregate([]).sort_by(
            [("row", "ascending"), ("item", "ascending")]
        )
        item_offsets = np.searchsorted(
            doc_items["row"].to_numpy(), np.arange(len(self.offsets))
        )
        return pa.record_batch(
            {
                "n_words": self.words.counts,
                "n_hit": np.diff(offsets_of(stops - starts)[span_offsets]),
                "spans": pa.ListArray.from_arrays(
                    span_offsets, spans.to_struct_array()
                ),
                "item_ids": pa.ListArray.from_arrays(
                    item_offsets, doc_items["item"].combine_chunks()
                ),
            }
        ).to_struct_array()

    def _occurrences(
        self, matches: _SuffixMatches, window: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item index, shard position and length of every window match, in batches."""
        min_lengths = np.minimum(matches.item_lengths, window)
        is_hit = matches.matched >= min_lengths
        first, last = self.index.occurrences(
            matches.symbols, matches.starts[is_hit], min_lengths[is_hit]
        )
        windows = np.stack(
            [matches.items[is_hit], first, last - first, min_lengths[is_hit]]
        )
        items, first, counts, lengths = np.unique(windows, axis=1)
        for batch in slice_by_weight(counts, _OCCURRENCES_PER_BATCH):
            positions = self.index.order[concat_ranges(first[batch], counts[batch])]
            yield items[batch].repeat(counts[batch]), positions, lengths[batch].repeat(
                counts[batch]
            )
