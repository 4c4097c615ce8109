"""Cluster near-duplicate documents using Order MinHash LSH and word-level edit distance.

Documents with a matching sketch share a *bucket*. The clusters are identical to those produced by
comparing every pair in every bucket, but the full set of pairs is never materialized:

1. Deduplicate documents with identical word sequences.
2. Compare each document with the representative (smallest id) of each of its buckets, unless their
   word counts rule out a match. This resolves a duplicate group of any size in linear time.
3. In buckets that still contain multiple clusters, compare the documents outside the largest
   cluster with all others, in tiles. Word count histograms prune most documents before any text is
   fetched; they are small, so one task filters a whole *panel* of tiles from a single copy of them.
   The remaining pairs are verified per tile, and tasks emit only edges that merge clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.alignment import within_edit_distance
from spellgrid.llm.components import (
    connected_components,
    local_connected_components,
    relabel,
)
from spellgrid.llm.frames import (
    LookupTable,
    SizedTable,
    materialize,
    unique_column_name,
    tidy,
    with_first_occurrence,
)
from spellgrid.llm.order_minhash import OrderMinHash
from spellgrid.llm.texts import (
    WHITE_SPACE,
    TextBuffer,
    TokenizedTexts,
    select_id_and_text,
    iter_text_blocks,
)
from spellgrid.llm.tiles import map_tiles
from spellgrid.llm.vectors import offsets_of, segment_ids, slice_by_weight

SIMILARITY_THRESHOLD = 0.8

_BLOCK_BYTES = 4 << 20
_PROFILE_BINS = 256
_PAIRS_PER_BATCH = 1 << 12
_WORDS_PER_BATCH = 1 << 20
# Per-document overhead, in words, added when sizing tiles to bound the number of pairs per tile.
_ROW_WORDS = 1000
_TILE_KEYS = ("bucket", "down", "across")
_PANEL_KEYS = ("bucket", "panel_down", "panel_across")
# Panel height and width in tiles, which amounts to a few megabytes of word count histograms.
_PANEL_SIDE = 8
_VERSION_KEYS = ("doc_id", "digest")


@tidy
def near_duplicate_classes(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
    tile_words: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` per document.

    Text is split on ASCII whitespace, with A to Z lowercased. A candidate pair matches if
    ``1 - edit_distance / max_length``, measured in words, is at least ``similarity``. Clusters are
    the connected components of the matches. Null texts and texts without words form one cluster.
    Rows with a null id never match and are always kept. Rows that share an id are all returned, in
    the same cluster. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    texts = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
    sketches = materialize(_sketch(texts, sketcher))
    digests = with_first_occurrence(
        sketches.select(*_VERSION_KEYS), ["digest"], "doc_id"
    )
    exact_duplicates = LookupTable(
        digests.filter("first < doc_id").distinct(), _VERSION_KEYS
    )
    edges = exact_duplicates.table.selectExpr("first AS a", "doc_id AS b")
    unique_docs = exact_duplicates.attach(sketches, _VERSION_KEYS, "copy").filter(
        "copy IS NULL"
    )
    unique_docs = unique_docs.select("doc_id", "n_words", "buckets")
    # This DataFrame is read twice, but materializing it only pays off if the join needs a shuffle.
    unique_docs = unique_docs if exact_duplicates.small else materialize(unique_docs)

    entries = unique_docs.selectExpr("doc_id", "n_words", "explode(buckets) AS bucket")
    members = SizedTable(
        with_first_occurrence(entries, ["bucket"], "doc_id").filter("first IS NOT NULL")
    ).table
    candidates, profiles = _filter_by_doc_ids(
        members, texts, sketches.select("doc_id", "n_words", "profile")
    )
    if not sketches.groupBy("doc_id").count().filter("count > 1").isEmpty():
        candidates = candidates.distinct()
        profiles = profiles.distinct()
    candidates = materialize(candidates)
    profiles = LookupTable(profiles, ["doc_id"], may_broadcast=False)

    other_members = members.filter(F.col("first") < F.col("doc_id"))
    representative_pairs = _screened(
        other_members.selectExpr("first AS a", "doc_id AS b"), profiles, similarity
    )
    edges = SizedTable(
        edges.union(_aligned(representative_pairs, candidates, similarity))
    ).table
    clusters = connected_components(edges)
    other_members = relabel(
        other_members.withColumn("class", F.col("doc_id")), "class", clusters, "bucket"
    )
    panels = _build_candidate_panels(
        materialize(other_members), profiles.table, tile_words
    )
    cluster_edges = SizedTable(_find_cluster_links(panels, candidates, similarity))
    if cluster_edges.count:
        clusters = connected_components(
            clusters.table.toDF("a", "b").union(cluster_edges.table)
        )

    doc_id = F.col("doc_id").cast("long")
    assignments = documents.select(doc_id.alias("doc_id"), doc_id.alias("class_id"))
    assignments = relabel(assignments, "class_id", clusters, "doc_id")
    return assignments.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, plus all rows with a null id.

    If several rows share that id, an arbitrary one is kept. All columns are preserved.
    """
    clusters = near_duplicate_classes(documents, similarity, sketcher).dropna()
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicates = LookupTable(
        id_counts.filter("NOT kept OR count > 1").drop("count"), ["doc_id"]
    )
    marker_col = unique_column_name(documents, "exception")
    marked_docs = duplicates.attach(documents, ["doc_id"], marker_col)
    unique_docs = marked_docs.filter(F.col(marker_col).isNull()).drop(marker_col)
    if duplicates.table.filter("kept").isEmpty():
        return unique_docs
    return unique_docs.union(
        marked_docs.filter(F.col(marker_col)["kept"])
        .drop(marker_col)
        .dropDuplicates(["doc_id"])
    )


def _sketch(texts: DataFrame, sketcher: OrderMinHash) -> DataFrame:
    """Compute each document's word digest, LSH buckets and hashed word histogram (``profile``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(
            batches, _BLOCK_BYTES, row_bytes=4 * _PROFILE_BINS
        ):
            words = TokenizedTexts.of(block["text"], WHITE_SPACE)
            hashes = words.vocabulary_hashes()[words.ids]
            row_offsets = np.arange(len(block) + 1)
            digests = map(
                xxhash.xxh3_128_digest, np.split(hashes, np.cumsum(words.counts)[:-1])
            )
            buckets = sketcher.sketch(hashes, words.counts)
            bins = segment_ids(words.counts) * _PROFILE_BINS + (
                hashes % _PROFILE_BINS
            ).view(np.int64)
            profiles = np.bincount(bins, minlength=len(block) * _PROFILE_BINS).clip(
                max=255
            )
            profiles = TextBuffer(
                profiles.astype(np.uint8), row_offsets * _PROFILE_BINS
            ).to_arrow()
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "digest": pa.array(digests, pa.binary()),
                    "n_words": words.counts,
                    "profile": profiles.cast(pa.binary()),
                    "buckets": pa.ListArray.from_arrays(
                        row_offsets * sketcher.sketches, buckets.ravel()
                    ),
                }
            )

    schema = (
        "doc_id LONG, digest BINARY, n_words LONG, profile BINARY, buckets ARRAY<LONG>"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _filter_by_doc_ids(ids_df: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Semi-join each table with ``ids_df`` on ``doc_id``."""
    id_lookup = LookupTable(ids_df.select("doc_id").distinct(), ["doc_id"])
    return [
        id_lookup.matching(df, ["doc_id"], "wanted").drop("wanted") for df in tables
    ]


def _screened(pairs: DataFrame, profiles: LookupTable, similarity: float) -> DataFrame:
    """Materialize the distinct pairs ``(a, b)`` that pass the word count filter.

    Random bucket collisions grow faster than the corpus, so prune them before shuffling any text.
    """
    pairs = SizedTable(pairs.distinct()).table
    pairs_with_profiles = profiles.attach(
        profiles.attach(pairs, ["b"], "theirs"), ["a"], "ours", "b"
    )

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = batch["n_words"].flatten().to_numpy()
            histograms = TextBuffer.of(batch["profiles"]).data.reshape(
                -1, _PROFILE_BINS
            )
            pair_indices = np.arange(len(n_words)).reshape(-1, 2)
            yield batch.select(["a", "b"]).filter(
                _passes_distance_bound(pair_indices, n_words, histograms, similarity)
            )

    pair_features = pairs_with_profiles.select(
        *("a", "b"),
        F.array("ours.n_words", "theirs.n_words").alias("n_words"),
        F.concat("ours.profile", "theirs.profile").alias("profiles"),
    )
    return SizedTable(
        pair_features.mapInArrow(filter_pairs, "a LONG, b LONG").distinct()
    ).table


def _aligned(pairs: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Return the pairs ``(a, b)`` whose texts meet the edit similarity threshold."""
    (required_texts,) = _filter_by_doc_ids(
        pairs.selectExpr("explode(array(a, b)) AS doc_id"), candidates
    )
    text_lookup = LookupTable(required_texts, ["doc_id"], may_broadcast=False)
    # Join key ``a`` can be skewed: a document has at most one representative per sketch, but a
    # representative can be paired with any number of documents.
    pairs_with_texts = text_lookup.attach(
        text_lookup.attach(pairs, ["b"], "theirs"), ["a"], "ours", "b"
    )
    concatenated_text = F.concat("ours.text", "theirs.text").alias("text")

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 2 * _BLOCK_BYTES):
            buffer = TextBuffer.of(block["text"])
            split_offsets = block["cut"].to_numpy()
            byte_lengths = np.column_stack(
                [split_offsets, buffer.lengths - split_offsets]
            ).ravel()
            words = TokenizedTexts.of(
                TextBuffer(buffer.data, offsets_of(byte_lengths)).to_arrow(),
                WHITE_SPACE,
            )
            lengths = words.counts.reshape(-1, 2)
            starts = offsets_of(words.counts)[:-1].reshape(-1, 2)
            max_edits = _max_edit_distance(lengths.max(axis=1), similarity)
            yield block.select(["a", "b"]).filter(
                within_edit_distance(words.ids, starts, lengths, max_edits)
            )

    text_pairs = pairs_with_texts.select(
        "a", "b", concatenated_text, F.octet_length("ours.text").alias("cut")
    )
    return text_pairs.mapInArrow(verify_pairs, "a LONG, b LONG")


def _build_candidate_panels(
    members: DataFrame, profiles: DataFrame, tile_words: int
) -> DataFrame:
    """Partition the remaining comparisons in multi-cluster buckets into panels of tiles.

    A tile compares one block of the documents ``outside`` the largest cluster with one block of the
    whole bucket. A document has one row per panel that needs it, with its block indices in ``down``
    and ``across``, or -1 if it is not on that axis. ``earlier`` lists the document's preceding
    multi-cluster buckets, so that each pair is compared only once.
    """
    weight = F.col("weight")
    cluster_weight = F.sum(F.col("n_words") + _ROW_WORDS)
    cluster_sizes = members.groupBy("bucket", "class").agg(
        cluster_weight.alias("weight")
    )
    grid_shapes = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct(weight, "class"))["class"].alias("largest"),
        F.ceil((F.sum(weight) - F.max(weight)) / tile_words).alias("down"),
        F.ceil(F.sum(weight) / tile_words).alias("across"),
    )
    multi_cluster_buckets = LookupTable(grid_shapes.filter("down > 0"), ["bucket"])
    entries = multi_cluster_buckets.matching(members, ["bucket"], "shape", "doc_id")
    memberships = F.sort_array(F.collect_set(F.struct("bucket", "shape"))).alias(
        "seats"
    )
    doc_memberships = entries.groupBy("doc_id", "n_words", "class").agg(memberships)
    entries = (
        doc_memberships.join(profiles, ["doc_id", "n_words"])
        .selectExpr("*", "posexplode(seats) AS (place, seat)")
        .selectExpr(
            *("class", "seat.*", *profiles.columns),
            "class != seat.shape.largest AS outside",
            "slice(seats.bucket, 1, place) AS earlier",
            "pmod(xxhash64(doc_id), seat.shape.down) AS down",
            "pmod(xxhash64(doc_id), seat.shape.across) AS across",
        )
    )

    def build_panels_sql(varying_axis: str) -> str:
        coords = {axis: f"{axis} div {_PANEL_SIDE}" for axis in ("down", "across")} | {
            varying_axis: "n"
        }
        struct_sql = f"struct({coords['down']} AS panel_down, {coords['across']} AS panel_across)"
        return f"transform(sequence(0L, (shape.{varying_axis} - 1) div {_PANEL_SIDE}), n -> {struct_sql})"

    panels_sql = f"array_union({build_panels_sql('down')}, if(outside, {build_panels_sql('across')}, array()))"
    return entries.selectExpr("*", f"inline({panels_sql})").selectExpr(
        *(*_PANEL_KEYS, "class", "outside", "earlier", *profiles.columns),
        f"if(outside AND down div {_PANEL_SIDE} = panel_down, down, -1) AS down",
        f"if(across div {_PANEL_SIDE} = panel_across, across, -1) AS across",
    )


def _iter_tiles(panel: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Yield each tile with ``columns``, ``down``, ``across`` and ``asks`` (true for query rows)."""

    def group_by_block(axis: str) -> list[tuple[int, np.ndarray]]:
        block_ids = panel[axis].to_numpy()
        return [
            (block_id, np.flatnonzero(block_ids == block_id))
            for block_id in np.unique(block_ids)
            if block_id >= 0
        ]

    for (tile_row, query_rows), (tile_col, target_rows) in product(
        group_by_block("down"), group_by_block("across")
    ):
        tile = panel.select(columns).take(np.concatenate([query_rows, target_rows]))
        tile = tile.append_column("down", pa.array(np.full(len(tile), tile_row)))
        tile = tile.append_column("across", pa.array(np.full(len(tile), tile_col)))
        yield tile.append_column(
            "asks", pa.array(np.arange(len(tile)) < len(query_rows))
        )


def _find_cluster_links(
    panels: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return edges ``(a, b)`` between clusters connected by matching pairs within each tile."""
    passthrough_schema = panels.drop(
        "panel_down", "panel_across", "down", "across"
    ).schema

    def filter_panel(panel: pa.RecordBatch) -> pa.RecordBatch | None:
        tiles = _iter_tiles(panel, passthrough_schema.names)
        filtered_tiles = [
            tile.take(np.unique(_find_candidate_pairs(tile, similarity)))
            for tile in tiles
        ]
        return pa.concat_batches(filtered_tiles) if filtered_tiles else None

    def merge_clusters(tile: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(tile["text"], WHITE_SPACE)
        pairs = _find_candidate_pairs(tile, similarity)
        cluster_ids, cluster_indices = np.unique(
            tile["class"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(cluster_ids))
        for batch_slice in slice_by_weight(
            words.counts[pairs].sum(axis=1), _WORDS_PER_BATCH
        ):
            pair_roots = roots[cluster_indices[pairs[batch_slice]]]
            is_cross_cluster = pair_roots[:, 0] != pair_roots[:, 1]
            pending_pairs = pairs[batch_slice][is_cross_cluster]
            starts = offsets_of(words.counts)[pending_pairs]
            lengths = words.counts[pending_pairs]
            max_edits = _max_edit_distance(lengths.max(axis=1), similarity)
            matched_roots = pair_roots[is_cross_cluster][
                within_edit_distance(words.ids, starts, lengths, max_edits)
            ]
            roots = local_connected_components(len(cluster_ids), *matched_roots.T)[
                roots
            ]
        edges = pa.record_batch({"a": cluster_ids[roots], "b": cluster_ids})
        return edges.filter(cluster_ids[roots] < cluster_ids)

    schema = f"{passthrough_schema.toDDL()}, down LONG, across LONG, asks BOOLEAN"
    candidates = SizedTable(map_tiles(panels, _PANEL_KEYS, filter_panel, schema)).table
    (required_texts,) = _filter_by_doc_ids(candidates, texts)
    return map_tiles(
        candidates.join(required_texts.hint("merge"), "doc_id"),
        _TILE_KEYS,
        merge_clusters,
        "a LONG, b LONG",
    )


def _find_candidate_pairs(tile: pa.RecordBatch, similarity: float) -> np.ndarray:
    """Return cross-cluster row pairs that share no earlier bucket and pass the distance bound."""
    cluster_ids, is_outside_largest, is_query, n_words = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("class", "outside", "asks", "n_words")
    )
    profiles = TextBuffer.of(tile["profile"]).data.reshape(len(tile), -1)
    query_rows = np.flatnonzero(is_query)
    target_rows = np.flatnonzero(~is_query)
    should_compare = ~is_outside_largest[target_rows] | (
        cluster_ids[query_rows, None] < cluster_ids[target_rows]
    )
    query_indices, target_indices = (
        should_compare & ~_shares_earlier_bucket(tile["earlier"], is_query)
    ).nonzero()
    pairs = np.column_stack([query_rows[query_indices], target_rows[target_indices]])
    return pairs[_passes_distance_bound(pairs, n_words, profiles, similarity)]


def _passes_distance_bound(
    pairs: np.ndarray, n_words: np.ndarray, profiles: np.ndarray, similarity: float
) -> np.ndarray:
    """Check whether each pair's edit distance lower bound is within the allowed distance."""
    shorter, longer = np.where(np.less(*n_words[pairs.T]), pairs.T, pairs.T[::-1])

    # Lower bound: the length difference plus one edit per unmatched word in the shorter text.
    min_edits = n_words[longer] - n_words[shorter]
    for start in range(0, len(min_edits), _PAIRS_PER_BATCH):
        batch_slice = slice(start, start + _PAIRS_PER_BATCH)
        counts = profiles[shorter[batch_slice]]
        min_edits[batch_slice] += (
            counts - np.minimum(counts, profiles[longer[batch_slice]])
        ).sum(1, dtype=np.uint16)
    return min_edits <= _max_edit_distance(n_words[longer], similarity)


def _shares_earlier_bucket(
    earlier_buckets: pa.ListArray, is_query: np.ndarray
) -> np.ndarray:
    """Return a query-by-target boolean matrix marking the pairs that share an earlier bucket."""
    buckets = earlier_buckets.flatten().to_numpy()
    row_indices = segment_ids(earlier_buckets.value_lengths().to_numpy())
    shared_buckets = np.intersect1d(
        buckets[is_query[row_indices]], buckets[~is_query[row_indices]]
    )
    membership = np.zeros((len(is_query), len(shared_buckets)), np.float32)
    if len(shared_buckets):
        col_indices = np.searchsorted(shared_buckets, buckets).clip(
            max=len(shared_buckets) - 1
        )
        is_shared = shared_buckets[col_indices] == buckets
        membership[row_indices[is_shared], col_indices[is_shared]] = 1
    return membership[is_query] @ membership[~is_query].T > 0


def _max_edit_distance(max_lengths: np.ndarray, similarity: float) -> np.ndarray:
    return np.floor((1 - similarity) * max_lengths + 1e-6).astype(np.int64)
