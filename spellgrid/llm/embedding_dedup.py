"""Deduplicate embeddings by cosine similarity, keeping one vector per connected component.

Exact duplicates are first collapsed into one vector with a count. Candidates are the vectors that
share an LSH cell (see ``lattice``); each cell's similarities are computed as one matrix product,
and an oversized cell is split into tiles that together cover all its pairs. Pairs are never
shuffled: each task returns a count and one spanning edge per vector, and a pair is counted only
in the shared cell with the smallest key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.components import (
    connected_components,
    local_connected_components,
    relabel,
)
from spellgrid.llm.frames import LookupTable, digest, materialize, tidy
from spellgrid.llm.lattice import LatticeHash
from spellgrid.llm.tiles import map_tiles

_DIGEST_FIELD = "digest STRUCT<high: LONG, low: LONG>"


@tidy
def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find near duplicates and return ``vec_id, n_links, component_id, kept`` for each vector.

    Two vectors are linked if they share a cell and their cosine similarity, in double precision,
    is at least ``threshold``; a pair exactly at the threshold shares a cell with probability
    ``recall``. ``component_id`` is the smallest id in the component, and that vector is ``kept``.

    A vector that is null, empty, zero, or contains a null or non-finite value is invalid and never
    linked. Vectors of different lengths are never linked to each other. A row with a null id has
    no links and is kept. Rows with duplicate ids are each returned and counted, and share a
    component if valid. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
        & F.exists("embedding", lambda x: x != 0)
    )
    key = F.when(is_valid, digest("embedding"))
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), "embedding", key.alias("digest")
    )
    distinct_vectors = (
        vectors.filter(F.col("digest").isNotNull())
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    hasher = LatticeHash.sized_for(embeddings.count(), threshold, recall, seed)
    indexed = materialize(_with_cells(distinct_vectors, hasher))
    tile_links = materialize(_find_links_in_cells(indexed, threshold, tile_rows))

    leaders = connected_components(
        tile_links.select(F.col("vec_id").alias("a"), F.col("leader").alias("b"))
    )
    link_counts = tile_links.drop("leader").union(
        indexed.select("digest", "vec_id", F.col("copies") - 1)
    )
    linked = (
        link_counts.filter("links > 0")
        .groupBy("digest", F.col("vec_id").alias("component"))
        .agg(F.sum("links").alias("links"))
    )
    component_lookup = LookupTable(
        relabel(linked, "component", leaders, "digest"), ["digest"]
    )
    joined = component_lookup.attach(
        vectors.drop("embedding"), ["digest"], "outcome", "vec_id"
    )
    component = F.coalesce("outcome.component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("outcome.links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_cells(distinct_vectors: DataFrame, hasher: LatticeHash) -> DataFrame:
    @F.arrow_udf("ARRAY<LONG>")
    def cells_udf(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        keys = np.empty((len(vectors), hasher.tables * (1 + hasher.probes)), np.int64)
        for length in np.unique(lengths):
            mask = lengths == length
            keys[mask] = hasher.cells(_l2_normalize(vectors.filter(mask))) + length
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    return distinct_vectors.withColumn("cells", cells_udf("embedding"))


def _find_links_in_cells(
    indexed: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each linked vector's ``links`` count and local component ``leader``, per tile."""
    entries = indexed.withColumn("cell", F.explode("cells"))
    sizes = entries.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    entries = LookupTable(sizes.filter("parts > 1"), ["cell"]).attach(
        entries, ["cell"], "full", "digest"
    )
    num_parts = F.coalesce("full.parts", F.lit(1))
    tiles = (
        entries.withColumn("part", F.pmod("digest.high", num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("full", "other")
    )

    def verify_candidates(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        unit_vectors = _l2_normalize(tile["embedding"])
        part = tile["part"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(part == low)
        right = np.flatnonzero(part == high)
        is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if low == high:
            is_match &= left[:, None] < right
        if not is_match.any():
            return None
        is_match &= ~_shares_earlier_cell(
            _to_matrix(tile["cells"]), left, right, tile["cell"][0].as_py()
        )
        if not is_match.any():
            return None

        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += is_match @ copies[right]
        link_counts[right] += copies[left] @ is_match
        ids, rank = np.unique(tile["vec_id"].to_numpy(), return_inverse=True)
        left_idx, right_idx = is_match.nonzero()
        leaders = ids[
            local_connected_components(
                len(ids), rank[left[left_idx]], rank[right[right_idx]]
            )[rank]
        ]
        id_columns = {name: tile[name] for name in ("digest", "vec_id")}
        return pa.record_batch(
            {**id_columns, "links": link_counts, "leader": leaders}
        ).filter(link_counts > 0)

    schema = f"{_DIGEST_FIELD}, vec_id LONG, links LONG, leader LONG"
    return map_tiles(tiles, ["cell", "low", "high"], verify_candidates, schema)


def _shares_earlier_cell(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray, cell: int
) -> np.ndarray:
    """Return a mask of the ``left``, ``right`` pairs that also share a cell with a smaller key."""
    rows = (cells < cell).nonzero()[0]
    keys = cells[cells < cell]
    _, key_indices, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_shared = counts[key_indices] > 1
    membership = np.zeros((len(cells), np.count_nonzero(counts > 1)), np.float32)
    membership[rows[is_shared], (np.cumsum(counts > 1) - 1)[key_indices[is_shared]]] = 1
    return membership[left] @ membership[right].T > 0


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    values = _to_matrix(vectors).astype(np.float64)
    # Dividing by the largest component first keeps the squares from overflowing.
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
