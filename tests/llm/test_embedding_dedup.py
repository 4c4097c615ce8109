import numpy as np
import pytest
from pyspark.sql import functions as F

from spellgrid.llm.embedding_dedup import embedding_duplicates
from spellgrid.llm.lattice import NEIGHBOURS, LatticeHash, nearest_lattice_points
from tests.llm.support import smallest_connected
from tests.support import NAN, make_dataframe, collect_sorted


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings(spark, rows):
    df = make_dataframe(
        spark, rows, "vec_id LONG, embedding ARRAY<DOUBLE>"
    ).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in ("digest", "cell", "kept")})


def test_no_neighbouring_lattice_point_is_closer_than_decoded_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert len(NEIGHBOURS) == 240 and (np.square(NEIGHBOURS).sum(1) == 2).all()
    assert (nearest.sum(1) % 2 == 0).all() and (np.ptp(nearest % 1, axis=1) == 0).all()
    assert ((points - nearest) @ NEIGHBOURS.T <= 1).all()


@pytest.mark.parametrize("rows", [500, 50_000, 50_000_000])
def test_pairs_at_threshold_share_a_cell_for_any_table_size(rows):
    rng = np.random.default_rng(1)
    hasher = LatticeHash.sized_for(rows, 0.9, 0.99)
    vectors = normalize(rng.normal(size=(500, 64)))
    cells = zip(hasher.cells(vectors), hasher.cells(rotate_vectors(rng, vectors, 0.9)))
    assert np.mean([bool(set(left) & set(right)) for left, right in cells]) >= 0.97


def test_recall_against_brute_force_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(600, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:300], 0.9001),
            rotate_vectors(rng, base[300:], 0.8999),
        ]
    )
    expected = (vectors @ vectors.T >= 0.9).sum(1) - 1
    result = embedding_duplicates(
        make_embeddings(spark, list(enumerate(vectors.tolist())))
    )
    actual = np.array(
        [num_links for _, num_links in collect_sorted(result, "vec_id", "n_links")]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.96 * expected.sum()


@pytest.mark.usefixtures("no_broadcasts")
def test_skewed_cells_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = normalize(rng.normal(size=(40, 16)))
    angles = np.arange(12) * 0.25
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    cluster = rotate_vectors(rng, base[[0] * 70], 0.995)
    vectors = rng.permutation(
        np.vstack([base, cluster, cluster[[1] * 30], 5 * base[[2]], arc])
    )
    is_similar = normalize(vectors) @ normalize(vectors).T >= 0.9
    component_ids = smallest_connected(
        range(len(vectors)), zip(*np.triu(is_similar).nonzero())
    )
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    result = embedding_duplicates(embeddings, tile_rows=16)
    assert collect_sorted(result) == [
        (n, is_similar[n].sum() - 1, root, n == root)
        for n, root in component_ids.items()
    ]


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        *[(23, [-1.0, 2.0])] * 2,
        (None, [1.0, 1.0]),
    ]
    assert collect_sorted(embedding_duplicates(make_embeddings(spark, rows))) == [
        (None, 0, None, True),
        *[(n, 0, n, True) for n in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]


def test_handles_empty_input(spark):
    assert embedding_duplicates(make_embeddings(spark, [])).collect() == []
