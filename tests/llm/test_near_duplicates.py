import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spellgrid.llm import near_duplicates
from spellgrid.llm.alignment import within_edit_distance
from spellgrid.llm.components import connected_components
from spellgrid.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from spellgrid.llm.order_minhash import OrderMinHash
from spellgrid.llm.texts import WHITE_SPACE, TokenizedTexts
from spellgrid.llm.vectors import offsets_of
from tests.llm.support import (
    make_documents,
    edit_distance,
    edge_case_rows,
    executed_plan,
    random_text,
    smallest_connected,
)
from tests.support import make_dataframe, collect_sorted

SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


def sketches(texts, sketcher):
    words = TokenizedTexts.of(pa.array(texts), WHITE_SPACE)
    return sketcher.sketch(words.vocabulary_hashes()[words.ids], words.counts)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


def replace_fifth_of_words(rng, text, evenly):
    words = text.split()
    indices = range(len(words))
    for i in indices[2::5] if evenly else rng.sample(indices, len(words) // 5):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(SEQUENCES, SEQUENCES, st.integers(-1, 1)), min_size=1, max_size=5
    )
)
def test_banded_alignment_matches_full_edit_distance(cases):
    cases = [*cases, (list(range(60)), [*range(15, 60), *range(15)], 0)]
    sequences = [sequence for case in cases for sequence in case[:2]]
    lengths = np.array([len(sequence) for sequence in sequences])
    symbols = np.array(sum(sequences, []), np.int32)
    starts = offsets_of(lengths)[:-1]
    max_edits = np.array(
        [edit_distance(left, right) + slack for left, right, slack in cases]
    )
    is_similar = within_edit_distance(
        symbols, starts.reshape(-1, 2), lengths.reshape(-1, 2), max_edits
    )
    assert is_similar.tolist() == [slack >= 0 for *_, slack in cases]


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [random_text(n, 300) for n in range(6)]
    texts = [" ".join(parts), " ".join(parts).replace("a", "A"), " ".join(parts[::-1])]
    texts += ["a b " * 20, "a b " * 200]
    signatures = sketches(texts, OrderMinHash(sketches=400))
    assert (signatures[0] == signatures[1]).all()
    assert (signatures[0] == signatures[2]).mean() < 0.1
    assert (signatures[3] == signatures[4]).mean() < 0.05
    assert (sketches(texts[3:4], OrderMinHash(sketches=400)) == signatures[3]).all()


@pytest.mark.parametrize("evenly", [False, True])
@pytest.mark.parametrize("length", [5, 10, 200])
def test_near_duplicates_at_edit_threshold_share_a_sketch(length, evenly):
    # The texts and their corrupted copies are synthetic.
    rng = random.Random(2)
    texts = [random_text(n, length) for n in range(1000)]
    copies = [replace_fifth_of_words(rng, text, evenly) for text in texts]
    collisions = sketches(texts, OrderMinHash()) == sketches(copies, OrderMinHash())
    assert collisions.any(axis=1).mean() >= 0.995


def test_near_duplicates_at_edit_threshold_are_clustered(spark):
    # The texts and their corrupted copies are synthetic.
    rng, texts = random.Random(3), [random_text(n, 5 * n) for n in range(1, 21)]
    texts += [
        replace_fifth_of_words(rng, text, evenly)
        for evenly in (False, True)
        for text in texts
    ]
    result = near_duplicate_classes(make_documents(spark, list(enumerate(texts))))
    assert collect_sorted(result) == [(n, n % 20, n < 20) for n in range(60)]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("count", [1, 3])
def test_clusters_match_all_pairs_alignment_within_buckets(spark, count):
    rng = random.Random(0)
    passage = random_text(0, 30)
    # With few sketches and a shared passage, most near duplicates do not match their bucket's first document.
    sketcher = OrderMinHash(picks=1, sketches=count)
    originals = [f"{passage} {random_text(n, 12)}" for n in range(1, 16)]
    texts = [
        apply_random_edits(rng, rng.choice(originals + originals[:1] * 9), n % 6)
        for n in range(90)
    ]
    buckets = sketches(texts, sketcher)
    words = [text.split() for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if (buckets[a] == buckets[b]).any()
        and 5 * edit_distance(words[a], words[b]) <= max(len(words[a]), len(words[b]))
    ]
    component_ids = smallest_connected(range(90), edges)
    first_doc_edges = [
        (a, b) for a, b in edges if a in (buckets == buckets[b]).argmax(axis=0)
    ]
    assert smallest_connected(range(90), first_doc_edges) != component_ids
    corpus = make_documents(spark, list(enumerate(texts)))
    result = near_duplicate_classes(corpus, sketcher=sketcher, tile_words=8000)
    assert collect_sorted(result) == [
        (n, root, n == root) for n, root in component_ids.items()
    ]


def test_keeps_one_document_per_cluster_and_all_unique_documents(spark):
    rng = random.Random(1)
    long_text = dict(edge_case_rows())[903]
    rows = [(n, random_text(n, 200)) for n in range(20)]
    rows += [
        (100 + n, apply_random_edits(rng, random_text(n % 10, 200), n % 5))
        for n in range(60)
    ]
    rows += [
        (200, f"{random_text(0, 130)} {random_text(50, 70)}"),
        (999, apply_random_edits(rng, long_text, 300)),
    ]
    corpus = make_documents(spark, rows + edge_case_rows())
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    assert [n for n, in collect_sorted(deduplicated, "doc_id")] == [
        None,
        -7,
        *range(20),
        200,
        900,
        903,
        904,
        905,
    ]


def test_false_positive_candidates_are_pruned_before_alignment(spark, monkeypatch):
    # The texts are synthetic: all share a passage, and only the last is a near duplicate.
    texts = [f"{random_text(0, 40)} {random_text(n, 40)}" for n in range(1, 21)]
    texts.append(f"{texts[0]} more")
    fetched_pairs = []
    original_aligned = near_duplicates._aligned

    def aligned_spy(pairs, *args):
        fetched_pairs.extend(collect_sorted(pairs))
        return original_aligned(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", aligned_spy)
    result = near_duplicate_classes(make_documents(spark, list(enumerate(texts))))
    assert collect_sorted(result) == [(n, n % 20, n < 20) for n in range(21)]
    assert fetched_pairs == [(0, 20)]


@pytest.mark.parametrize("tile_words, most_copies", [(8000, 1), (3000, 5)])
def test_skewed_bucket_is_not_replicated_for_every_tile(
    spark, monkeypatch, tile_words, most_copies
):
    class SingleBucketMinHash(OrderMinHash):
        def sketch(self, words, counts):
            return np.zeros((len(counts), self.sketches), np.int64)

    # The texts are synthetic: 30 unrelated documents, each with one near duplicate.
    texts = [f"{random_text(n % 30, 20)} x{n}" for n in range(60)]
    call_stats = []
    original_map_tiles = near_duplicates.map_tiles

    def map_tiles_spy(df, *args):
        call_stats.append((df.count(), executed_plan(df).count("posexplode")))
        return original_map_tiles(df, *args)

    monkeypatch.setattr(near_duplicates, "map_tiles", map_tiles_spy)
    corpus = make_documents(spark, list(enumerate(texts)))
    result = near_duplicate_classes(
        corpus, sketcher=SingleBucketMinHash(sketches=1), tile_words=tile_words
    )
    assert collect_sorted(result) == [(n, n % 30, n < 30) for n in range(60)]
    num_rows, num_explodes = call_stats[0]
    assert num_rows <= most_copies * len(texts)
    assert num_explodes == 1


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [*pairwise(range(5, 45)), *[(100, n) for n in range(70, 100)], (200, 200)]
    component_ids = dict(
        connected_components(
            make_dataframe(spark, edges, "a LONG, b LONG")
        ).table.collect()
    )
    expected = smallest_connected({node for edge in edges for node in edge}, edges)
    assert {node: component_ids.get(node, node) for node in expected} == expected
