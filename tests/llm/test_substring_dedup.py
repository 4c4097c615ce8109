import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spellgrid.llm.induced_sorting import ArraySpiller, sorted_suffixes
from spellgrid.llm.substring_dedup import remove_repeated_substrings
from spellgrid.llm.suffix_arrays import PADDING
from tests.llm.support import make_documents, sort_rows, edge_case_rows, random_text
from tests.support import read_parquet_rows

PIECE = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=5)
PIECES = st.tuples(PIECE, st.integers(1, 9))


def brute_force(rows, min_length):
    seen = set()
    for doc_id, text in sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(text[start : start + min_length])
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removed_mask)
        ]
        cleaned_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), spans, cleaned_bytes


def assert_matches_brute_force(spark, rows, min_length, **kwargs):
    result = remove_repeated_substrings(
        make_documents(spark, rows), min_length, **kwargs
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, min_length))


@settings(max_examples=120, deadline=None)
@given(
    st.lists(PIECES, max_size=15),
    st.sampled_from([1, 2, 7, 999]),
    st.sampled_from([2, 9, 999]),
)
def test_induced_sorting_matches_builtin_sort(
    tmp_path_factory, segments, depth, memory_items
):
    text = b"".join(bytes(pattern) * repeats for pattern, repeats in segments)
    symbols = np.frombuffer(text + bytes(PADDING), np.uint8)
    spiller = ArraySpiller(str(tmp_path_factory.getbasetemp()), memory_items)
    actual = [
        pair
        for batch in sorted_suffixes(symbols, 256, depth, spiller)
        for pair in zip(*batch)
    ]
    prefixes = [text[start : start + depth] for start, _ in actual]
    assert sorted(start for start, _ in actual) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    adjacent_pairs = zip([b"", *prefixes], prefixes)
    assert [lcp for _, lcp in actual] == [
        len(os.path.commonprefix(p)) for p in adjacent_pairs
    ]


def test_sorting_peak_memory_is_below_shard_size(tmp_path):
    symbols = np.random.default_rng(0).integers(
        3, size=1_000_000 + PADDING, dtype=np.uint8
    )
    tracemalloc.start()
    try:
        batches = sorted_suffixes(
            symbols, 3, 16, ArraySpiller(str(tmp_path), memory_items=2048)
        )
        assert sum(len(suffixes) for suffixes, _ in batches) == 1_000_000
        assert tracemalloc.get_traced_memory()[1] < symbols.nbytes
    finally:
        tracemalloc.stop()


def test_handles_document_boundaries_overlaps_and_edge_cases(spark):
    text = random_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (5, text),
        (4, f"<{text[300:400]}>"),
        (6, f"<{text[500:599]}>"),
        (7, text[:60]),
        (8, text[60:130]),
        (9, f"{text[:100]}{text[700:800]}"),
        (10, "ab" * 40_000),
        (11, "é" * 70),
        *edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.usefixtures("no_broadcasts")
def test_frequent_passage_is_split_across_shards(spark, tmp_path):
    rng, passage = random.Random(0), random_text(1, 8)

    def noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 25)))

    rows = [(n * 13 % 301, noise() + passage * (n % 3) + noise()) for n in range(301)]
    spiller = ArraySpiller(str(tmp_path), memory_items=300)
    assert_matches_brute_force(
        spark, rows, 12, shard_bytes=2500, block_bytes=9000, spill=spiller
    )


def test_stored_corpus_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(data_dir, "documents")
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short"), (3, None)]])
def test_handles_empty_input_and_texts_below_min_length(spark, rows):
    assert_matches_brute_force(spark, rows, 100)
