import os

from spellgrid.llm import queries, queries_sql
from spellgrid.llm.decontamination import (
    benchmark_overlap,
    decontaminate,
    longest_matches,
)
from tests.llm.support import (
    make_documents,
    sort_rows,
    edge_case_rows,
    executed_plan,
    random_text,
    extract_words,
)
from tests.support import assert_matches_sql, make_dataframe, collect_sorted

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM = random_text(1, 30).split()
ITEMS = [
    (10, " ".join(ITEM)),
    (9, " ".join(ITEM[5:25])),
    (9, "What is 2+2?"),
    (11, "echo " * 20),
    (12, "?!"),
    (13, None),
    (None, "an item without an id"),
]
ROWS = [
    (1, f"{random_text(2, 247)} {' '.join(ITEM[:13])}"),
    (2, f"{random_text(3, 248)} {' '.join(ITEM[:13])}"),
    (3, " ".join(ITEM[:12])),
    (4, " ".join(ITEM[12:24])),
    (5, "; ".join(ITEM) + " WHAT is\n2 2"),
    (6, "echo " * 500),
    (7, "An item, without an ID"),
    *edge_case_rows(),
]


def make_benchmark(spark, items=ITEMS):
    return make_dataframe(spark, items, "item_id LONG, text STRING")


def brute_force_overlap(text):
    words = extract_words(text, WORD)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = extract_words(item_text, WORD)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
        contaminated,
    )


def test_overlap_matches_brute_force(spark):
    overlaps = benchmark_overlap(
        make_documents(spark, ROWS), make_benchmark(spark), shard_bytes=3000
    ).collect()
    actual = []
    for row in overlaps:
        hit_positions = [
            i for start, length in row.spans for i in range(start, start + length)
        ]
        assert row.n_hit == len(hit_positions)
        actual.append(
            (row.doc_id, row.n_words, hit_positions, row.item_ids, row.contaminated)
        )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_overlap(text)) for doc_id, text in ROWS
    )


def test_only_contaminated_rows_are_removed(spark):
    corpus = make_documents(spark, ROWS)
    cleaned = decontaminate(corpus, make_benchmark(spark))
    assert cleaned.columns == corpus.columns
    assert collect_sorted(cleaned, "doc_id", "text") == sort_rows(
        r for r in ROWS if r[0] not in (1, 5, 6, 7)
    )
    assert (
        executed_plan(decontaminate(corpus, make_benchmark(spark))).count("overlap(")
        == 1
    )


def test_longest_matches_have_correct_lengths_and_offsets(spark):
    words_by_doc = {doc_id: extract_words(text, WORD) for doc_id, text in ROWS[:4]}
    matches = longest_matches(
        make_documents(spark, ROWS[:4]), make_benchmark(spark, ITEMS[:1])
    ).collect()
    suffixes = [words[i:] for words in words_by_doc.values() for i in range(len(words))]
    max_lengths = [
        max(len(os.path.commonprefix([ITEM[i:], s])) for s in suffixes)
        for i in range(30)
    ]
    assert {row.item_start: row.length for row in matches} == {
        i: n for i, n in enumerate(max_lengths) if n
    }
    for row in matches:
        doc_suffix = words_by_doc[row.doc_id][row.doc_start :]
        assert doc_suffix[: row.length] == ITEM[row.item_start :][: row.length]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        benchmark_overlap(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    assert decontaminate(
        make_documents(spark, ROWS), make_benchmark(spark, [])
    ).count() == len(ROWS)


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert "Exchange" not in executed_plan(result)
    assert assert_matches_sql(result, queries_sql.BENCHMARK_CONTAMINATION, data_dir) > 0
