import random

import pytest

from spellgrid.llm.line_dedup import remove_repeated_lines
from spellgrid.llm.queries import repeated_lines
from tests.llm.support import make_documents, sort_rows, edge_case_rows, executed_plan
from tests.support import collect_sorted


def brute_force(rows, min_run):
    seen = set()
    for doc_id, text in sort_rows(rows):
        lines, removed = text.split("\n"), set()
        non_blank_lines = [
            (line_number, line.strip())
            for line_number, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank_lines) - min_run + 1):
            line_numbers, run = zip(*non_blank_lines[start : start + min_run])
            if run in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        cleaned_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        yield doc_id, cleaned_text, len(lines), sorted(removed)


def assert_matches_brute_force(spark, rows, min_run, gram_lines):
    cleaned = remove_repeated_lines(make_documents(spark, rows), min_run, gram_lines)
    actual = collect_sorted(cleaned, "doc_id", "text", "n_lines", "removed_lines")
    assert actual == list(brute_force(rows, min_run))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("min_run, gram_lines", [(1, 1), (3, 2), (6, 2)])
def test_winnowing_finds_all_repeated_runs(spark, min_run, gram_lines):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "c", "d", ""]
    rows = [(n * 7 % 101, "\n".join(rng.choices(lines, k=n % 30))) for n in range(101)]
    assert_matches_brute_force(
        spark, [*rows, (None, "a\nb\nc\nd")], min_run, gram_lines
    )


def test_query_removes_repeated_runs_of_any_length(spark, tmp_path):
    cases = [
        (None, "top", "top"),
        (1, "a\nb\nc\nd", "a\nb\nc\nd"),
        (2, "b", ""),
        (3, "e\n c\r\n\nf\ne\ntop", "e\n\nf"),
        (4, "g\na\n\nb\nh", "g\nh"),
        (5, "a\n\nb\n\nc\n\nd", ""),
        (6, "i\n\nj", "i\n\nj"),
        (7, None, None),
    ]
    corpus = make_documents(spark, [case[:2] for case in cases])
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    cleaned = repeated_lines(spark, str(tmp_path))
    assert collect_sorted(cleaned, "doc_id", "text") == [
        (doc_id, expected) for doc_id, _, expected in cases
    ]


def test_handles_document_with_many_lines(spark):
    text = "\n".join(f"line {n % 30_000}" for n in range(50_000))
    assert_matches_brute_force(
        spark, [(1, text), (2, "line 7\nline 8\nline 9\nnew")], 3, 2
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_texts_without_repeated_runs_are_unchanged(spark, rows):
    cleaned = remove_repeated_lines(make_documents(spark, rows), 1, 1)
    assert collect_sorted(cleaned, "doc_id", "text") == sort_rows(rows)
    assert not any(
        node in executed_plan(cleaned) for node in ("Python", "Arrow", "Pandas")
    )
