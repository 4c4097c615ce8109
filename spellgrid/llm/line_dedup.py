"""Delete later copies of runs of lines, found by winnowing, with built-in functions only.

Every ``gram_lines`` consecutive lines are hashed, and of each window of such hashes the smallest is
a fingerprint. The window is sized so that two equal runs of ``min_run`` lines are sure to choose
the same fingerprint at the same place. Positions are joined on their fingerprints, and the shared
ones are extended in both directions to every run of ``min_run`` lines around them. Each extended
run is compared with its earliest occurrence only, never with all the others, and overlapping runs
join up to the whole match. Winnowing skips lines, so to find single ones, each is a fingerprint.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.frames import (
    LookupTable,
    materialize,
    unique_column_name,
    tidy,
    with_first_occurrence,
)


def remove_repeated_lines(
    documents: DataFrame,
    min_run: int = 3,
    gram_lines: int = 2,
    single_lines: bool = False,
) -> DataFrame:
    """Delete each line inside a run of ``min_run`` lines that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same document; runs
    are sought in the input. Lines end at line feeds and are compared by 64-bit hashes, without
    leading or trailing blanks. Blank lines do not count, and go only from the inside of a run.
    With ``single_lines``, every other line that also stands earlier is deleted too.

    Rewrites ``text`` and adds ``n_lines`` and ``removed_lines`` (numbered from 0), replacing any
    columns of those names. A null text stays null and has no lines. Rows without an id are the
    earliest; rows that share an id are ordered by a hash of their text, and if that is equal too
    they are treated alike. No rows give no rows.
    """
    if not 1 <= gram_lines <= min_run:
        raise ValueError("gram_lines must be from 1 to min_run")
    name = unique_column_name(documents, "repeats")
    repeats = _find_repeated_lines(documents, min_run, gram_lines, single_lines)
    marked = LookupTable(repeats, ["doc_id", "version"]).attach(
        documents, _document_key_columns(), name
    )
    removed = F.col(name)["lines"]
    lines = F.split("text", "\n")

    def remaining(all_lines: Column) -> Column:
        numbers = F.array_except(_index_range(F.size(all_lines)), removed)
        return F.array_join(
            F.transform(numbers, lambda number: all_lines[number]), "\n"
        )

    changes = {
        "text": F.when(removed.isNull(), F.col("text")).otherwise(
            _bind_once(lines, remaining)
        ),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
        "removed_lines": F.coalesce(removed, F.array()),
    }
    return marked.withColumns(changes).drop(name)


@tidy
def _find_repeated_lines(
    documents: DataFrame, min_run: int, gram_lines: int, single_lines: bool
) -> DataFrame:
    lines = _find_duplicate_run_lines(documents, min_run, gram_lines)
    if single_lines:
        lines = materialize(lines).unionByName(_find_duplicate_single_lines(documents))
    per_text = lines.groupBy("doc_id", "version")
    return per_text.agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _find_duplicate_single_lines(documents: DataFrame) -> DataFrame:
    place = F.struct("doc_id", "version", F.col("number").alias("line"))
    lines = documents.select(*_document_key_columns(), F.inline(_hashed_lines()))
    lines = materialize(lines.select("hash", place.alias("at")))
    return (
        with_first_occurrence(lines, ["hash"], "at").filter("at > first").select("at.*")
    )


def _find_duplicate_run_lines(
    documents: DataFrame, min_run: int, gram_lines: int
) -> DataFrame:
    window = min_run - gram_lines + 1
    chosen = _bind_once(
        _hashed_lines(), lambda lines: _winnow(lines, gram_lines, window)
    )
    place = F.struct(
        "doc_id", "version", F.col("around")[window - 1]["number"].alias("line")
    )
    positions = documents.select(*_document_key_columns(), F.inline(chosen))
    positions = materialize(
        positions.select("fingerprint", "around", place.alias("at"))
    )
    matches = with_first_occurrence(positions, ["fingerprint"], "at").filter(
        "first IS NOT NULL"
    )

    extensions = F.array(
        *[F.slice("around", left + 1, min_run) for left in range(window)]
    )
    run = F.col("run")
    top = run[0]["number"]
    bottom = run[min_run - 1]["number"]
    runs = materialize(
        matches.withColumn("run", F.explode(extensions))
        .filter(top.isNotNull() & bottom.isNotNull())
        .select(
            "fingerprint",
            F.xxhash64(run["hash"]).alias("content"),
            F.col("at").withField("line", top).alias("at"),
            bottom.alias("bottom"),
        )
    )

    later = with_first_occurrence(runs, ["fingerprint", "content"], "at").filter(
        "at > first"
    )
    covered = F.explode(F.sequence("at.line", "bottom")).alias("line")
    return later.select("at.doc_id", "at.version", covered)


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("version")]


def _hashed_lines() -> Column:
    """The ``number`` and ``hash`` of each line that is not blank."""

    def hashed(line: Column, number: Column) -> Column:
        content = F.btrim(line, F.lit(" \t\r"))
        return F.struct(number.alias("number"), F.xxhash64(content).alias("hash"))

    lines = F.transform(F.split("text", "\n"), hashed)
    return F.filter(lines, lambda line: line["hash"] != F.xxhash64(F.lit("")))


def _winnow(lines: Column, gram_lines: int, window: int) -> Column:
    """Each window's smallest gram as a ``fingerprint``, with the lines ``around`` it."""

    def gram(start: Column) -> Column:
        hashes = [lines[start + offset]["hash"] for offset in range(gram_lines)]
        return F.struct(F.xxhash64(*hashes).alias("hash"), start.alias("start"))

    def minima(grams: Column) -> Column:
        def smallest(start: Column) -> Column:
            return F.array_min(
                F.array(*[grams[start + offset] for offset in range(window)])
            )

        picks = F.transform(_index_range(F.size(grams) - window + 1), smallest)["start"]
        return F.transform(
            F.array_distinct(picks), lambda start: in_context(grams[start])
        )

    def in_context(picked: Column) -> Column:
        reach = range(1 - window, gram_lines + window - 1)
        around = F.array(*[F.get(lines, picked["start"] + offset) for offset in reach])
        return F.struct(picked["hash"].alias("fingerprint"), around.alias("around"))

    return _bind_once(
        F.transform(_index_range(F.size(lines) - gram_lines + 1), gram), minima
    )


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once; inlined into a lambda, it would be evaluated for every element."""
    return F.transform(F.array(value), body)[0]
