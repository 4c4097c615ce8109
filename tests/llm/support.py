"""Synthetic corpora and helpers for the text operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

_SYLLABLES = "an er th ou ing é ña zu ble re on st".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block score shard slot tie raked repeats exception cell kept topic n_lines a.b".split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, a duplicate id and a null id."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, random_text(903, 40_000)),
        (904, random_text(904, 60)),
        (904, random_text(904, 60)),
        (905, random_text(905, 30)),
        (905, random_text(906, 30)),
        (None, random_text(907, 30)),
        (-7, "NUL\x00inside 東京 🙂 ÀB"),
    ]


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    df = make_dataframe(spark, rows, "doc_id LONG, text STRING").repartition(
        num_partitions
    )
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def smallest_connected(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    for a, b in edges:
        merged = {component_ids[a], component_ids[b]}
        component_ids |= {
            node: min(merged) for node, root in component_ids.items() if root in merged
        }
    return component_ids


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
