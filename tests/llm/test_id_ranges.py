from collections import Counter

import pytest
from pyspark.sql import functions as F

from spellgrid.llm.id_ranges import repartition_by_id_range
from tests.llm.support import make_documents, sort_rows


def partition_assignments(spark, ids):
    partitioned = repartition_by_id_range(
        make_documents(spark, [(doc_id, "text") for doc_id in ids]), "doc_id"
    )
    return sort_rows(partitioned.select("doc_id", F.spark_partition_id()).collect())


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None, None],
        [5] * 40,
        [None, -(2**63), 2**63 - 1, 2**63 - 2, 0, 0, *range(30)],
    ],
    ids=["empty", "nulls", "ties", "extremes"],
)
def test_preserves_rows_and_orders_partitions_by_id(spark, ids):
    rows = partition_assignments(spark, ids)
    assert Counter(doc_id for doc_id, _ in rows) == Counter(ids)
    assert [partition_id for _, partition_id in rows] == sorted(
        partition_id for _, partition_id in rows
    )
    assert len(set(rows)) == len(set(ids))


def test_partitions_are_balanced_for_skewed_ids(spark):
    sizes = Counter(
        partition_id
        for _, partition_id in partition_assignments(
            spark, [n**4 for n in range(16_000)]
        )
    )
    assert list(sizes.values()) == pytest.approx([2000] * 8, rel=0.25)
