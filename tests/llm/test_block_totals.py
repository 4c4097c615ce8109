from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spellgrid.llm import block_totals
from spellgrid.llm.texts import select_id_and_text
from spellgrid.llm.vectors import mix64
from tests.llm.support import make_documents


@pytest.mark.parametrize("fan_out", [3, 100], ids=["three levels", "one level"])
def test_each_block_receives_global_totals_for_its_keys(spark, monkeypatch, fan_out):
    monkeypatch.setattr(block_totals, "FAN_OUT", fan_out)

    def aggregate_block(_, block):
        ids = np.sort(block["doc_id"].to_numpy())
        hashes = mix64((ids**2 % 101).view(np.uint64))
        keys, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        return keys, [counts, ids[first_indices]]

    def attach_totals(block_id, block, totals):
        return pa.table(
            [aggregate_block(block_id, block)[1][1], *totals],
            ["doc_id", "n", "smallest"],
        )

    docs = select_id_and_text(make_documents(spark, [(n, "") for n in range(300)]))
    blocks = block_totals.materialize_blocks(docs, block_bytes=1000)
    totals_df = block_totals.aggregate_by_key(
        blocks, aggregate_block, [np.add, np.minimum], lambda _, t: t[0] > 0
    )
    result = block_totals.map_blocks_with_totals(
        blocks, totals_df, 2, attach_totals, "doc_id LONG, n LONG, smallest LONG"
    )
    keys = [n**2 % 101 for n in range(300)]
    expected = {(key, count, keys.index(key)) for key, count in Counter(keys).items()}
    assert {(keys[doc_id], *totals) for doc_id, *totals in result.collect()} == expected
    assert totals_df.agg(F.sum("counted")).first()[0] == len(expected)
