"""Test that operators that number rows or blocks return the same result after shuffle output is lost."""

import pytest

from spellgrid.llm import queries
from spellgrid.scratch import stage
from tests.support import collect_sorted
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [queries.packed_token_ids, queries.language_model_scores, queries.shuffled_shards],
)
def test_lost_shuffle_output_is_recomputed(spark, data_dir, query):
    expected = collect_sorted(query(spark, data_dir))
    with losing_shuffle_output(spark, every=2) as losses:
        result = stage(query(spark, data_dir))
    assert losses and collect_sorted(result) == expected
