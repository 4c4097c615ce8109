import numpy as np
import pyarrow.parquet as pq
import pytest

from spellgrid.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import make_documents, sort_rows, edge_case_rows
from tests.support import collect_sorted

ROWS = [*[(n * 3, f"text {n}") for n in range(200)], *edge_case_rows()]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.position_of(np.arange(size))
    assert (
        sorted(positions) == permutation.row_at(positions).tolist() == list(range(size))
    )
    with pytest.raises(ValueError):
        permutation.position_of(size)


def test_different_seeds_give_uncorrelated_permutations_of_large_domain():
    row_numbers = np.arange(5000)
    positions_by_seed = [
        FeistelPermutation(10**13, seed).position_of(row_numbers) for seed in (0, 1)
    ]
    assert (
        np.abs(np.corrcoef([row_numbers, *positions_by_seed]) - np.eye(3)).max() < 0.05
    )


def test_shard_and_slot_are_determined_by_row_number(spark):
    columns = "row_number", "doc_id", "text", "shard", "slot"
    assignments = collect_sorted(
        assign_shards(make_documents(spark, ROWS), 7, seed=5), *columns
    )
    positions = FeistelPermutation(len(ROWS), 5).position_of(np.arange(len(ROWS)))
    assert [row[1] for row in assignments] == [doc_id for doc_id, _ in sort_rows(ROWS)]
    assert [row[3:] for row in assignments] == [(p % 7, p // 7) for p in positions]
    assert (
        collect_sorted(
            assign_shards(make_documents(spark, ROWS[::-1], 5), 7, seed=5), *columns
        )
        == assignments
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, ROWS), 3), str(tmp_path / "shards")
    )
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(70))


def test_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []
