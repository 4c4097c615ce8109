import os
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from spellgrid.operators.versions import latest
from spellgrid.scratch import (
    keeps_only_result,
    get_checkpoint_dir,
    stage,
    staging_scope,
)
from spellgrid.sources.layout import Layout
from spellgrid.sources.upsert import KeyedTable, append_batch
from spellgrid.sources.warehouse import Table, Warehouse
from tests.support import make_dataframe, local_path, collect_sorted

LAYOUT = Layout(
    "Readings, for the tests' use",
    {
        "part": ("INT", "Partition"),
        "key": ("INT", "The row's key"),
        "version": ("INT", "Version"),
    },
    partition_by=("part",),
    order_by=("key",),
)
latest_by_key = partial(latest, key=["key"], version="version")


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, values, "part INT, key INT, version INT"
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table("readings", LAYOUT)


def test_table_is_created_with_comments_and_partitions(spark, table):
    assert spark.catalog.getTable(table.name).description == LAYOUT.comment
    catalog_columns = spark.catalog.listColumns(table.name)
    columns = {
        column.name: (column.description, column.isPartition)
        for column in catalog_columns
    }
    assert columns["key"] == ("The row's key", False)
    assert columns["part"] == ("Partition", True)


def test_append_matches_columns_by_name_and_sorts_within_files(spark, warehouse, table):
    unsorted_df = spark.range(5000).selectExpr(
        "7 AS version", "hash(id) AS key", "id % 2 AS part"
    )
    table.append(unsorted_df)
    assert collect_sorted(table.read().select("version").distinct()) == [(7,)]
    stored_files = list(local_path(warehouse.folder).glob("readings/part=*/*.parquet"))
    assert len(stored_files) >= 2
    for path in stored_files:
        keys = pq.ParquetFile(path).read()["key"].to_pylist()
        assert keys == sorted(keys)


def test_append_with_row_offsets_sorts_across_files(spark, warehouse, table):
    position_exprs = "id * 1000 AS rows_before", "3000000 AS rows_in_group"
    table.append(
        spark.range(3000).selectExpr(
            "1 AS part", "id AS key", "0 AS version", *position_exprs
        )
    )
    stored_files = sorted(
        local_path(warehouse.folder).glob("readings/part=1/*.parquet")
    )
    keys = [pq.ParquetFile(path).read()["key"].to_pylist() for path in stored_files]
    assert len(keys) == 3 and sum(keys, []) == list(range(3000))


def test_replace_and_empty_partition_affect_only_target_partitions(table, rows):
    table.append(rows((1, 1, 1), (2, 2, 1), (None, 3, 1)))
    table.replace(rows((1, 9, 2)))
    table.replace(rows())
    assert collect_sorted(table.read()) == [(None, 3, 1), (1, 9, 2), (2, 2, 1)]
    table.empty_partition(part=None)
    table.replace(rows(), cleared=[{"part": "2"}])
    assert collect_sorted(table.read()) == [(1, 9, 2)]
    with pytest.raises(ValueError):
        table.empty_partition()


def test_dropped_table_is_recreated_empty(warehouse, table, rows):
    table.load_once(lambda: rows((1, 1, 1)))
    table.drop()
    table = warehouse.table("readings", LAYOUT)
    assert table.read().isEmpty()
    table.load_once(lambda: rows((2, 2, 2)))
    assert collect_sorted(table.read()) == [(2, 2, 2)]


def test_table_is_recovered_from_previous_session_files(spark, warehouse, table, rows):
    table.load_once(lambda: rows((1, 1, 1)))
    new_warehouse = Warehouse.open(
        spark, f"{warehouse.database}_again", warehouse.folder
    )
    reopened = new_warehouse.table("readings", LAYOUT)
    reopened.load_once(lambda: rows((1, 9, 9)))
    reopened.rewrite(reopened.read().union(rows((1, 2, 1), (None, 3, 1))))
    reopened.empty_partition(part=None)
    assert collect_sorted(reopened.read()) == [(1, 1, 1), (1, 2, 1)]


def test_relative_path_resolves_against_working_directory(spark, tmp_path, rows):
    warehouse = Warehouse.open(
        spark, "relative", os.path.relpath(tmp_path / "my results")
    )
    assert local_path(warehouse.folder) == tmp_path / "my results"
    warehouse.table("readings", LAYOUT).append(rows((1, 1, 1)))
    assert (tmp_path / "my results/readings/part=1").is_dir()
    with pytest.raises(ValueError, match="already lies in"):
        Warehouse.open(spark, "relative", str(tmp_path / "elsewhere"))


def test_rejects_table_location_containing_unrelated_files(warehouse):
    unrelated_file = local_path(warehouse.path("readings/precious.txt"))
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not ours")
    for _ in range(2):
        with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
            warehouse.table("readings", LAYOUT)
    assert unrelated_file.exists()


def test_rejects_table_with_mismatched_schema(warehouse, table):
    with pytest.raises(ValueError, match="other columns"):
        warehouse.table("readings", Layout("Other", {"key": ("INT", "Key")}))


@pytest.fixture
def keyed(warehouse, rows):
    table = KeyedTable(warehouse, "keyed", LAYOUT, ["key"], compact_after=3)
    table.base.append(rows((1, 1, 1), (1, 2, 1), (2, 3, 1)))
    return table


def test_compaction_failure_during_commit_loses_no_data(keyed, rows, monkeypatch):
    changes = rows((1, 2, 5), (1, 2, 4), (3, 4, 1))
    keyed.upsert(changes, latest_by_key)

    def empty_partition_and_fail(self, *_):
        self.empty_partition(part=1)
        raise ConnectionError("stopped between deleting and renaming")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", empty_partition_and_fail)
        keyed.compact()
    keyed.upsert(changes, latest_by_key)
    assert collect_sorted(keyed.read()) == [(1, 1, 1), (1, 2, 5), (2, 3, 1), (3, 4, 1)]


def test_update_failure_before_commit_leaves_table_unchanged(keyed, rows, monkeypatch):
    keyed.put(rows((1, 1, 2)))

    def truncate_and_fail(self, subject, _):
        local_path(f"{self.notes}/{subject}.json").write_text("")
        raise ConnectionError("stopped while writing the note")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "write_note", truncate_and_fail)
        keyed.put(rows((1, 1, 9), (1, 8, 9)))
    assert collect_sorted(keyed.read()) == [(1, 1, 2), (1, 2, 1), (2, 3, 1)]
    keyed.put(rows((1, 2, 3)))
    assert collect_sorted(keyed.read()) == [(1, 1, 2), (1, 2, 3), (2, 3, 1)]


def test_compaction_preserves_deletes_and_partition_moves(keyed, rows):
    keyed.put(rows((1, None, 1), (1, 5, 1)))
    keyed.put(rows((4, 1, 2)), instead_of=rows((1, 1, 1), (2, 3, 1)))
    keyed.put(rows((1, None, 2)), instead_of=rows((1, 5, 1)))
    expected = [(1, None, 2), (1, 2, 1), (4, 1, 2)]
    assert collect_sorted(keyed.base.read()) == expected
    keyed.put(rows((5, 6, 1)))
    assert collect_sorted(keyed.read()) == [*expected, (5, 6, 1)]


def test_append_batch_deduplicates_keys_and_is_idempotent(warehouse, rows):
    table = warehouse.table("batches", LAYOUT.partitioned_by_batch())
    append_batch(table, rows((1, 1, 1), (1, 1, 1), (None, 2, 1)), 0, ["key"])
    for _ in range(2):
        append_batch(table, rows((1, 1, 1), (None, 2, 1), (1, 3, 1)), 1, ["key"])
    assert collect_sorted(table.read(), "key", "batch_id") == [(1, 0), (2, 0), (3, 1)]


def test_initial_load_runs_only_once(table, rows):
    table.load_once(lambda: rows((1, 1, 1)))
    table.load_once(lambda: rows((1, 2, 2)))
    assert collect_sorted(table.read()) == [(1, 1, 1)]


def test_staging_scope_cleans_up_only_its_own_files(spark):
    def get_staging_dir(staged_df):
        return local_path(staged_df.inputFiles()[0]).parent

    outer_dir = get_staging_dir(stage(spark.range(3)))
    with staging_scope(spark):
        inner_dir = get_staging_dir(stage(spark.range(3)))
        assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not inner_dir.exists()


def test_keeps_only_result_removes_intermediate_files(spark):
    intermediate_files = []

    @keeps_only_result
    def job(session):
        staged_df = stage(session.range(5))
        intermediate_files.extend(staged_df.inputFiles())
        return staged_df.selectExpr("sum(id) AS total")

    assert collect_sorted(job(spark)) == [(10,)]
    assert intermediate_files and not any(
        local_path(path).exists() for path in intermediate_files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
