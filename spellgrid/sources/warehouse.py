"""Partitioned Parquet tables in the session catalog, with table and column comments."""

from __future__ import annotations

import json
import logging
import re
import uuid
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import NumberFormatException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid import files
from spellgrid.functions.sql import is_in, literal, quoted
from spellgrid.scratch import new_path, stage, staging_scope
from spellgrid.sizing import get_parallelism, small_tasks, estimate_task_count
from spellgrid.sources.layout import (
    BATCH,
    ROWS_BEFORE,
    ROWS_IN_GROUP,
    ROWS_PER_FILE,
    WRITE_TASK,
    Layout,
)

log = logging.getLogger(__name__)

# A partition spec: maps each partition column to its value as a string.
Partition = dict[str, str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def validate_name(name: object) -> str:
    """Check that a table or database name is safe to use in SQL and in a path, and return it."""
    if not isinstance(name, str) or not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid table name")
    return name


def table_name(prefix: str, label: str) -> str:
    """Build a valid, unique table name from an arbitrary label, such as a model name."""
    sanitized = re.sub(r"[^a-z0-9_]+", "_", label.lower())
    suffix = "" if sanitized == label else f"_{zlib.crc32(label.encode()):x}"
    return f"{prefix}_{sanitized}{suffix}"


def partition_filter(partitions: Sequence[Partition]) -> Column:
    """Build a filter that prunes a scan to ``partitions``, which must share the same columns."""
    if not partitions:
        return F.lit(False)
    columns = list(partitions[0])
    values_sql = ", ".join(
        f"coalesce(string({name}), '{_NULL_PARTITION}')" for name in columns
    )
    paths = [
        "/".join(p[name] or _NULL_PARTITION for name in columns) for p in partitions
    ]
    return is_in(f"concat_ws('/', {values_sql})", paths)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small single-partition DataFrame via Arrow, so tasks need no Python worker."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows))).coalesce(1)


@dataclass(frozen=True)
class Warehouse:
    """A job's output location: a catalog database and the directory that holds its files."""

    spark: SparkSession
    database: str
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, folder: str | None = None
    ) -> Warehouse:
        """Open a database, creating it if needed in ``folder`` or the default location."""
        requested_path = files.qualify_path(spark, folder) if folder else None
        location_clause = (
            f"LOCATION {literal(requested_path)}" if requested_path else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{validate_name(database)}` {location_clause}"
        )
        uri = spark.catalog.getDatabase(f"`{database}`").locationUri
        actual_path = files.qualify_path(spark, unquote(uri))
        if requested_path not in (None, actual_path):
            raise ValueError(f"database {database} already lies in {actual_path}")
        return cls(spark, database, actual_path)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create a new, empty database in the shared scratch directory."""
        warehouse = cls.open(
            spark, f"spellgrid_{uuid.uuid4().hex}", new_path(spark, "warehouse")
        )
        log.info(
            "results go to database %s in %s", warehouse.database, warehouse.folder
        )
        return warehouse

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def new_output(self, path: str | None, default_name: str) -> str:
        """Return an export path, by default inside this warehouse. Raise if it already exists."""
        path = path or self.path(default_name)
        if files.exists(self.spark, path):
            raise ValueError(f"{path} exists already; choose another output")
        return path

    def table(self, name: str, layout: Layout) -> Table:
        """Return a table, creating it if it does not exist.

        A catalog without a metastore does not persist tables across sessions, so each table records
        its columns in a metadata file that lets a later session re-register its data. An existing
        directory without that metadata is rejected rather than reused.
        """
        qualified_name = f"`{self.database}`.`{validate_name(name)}`"
        table = Table(
            self.spark, qualified_name, layout, self.path(f"_notes/{name.lower()}")
        )
        table.open(self.path(name.lower()))
        return table


@dataclass(frozen=True)
class Table:
    """A catalog table. On write, columns are matched by name and cast to the layout's types.

    The ``notes`` directory holds the JSON metadata files that a later run needs to resume.
    """

    spark: SparkSession
    name: str
    layout: Layout
    notes: str

    def open(self, location: str) -> None:
        """Look up the table in the catalog, register it from ``location``, or else create it."""
        if self.spark.catalog.tableExists(self.name):
            self._check_columns(self.spark.table(self.name).columns)
        elif files.exists(self.spark, location) and (columns := self.note("columns")):
            self._check_columns(columns)
            self._attach(location)
        else:
            self.create()
        self.finish_rewrite()

    def create(self) -> None:
        """Create the table if it does not exist, resetting metadata left by a dropped table."""
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} {self.layout.definition}"
            )
            for stale_key in filter(self.note, ("loaded", "rewrite")):
                self.write_note(stale_key, None)
            self.write_note("columns", self.layout.stored_order)

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Refresh and read the table, optionally pruned to ``partitions``."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(partition_filter(partitions))
        visible_columns = [
            name for name in self.layout.columns if name not in self.layout.derived
        ]
        return df.selectExpr(*map(quoted, visible_columns))

    def append(self, df: DataFrame) -> None:
        self._arranged(df).write.insertInto(self.name)

    def replace(self, df: DataFrame, cleared: Sequence[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        Partitions listed in ``cleared`` are truncated if ``df`` has no rows for them.
        """
        self._arranged(df).write.insertInto(self.name, overwrite=True)
        written_partitions = self.partitions_of(df) if cleared else []
        for partition in cleared:
            if partition not in written_partitions:
                self.empty_partition(**partition)

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the rows that match ``condition`` with ``df``, keeping all other rows."""
        stale_partitions = self.partitions_of(self.read().filter(condition))
        if not stale_partitions:
            self.append(df)
            return
        with staging_scope(self.spark):
            df = stage(self._conformed(df))
            existing = self.read([*stale_partitions, *self.partitions_of(df)])
            unchanged = self._conformed(existing.filter(~condition.eqNullSafe(True)))
            self.rewrite(unchanged.unionByName(df), cleared=stale_partitions)

    def load_once(self, build_df: Callable[[], DataFrame]) -> None:
        """Run the initial load, unless an earlier run already completed it."""
        if not self.note("loaded"):
            with staging_scope(self.spark), small_tasks(df := build_df()):
                self.replace(df)
            self.write_note("loaded", True)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition specs of the rows in ``df``, ignoring the batch ID."""
        columns = [name for name in self.layout.partition_by if name != BATCH]
        string_exprs = [
            f"string({self.layout.source_of(name)}) AS {name}" for name in columns
        ]
        return [
            row.asDict() for row in df.selectExpr(*string_exprs).distinct().collect()
        ]

    def empty_partition(self, **partition: object) -> None:
        """Truncate one partition. All partition columns must be specified."""
        if not partition or set(partition) != set(self.layout.partition_by):
            raise ValueError(f"name a partition by exactly {self.layout.partition_by}")
        spec = ", ".join(
            f"{name} = {literal(value)}" for name, value in partition.items()
        )
        nulls = ", ".join(["NULL"] * (len(self.layout.columns) - len(partition)))
        overwrite_sql = (
            f"INSERT OVERWRITE {self.name} PARTITION ({spec}) SELECT {nulls} LIMIT 0"
        )
        try:
            self.spark.sql(overwrite_sql)
        except NumberFormatException:
            # Spark truncates a partition with a null numeric value, then fails to re-register it.
            string_values = {
                name: None if v is None else str(v) for name, v in partition.items()
            }
            if (
                None not in partition.values()
                or not self.read([string_values]).isEmpty()
            ):
                raise

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def rewrite(self, df: DataFrame, cleared: Sequence[Partition] = ()) -> None:
        """Like :meth:`replace`, but for a DataFrame that reads from this table.

        An overwrite that fails during commit can delete the old rows before the new ones are in
        place. The new rows are therefore saved to a write-ahead journal and recorded in the table
        metadata first, so an interrupted overwrite is completed when the table is next opened.
        """
        journal = new_path(self.spark, "rewrite")
        self._conformed(df).write.parquet(journal)
        self.write_note("rewrite", {"journal": journal, "cleared": cleared})
        self._publish(journal, cleared)
        filesystem, hadoop_path = files.resolve_hadoop_path(self.spark, journal)
        filesystem.delete(hadoop_path, True)

    def finish_rewrite(self) -> None:
        """Complete an interrupted :meth:`rewrite`, if there is one."""
        if pending_rewrite := self.note("rewrite"):
            log.warning("completing an interrupted rewrite of %s", self.name)
            self._publish(**pending_rewrite)

    def _publish(self, journal: str, cleared: Sequence[Partition]) -> None:
        df = self.spark.read.schema(self.spark.table(self.name).schema).parquet(journal)
        self.replace(df, cleared)
        self.write_note("rewrite", None)

    def _attach(self, location: str) -> None:
        """Register an external table over existing files. Dropping it does not delete them."""
        definition = f"{self.layout.definition} LOCATION {literal(location)}"
        self.spark.sql(f"CREATE TABLE {self.name} {definition}")
        if self.layout.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def _check_columns(self, columns: list[str]) -> None:
        if columns != self.layout.stored_order:
            raise ValueError(
                f"table {self.name} exists with other columns: {', '.join(columns)}"
            )

    def note(self, key: str) -> Any:
        """Read a metadata file. Return ``None`` if it is missing or empty after a failed write."""
        path = f"{self.notes}/{key}.json"
        raw_json = (
            files.read_bytes(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )
        return json.loads(raw_json) if raw_json else None

    def write_note(self, key: str, value: Any) -> None:
        files.write_bytes(
            self.spark, f"{self.notes}/{key}.json", json.dumps(value).encode()
        )

    def _conformed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        exprs = [
            f"{self.layout.source_of(n)} AS {quoted(n)}"
            for n in self.layout.stored_order
        ]
        return df.selectExpr(*exprs, *extra_exprs)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort to write few files per partition while splitting large ones."""
        sort_columns = (*self.layout.partition_by, *self.layout.order_by)
        if not self.layout.order_by:
            return self._conformed(df)
        if WRITE_TASK in df.columns:
            return self._conformed(df).sortWithinPartitions(*sort_columns)
        if ROWS_BEFORE not in df.columns:
            df, n_tasks = self._conformed(df), estimate_task_count(df)
            if n_tasks < get_parallelism(df):
                return df.orderBy(*sort_columns)
            return df.repartitionByRange(n_tasks, *sort_columns).sortWithinPartitions(
                *sort_columns
            )
        # A global sort would evaluate the input twice, first to sample range bounds. Instead, give
        # each table partition a contiguous range of tasks so its file names follow the sort order.
        n_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        splits = f"least(ceil({ROWS_IN_GROUP} / {ROWS_PER_FILE}), {n_tasks})"
        start = f"pmod(hash({', '.join(self.layout.partition_by) or 0}), {n_tasks} - {splits} + 1)"
        task_expr = f"int({start} + {ROWS_BEFORE} * {splits} div {ROWS_IN_GROUP}) AS writing_task"
        repartitioned = self._conformed(df, task_expr).repartitionById(
            n_tasks, "writing_task"
        )
        return repartitioned.drop("writing_task").sortWithinPartitions(*sort_columns)
