"""Table layout definitions: schema, partitioning and sort order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from spellgrid.functions.sql import literal, quoted

BATCH = "batch_id"

# Optional write hints: a row's approximate offset in the sort order of its table partition, and
# the row count of that partition.
ROWS_BEFORE = "rows_before"
ROWS_IN_GROUP = "rows_in_group"
# A DataFrame with this column is already partitioned for writing and needs no further shuffle.
WRITE_TASK = "writing_task"
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Layout:
    """A table's ``columns`` (name to SQL type and comment), partitioning and sort order.

    ``derived`` columns are computed from the other columns on write and omitted on read.
    """

    comment: str
    columns: Mapping[str, tuple[str, str]]
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    date_column: str | None = None

    def partitioned_by(self, name: str, sql_type: str, expression: str) -> Layout:
        """Add a derived partition column."""
        return replace(
            self,
            columns={**self.columns, name: (sql_type, f"Partition: {expression}")},
            partition_by=(name,),
            derived={name: expression},
        )

    def partitioned_by_date(self, column: str, grain: str) -> Layout:
        """Partition by the ``year``, ``month`` or ``day`` of a date column.

        A key lookup scans the key's partition and compaction rewrites it, so choose a grain that
        keeps partitions at a few gigabytes.
        """
        if grain not in ("year", "month", "day"):
            raise ValueError(f"the grain must be year, month or day, not {grain!r}")
        partition_expr = column if grain == "day" else f"trunc({column}, '{grain}')"
        partitioned = self.partitioned_by(f"partition_{grain}", "DATE", partition_expr)
        return replace(partitioned, date_column=column)

    def partitioned_by_batch(self) -> Layout:
        """Add the micro-batch ID as the innermost partition column."""
        columns = {**self.columns, BATCH: ("BIGINT", "The batch that added the row")}
        return replace(self, columns=columns, partition_by=(*self.partition_by, BATCH))

    @property
    def stored_order(self) -> list[str]:
        """The column names in catalog order, with the partition columns last."""
        data_columns = [name for name in self.columns if name not in self.partition_by]
        return [*data_columns, *self.partition_by]

    @property
    def definition(self) -> str:
        """The DDL that follows the table name in ``CREATE TABLE``."""
        columns_ddl = ", ".join(
            f"{quoted(name)} {sql_type} COMMENT {literal(comment)}"
            for name, (sql_type, comment) in self.columns.items()
        )
        clauses = [f"({columns_ddl}) USING parquet COMMENT {literal(self.comment)}"]
        if self.partition_by:
            clauses.append("OPTIONS (partitionOverwriteMode 'dynamic')")
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_by)})")
        return " ".join(clauses)

    def source_of(self, name: str) -> str:
        """Return the SQL expression that selects or derives a column and casts it to its type."""
        sql_type, _ = self.columns[name]
        return f"CAST({self.derived.get(name, quoted(name))} AS {sql_type})"
