"""Audit and repair result table partitions corrupted by reruns or failed jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.functions.dates import Period
from spellgrid.functions.sql import sql_columns
from spellgrid.keys import CELL
from spellgrid.resume import compute_partition_rows
from spellgrid.scratch import staging_scope
from spellgrid.sources.results import BY_MEMBER
from spellgrid.sources.warehouse import Partition, Table, create_small_dataframe

_PARTITION = list(BY_MEMBER.partition_by)
_RECOMPUTE_STATUSES = ("missing", "conflicting", "incomplete")


def audit_partitions(table: Table, expected: Sequence[Partition]) -> DataFrame:
    """Return ``stored_rows, distinct_rows, status`` for each stored or ``expected`` partition.

    The status is the first that applies: ``missing`` (no rows), ``conflicting`` (different rows
    for the same cell and day), ``incomplete`` (a cell's row count differs from its
    ``total_duration``), ``doubled`` (duplicate rows) or ``ok``. Cells that are missing entirely
    are not detected.
    """
    stored_df = table.read()
    duration_bounds = sql_columns(least="min(least)", most="max(most)")
    per_row_df = stored_df.groupBy(*stored_df.columns).agg(
        *sql_columns(
            copies="count(*)", least="min(total_duration)", most="max(total_duration)"
        )
    )
    per_day_df = per_row_df.groupBy(*_PARTITION, *CELL, "time_list").agg(
        *sql_columns(copies="sum(copies)", versions="count(*)"), *duration_bounds
    )
    per_cell_df = per_day_df.groupBy(*_PARTITION, *CELL).agg(
        *sql_columns(copies="sum(copies)", versions="sum(versions)", days="count(*)"),
        *duration_bounds,
    )
    if expected:
        key_exprs = [f"{BY_MEMBER.source_of(name)} AS {name}" for name in _PARTITION]
        expected_df = create_small_dataframe(table.spark, expected).selectExpr(
            *key_exprs
        )
        per_cell_df = per_cell_df.unionByName(expected_df, allowMissingColumns=True)
    status = """CASE WHEN count(copies) = 0 THEN 'missing'
        WHEN any(versions > days) THEN 'conflicting'
        WHEN any(least != versions OR most != versions) THEN 'incomplete'
        WHEN any(copies > versions) THEN 'doubled' ELSE 'ok' END"""
    return per_cell_df.groupBy(*_PARTITION).agg(
        *sql_columns(
            stored_rows="coalesce(sum(copies), 0)",
            distinct_rows="coalesce(sum(versions), 0)",
            status=status,
        )
    )


def repair_partitions(
    table: Table, audit_df: DataFrame, observations: DataFrame, period: Period
) -> None:
    """Deduplicate ``doubled`` partitions and recompute missing, conflicting or incomplete ones.

    Valid partitions are left unchanged. A recomputed partition with no events ends up empty.
    """
    status = F.col("status")
    partitions_to_deduplicate = table.partitions_of(
        audit_df.filter(status == "doubled")
    )
    invalid_df = audit_df.filter(status.isin(*_RECOMPUTE_STATUSES))
    partitions_to_recompute = table.partitions_of(invalid_df)
    repaired_df = table.read(partitions_to_deduplicate).distinct()
    with staging_scope(table.spark):
        if partitions_to_recompute:
            probabilities = {
                int(partition["percentile"]) / 100
                for partition in partitions_to_recompute
            }
            recomputed_df = compute_partition_rows(
                observations, partitions_to_recompute, probabilities, period
            )
            repaired_df = repaired_df.unionByName(
                recomputed_df.select(*repaired_df.columns)
            )
        if partitions_to_deduplicate or partitions_to_recompute:
            table.rewrite(
                repaired_df,
                cleared=table.partitions_of(invalid_df.filter("stored_rows > 0")),
            )
