"""Incremental, idempotent upserts and appends."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.operators.versions import latest
from spellgrid.scratch import stage, staging_scope
from spellgrid.sizing import estimate_task_count
from spellgrid.sources.layout import BATCH, Layout
from spellgrid.sources.warehouse import Table, Warehouse

_REMOVED = "is_removed"

# Size of the Bloom filter of updated keys in 64-bit words: in total, and per base table partition.
_FILTER_WORDS = 1 << 20
_WORDS_PER_PARTITION = 1 << 16


class KeyedTable:
    """A merge-on-read table with one row per ``key``. Updates write only the affected keys.

    It consists of a ``base`` table and the change log ``<name>_changes``, to which each update adds
    one small revision. Reads return the latest revision of each key. After ``compact_after``
    updates, or on :meth:`compact`, the revisions are merged into the affected base partitions.

    Updates are atomic: a revision becomes visible only once its commit metadata is written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: Layout,
        key: Sequence[str],
        compact_after: int = 100,
    ) -> None:
        self.key = list(key)
        self.compact_after = compact_after
        self.columns = [
            column for column in layout.columns if column not in layout.derived
        ]
        self.base = warehouse.table(name, layout)
        columns = {column: layout.columns[column] for column in self.columns}
        columns[_REMOVED] = ("BOOLEAN", "Whether the key has lost its row")
        changes_layout = Layout(
            f"Updates of {name} since it was last compacted", columns
        )
        self.changes = warehouse.table(
            f"{name}_changes", changes_layout.partitioned_by_batch()
        )

    def read(self) -> DataFrame:
        """Return the current snapshot: the base table merged with the committed revisions."""
        return self._merged(self.base.read(), self._revisions())

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_keys``, which has some or all key columns."""
        revisions = null_safe_join(
            self._revisions(), lookup_keys, lookup_keys.columns, "semi"
        )
        return self._merged(self._base_matching(lookup_keys), revisions)

    def put(self, df: DataFrame, instead_of: DataFrame | None = None) -> None:
        """Upsert ``df`` (one row per key) and delete any ``instead_of`` keys missing from it."""
        self.base.finish_rewrite()
        revision = df.select(*self.columns, F.lit(False).alias(_REMOVED))
        with staging_scope(self.base.spark):
            if instead_of is not None:
                tombstones = instead_of.select(*self.key, F.lit(True).alias(_REMOVED))
                combined = revision.unionByName(tombstones, allowMissingColumns=True)
                revision = latest(combined, self.key, ~F.col(_REMOVED))
            revision = stage(revision)
            if revision.isEmpty():
                return
            commit_id, revision_count = self._state()
            self.changes.replace(revision.withColumn(BATCH, F.lit(revision_count)))
        self._commit(commit_id + 1, revision_count + 1)
        if revision_count + 1 >= self.compact_after:
            self.compact()

    def upsert(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``changes`` into the table by key.

        ``merge_fn`` reduces the existing rows and the changes to one row per key. It must be
        idempotent: applying a change twice must give the same result.
        """
        self.base.finish_rewrite()
        with staging_scope(self.base.spark):
            changes = stage(changes.select(*self.columns))
            self.put(
                merge_fn(self.matching(changes.select(*self.key)).unionByName(changes))
            )

    def compact(self) -> None:
        """Merge the revisions into the base table, making them visible to its direct readers."""
        self.base.finish_rewrite()
        commit_id, revision_count = self._state()
        if not revision_count:
            return
        revisions = self._revisions()
        stale = []
        affected = None
        if self.base.layout.partition_by:
            stale = self.base.partitions_of(
                self._base_matching(revisions.select(*self.key))
            )
            affected = stale + self.base.partitions_of(
                revisions.filter(~F.col(_REMOVED))
            )
        self.base.rewrite(
            self._merged(self.base.read(affected), revisions), cleared=stale
        )
        self._commit(commit_id + 1, 0)

    def _base_matching(self, lookup_keys: DataFrame) -> DataFrame:
        can_prune = self.base.layout.date_column in lookup_keys.columns
        base = self.base.read(
            self.base.partitions_of(lookup_keys) if can_prune else None
        )
        candidates, _ = self._screened(base, lookup_keys)
        return null_safe_join(candidates, lookup_keys, lookup_keys.columns, "semi")

    def _merged(self, base: DataFrame, revisions: DataFrame) -> DataFrame:
        upserts = (
            latest(revisions, self.key, BATCH)
            .filter(~F.col(_REMOVED))
            .select(*self.columns)
        )
        candidates, unmatched = self._screened(base, revisions.select(*self.key))
        unchanged = null_safe_join(candidates, revisions, self.key, "anti").unionByName(
            unmatched
        )
        return unchanged.unionByName(upserts)

    def _screened(
        self, base: DataFrame, keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``base`` into rows that may match ``keys`` and rows that definitely do not.

        Only the former need a shuffle. The keys are broadcast as a Bloom filter of bounded size.
        Each partition hashes to its own range of the filter, so a year of new days does not raise
        the false positive rate of the other partitions.
        """
        if estimate_task_count(base) <= 1:
            return base, base.limit(0)
        layout = self.base.layout
        partition_columns = (
            layout.partition_by if layout.date_column in keys.columns else ()
        )

        def hash_columns(seed: int, names: Sequence[str]) -> Column:
            return F.xxhash64(
                F.lit(seed), *[F.expr(layout.source_of(name)) for name in names]
            )

        start = F.pmod(hash_columns(0, partition_columns), _FILTER_WORDS)
        word = (
            start + F.pmod(hash_columns(1, keys.columns), _WORDS_PER_PARTITION)
        ) % _FILTER_WORDS
        bloom_columns = {
            "filter_word": word,
            "filter_hash": hash_columns(2, keys.columns),
        }
        bitmask = " | ".join(
            f"shiftleft(1L, int(filter_hash >> {n} & 63))" for n in (0, 6, 12)
        )
        bloom_filter = keys.withColumns(bloom_columns).groupBy("filter_word")
        bloom_filter = F.broadcast(
            bloom_filter.agg(F.expr(f"bit_or({bitmask}) AS filter_bits"))
        )
        joined = base.withColumns(bloom_columns).join(
            bloom_filter, "filter_word", "left"
        )
        is_hit = F.expr(f"(({bitmask}) & ~coalesce(filter_bits, 0L)) = 0")
        hits, misses = (
            joined.filter(cond).select(base.columns) for cond in (is_hit, ~is_hit)
        )
        return hits, misses

    def _revisions(self) -> DataFrame:
        _, revision_count = self._state()
        return self.changes.read(
            [{BATCH: str(batch_id)} for batch_id in range(revision_count)]
        )

    def _state(self) -> list[int]:
        """Return the latest commit ID and the number of revisions visible at that commit."""
        return max(self.changes.note(f"state{slot}") or [0, 0] for slot in range(2))

    def _commit(self, commit_id: int, revision_count: int) -> None:
        # Alternate between two metadata files so a failed write leaves the previous state readable.
        self.changes.write_note(f"state{commit_id % 2}", [commit_id, revision_count])


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    renamed = right.select(*[F.col(name).alias(f"other_{name}") for name in join_keys])
    conditions = [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in join_keys]
    return left.join(renamed, reduce(and_, conditions), how)


def append_batch(
    table: Table, df: DataFrame, batch_id: int, key: Sequence[str] = ()
) -> None:
    """Write a micro-batch to its own partitions, which are overwritten if the batch is replayed.

    If ``key`` is given, deduplicate on it and skip keys already written by other batches.
    """
    if key:
        can_prune = table.layout.partition_by != (BATCH,)
        existing = table.read(table.partitions_of(df) if can_prune else None)
        other_batches = existing.filter(F.col(BATCH) != batch_id)
        df = df.dropDuplicates(list(key)).join(other_batches, list(key), "left_anti")
    table.replace(df.withColumn(BATCH, F.lit(batch_id)))
