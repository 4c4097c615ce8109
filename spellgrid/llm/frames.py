"""Helpers for skew-resistant joins and materialized intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce, wraps
from operator import and_
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.scratch import keeps_only_result, stage

# Maximum in-memory size of a broadcast table.
BROADCAST_BYTES = 32 << 20

_BYTES_PER_FILE = 8 << 20
_LOW_FOOTPRINT_CONF = {
    # Without this, shuffle files stay on disk until garbage collection triggers their cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python hold several copies of a batch, and retain that memory afterwards.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and clean up the shuffle files that produced them."""
    with _low_footprint_conf(rows.sparkSession):
        return stage(rows)


class SizedTable:
    """A table in shared storage, with its row ``count`` and an upper bound on its byte ``size``.

    The size is measured before writing, so a small table produces one file, not one per partition.
    """

    def __init__(self, rows: DataFrame) -> None:
        row_bytes = sum(
            (_estimate_field_bytes(name, kind) for name, kind in rows.dtypes), F.lit(16)
        )
        with _low_footprint_conf(rows.sparkSession):
            persisted = rows.withColumn("row_bytes", row_bytes).persist(
                StorageLevel.DISK_ONLY
            )
            try:
                totals = persisted.agg(
                    F.count("*"), F.coalesce(F.sum("row_bytes"), F.lit(0))
                )
                ((self.count, self.size),) = totals.collect()
                num_files = self.size // _BYTES_PER_FILE + 1
                self.table = stage(persisted.drop("row_bytes").coalesce(num_files))
            finally:
                persisted.unpersist()


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to materialize its result eagerly and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with _low_footprint_conf(rows.sparkSession):
            return keeps_only_result(lambda _: operator(rows, *args, **kwargs))(
                rows.sparkSession
            )

    return wrapper


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash as a struct of two 64-bit integers."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class LookupTable(SizedTable):
    """A table with about one row per key, for joining to rows whose keys may be skewed.

    The table is broadcast if its measured size allows. Otherwise the join is salted with one salt
    value per shuffle partition, and each lookup row is replicated only to the salts in use.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], may_broadcast: bool = True
    ) -> None:
        super().__init__(table)
        self.keys, self.small = (
            list(keys),
            may_broadcast and self.size <= BROADCAST_BYTES,
        )

    def attach(
        self,
        rows: DataFrame,
        on: Sequence[Column | str],
        name: str,
        salt_by: Column | str | None = None,
    ) -> DataFrame:
        """Left-join the matching row as a struct ``name``, null if unmatched. Null keys match.

        If keys may be skewed, ``salt_by`` must distinguish rows with the same key, e.g. an id.
        """
        on = [F.col(key) if isinstance(key, str) else key for key in on]
        lookup = self.table.select(F.struct("*").alias(name))

        def join_condition(values: Sequence[Column]) -> Column:
            pairs = zip(values, self.keys, strict=True)
            return reduce(
                and_, [value.eqNullSafe(F.col(name)[key]) for value, key in pairs]
            )

        if self.small or salt_by is None:
            return rows.join(
                F.broadcast(lookup) if self.small else lookup,
                join_condition(on),
                "left",
            )
        salt_name = unique_column_name(rows, f"{name}_salt")
        salt = F.pmod(
            F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows.sparkSession))
        )
        key_names = [f"{name}_key{position}" for position in range(len(on))]
        used_salts = rows.select(*on, salt).toDF(*key_names, salt_name).distinct()
        salted = used_salts.join(
            lookup, join_condition([F.col(key) for key in key_names])
        ).drop(*key_names)
        return rows.join(
            salted, join_condition(on) & (salt == F.col(salt_name)), "left"
        ).drop(salt_name)

    def matching(
        self,
        rows: DataFrame,
        on: Sequence[Column | str],
        name: str,
        salt_by: Column | str | None = None,
    ) -> DataFrame:
        """Join like ``attach``, but drop unmatched rows."""
        return self.attach(rows, on, name, salt_by).filter(F.col(name).isNotNull())


def with_first_occurrence(
    rows: DataFrame, keys: Sequence[str], place: str
) -> DataFrame:
    """Add ``first``, the minimum ``place`` per key, or null if the key has only one ``place``.

    Suited to high-cardinality keys such as fingerprints. Only the most frequent keys are broadcast,
    a fixed number per partition, so no other key can exceed a fraction of one partition's rows.
    """
    min_max = F.min(place).alias("first"), F.max(place).alias("last")
    key_stats = rows.groupBy(*keys).agg(*min_max, F.count("*").alias("count"))
    duplicate_keys = key_stats.filter("first < last").selectExpr(
        *keys, "first", "count", "0L AS scatter"
    )
    duplicate_keys = SizedTable(duplicate_keys).table
    hot_keys = duplicate_keys.orderBy(F.desc("count")).limit(
        8 * get_shuffle_partitions(rows.sparkSession)
    )
    hot_keys = F.broadcast(hot_keys.select(*keys, F.col("first").alias("hot_first")))
    # Salt the rows matched by the broadcast join so that they do not skew the second join.
    salt = F.when(F.col("hot_first").isNull(), 0).otherwise(F.xxhash64(place))
    salted = rows.join(hot_keys, list(keys), "left").withColumn("scatter", salt)
    joined = salted.join(duplicate_keys.drop("count"), [*keys, "scatter"], "left")
    return joined.select(*rows.columns, F.coalesce("hot_first", "first").alias("first"))


def _estimate_field_bytes(name: str, kind: str) -> Column:
    """Return an upper bound on a field's size in Spark's binary row format."""
    if kind in ("bigint", "int", "double", "boolean"):
        return F.lit(8)
    if kind in ("string", "binary"):
        return 16 + F.coalesce(F.octet_length(name), F.lit(0)).cast("long")
    return 32 + 4 * F.octet_length(F.to_json(F.array(name))).cast("long")


@contextmanager
def _low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    try:
        for key, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
