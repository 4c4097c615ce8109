"""Reuse one shuffle across a chain of aggregations and windows over the same groups.

Spark renormalises floating-point keys, such as coordinates, for every aggregation and window,
and then no longer recognises the existing partitioning. Partitioning by an integer hash of the
keys avoids this: any later operation that includes the hash in its keys needs no shuffle. As the
leading sort key, the hash also resolves nearly all comparisons on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.sizing import get_parallelism

SHARD = "shard"


def shard_by(df: DataFrame, keys: Sequence[str], num_partitions: int = 0) -> DataFrame:
    """Repartition by a new ``shard`` column, a hash of ``keys``. Hash collisions are harmless.

    If ``num_partitions`` would leave cores idle, Spark chooses the partition count instead.
    """
    sharded_df = df.withColumn(SHARD, F.expr(f"xxhash64({', '.join(keys)})"))
    if num_partitions < get_parallelism(df):
        return sharded_df.repartition(SHARD)
    return sharded_df.repartition(num_partitions, SHARD)


def join_on_shards(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, without reshuffling ``df`` if it is already sharded."""
    if SHARD not in df.columns:
        return df.join(lookup_df, list(join_keys))
    matched_df = (
        df.select(SHARD, *join_keys).distinct().join(lookup_df, list(join_keys))
    )
    # An equality condition on the join keys themselves would shuffle both sides.
    build_df = matched_df.withColumn("owners", F.array(F.struct(*join_keys))).drop(
        *join_keys
    )
    joined_df = df.join(build_df.hint("shuffle_hash"), SHARD)
    return joined_df.filter(F.array_contains("owners", F.struct(*join_keys))).drop(
        "owners"
    )
