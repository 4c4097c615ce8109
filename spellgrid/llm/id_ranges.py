"""Partition wide rows by ranges of their ids, reading the other columns only once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.frames import get_shuffle_partitions

_SAMPLES_PER_RANGE = 300


def repartition_by_id_range(df: DataFrame, column: str) -> DataFrame:
    """Range-partition on an integer column with nulls first, like ``repartitionByRange``.

    ``repartitionByRange`` recomputes entire rows to sample their ids; this function samples only
    the id column. The output has as many partitions as the input, but at least two per core and at
    most the session's shuffle partition count. The sample affects only partition balance.
    """
    spark = df.sparkSession
    ids_df = df.select(F.col(column).cast("long").alias("id")).dropna()
    partitions_df = ids_df.select(F.spark_partition_id().alias("part"))
    count, max_part_id = partitions_df.agg(
        F.count("*"), F.coalesce(F.max("part"), F.lit(0))
    ).first()
    target_partitions = max(max_part_id + 1, 2 * spark.sparkContext.defaultParallelism)
    num_ranges = min(target_partitions, get_shuffle_partitions(spark))
    fraction = min(num_ranges * _SAMPLES_PER_RANGE / max(count, 1), 1.0)
    sample = np.sort(ids_df.sample(fraction, 0).toArrow()["id"].to_numpy())
    bounds = (
        sample[np.arange(1, num_ranges) * len(sample) // num_ranges]
        if len(sample)
        else sample
    )
    return df.repartitionById(
        num_ranges, _count_bounds_below(np.unique(bounds), F.col(column))
    )


def _count_bounds_below(bounds: np.ndarray, value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than ``value``, using binary search."""
    steps = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]

    def advance(acc: Column, step: Column) -> Column:
        is_below = F.get(F.lit(bounds), acc + step - 1) < value
        return F.when(is_below, acc + step).otherwise(acc)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
