"""Derive task counts from input size.

Spark sizes shuffle partitions by compressed bytes, up to a fixed partition count. Packed rows
expand many times over when unpacked and sorted, so those steps set an explicit partition count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter

from spellgrid import files
from spellgrid.session import temporary_setting

# About two million well-compressed daily values, which take a few hundred megabytes to sort.
BYTES_PER_TASK = 8 << 20

# Spark's maximum bucket count. Beyond this cap, tasks grow with the input and may spill.
_MAX_TASKS = 100_000
_FILE_SAMPLE_SIZE = 64


def estimate_task_count(rows: DataFrame, copies: float = 1) -> int:
    """Estimate the tasks needed to unpack and sort ``copies`` of the input files of ``rows``.

    For large file lists, the total size is extrapolated from a sample. Returns 0 if there are no
    input files. Does not trigger a Spark job.
    """
    paths = sorted(rows.inputFiles())
    if not paths:
        return 0
    sample = paths[:: math.ceil(len(paths) / _FILE_SAMPLE_SIZE)]
    mean_bytes = sum(
        files.size(rows.sparkSession, unquote(path)) for path in sample
    ) / len(sample)
    return min(math.ceil(mean_bytes * len(paths) * copies / BYTES_PER_TASK), _MAX_TASKS)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale scan and shuffle partition counts with the input size of ``rows``.

    Weekly aggregation keeps one group per few rows on both sides of the shuffle, so default-sized
    tasks hold gigabytes of state. The settings are session-wide: they apply only to jobs executed
    inside the block, and threads that share a session should share one block.
    """
    spark = rows.sparkSession
    num_tasks = estimate_task_count(rows)
    shuffle_partitions_key = "spark.sql.shuffle.partitions"
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * BYTES_PER_TASK,
        shuffle_partitions_key: max(
            num_tasks, int(spark.conf.get(shuffle_partitions_key))
        ),
    }
    with ExitStack() as stack:
        if num_tasks > get_parallelism(rows):
            for key, value in settings.items():
                stack.enter_context(temporary_setting(spark, key, str(value)))
        yield


def splittable_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with small Parquet row groups so :func:`small_tasks` can split its files.

    A row group cannot be split across tasks, and by default may hold tens of millions of days.
    """
    return rows.write.option("parquet.block.size", BYTES_PER_TASK // 4)


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism; AQE coalesces a small shuffle to about this many tasks."""
    return rows.sparkSession.sparkContext.defaultParallelism
