"""Stage intermediate tables in the cluster's shared checkpoint directory.

A staged table survives executor loss, truncates the lineage of iterative jobs, and has accurate
size statistics, so Spark broadcasts it only if it really is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spellgrid import files

_staged_paths: ContextVar[list[str] | None] = ContextVar("staged_paths", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``; only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spellgrid-"))
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/spellgrid/{prefix}-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` as Parquet in the checkpoint directory and read it back."""
    return _stage(df, _staged_paths.get(), partition_by)


def stage_in_buckets(
    df: DataFrame, bucket_col: str, num_buckets: int, database: str
) -> DataFrame:
    """Like :func:`stage`, but bucket by ``bucket_col`` so that grouping by it avoids a shuffle.

    Spark keeps bucketing metadata only in its catalog, so the table is temporarily registered in
    ``database``.
    """
    spark = df.sparkSession
    table_name = f"`{database}`.staged_{uuid.uuid4().hex}"
    path = _scoped_path(spark, _staged_paths.get())
    try:
        df.write.bucketBy(num_buckets, bucket_col).saveAsTable(
            table_name, format="parquet", path=path
        )
        return spark.table(table_name).select(*df.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit.

    DataFrames that depend on them must be written or collected inside the block.
    """
    paths: list[str] = []
    token = _staged_paths.set(paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in paths:
            filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job taking ``(spark, ...)`` to clean up its intermediate tables.

    Intended for jobs with large intermediate tables and a small result. The result is staged
    eagerly so that everything else the job staged can be deleted.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        outer_scope = _staged_paths.get()
        with staging_scope(spark):
            return _stage(job(spark, *args, **kwargs), outer_scope)

    return wrapper


def _stage(
    df: DataFrame, scope: list[str] | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    path = _scoped_path(spark, scope)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def _scoped_path(spark: SparkSession, scope: list[str] | None) -> str:
    path = new_path(spark, "staged")
    if scope is not None:
        scope.append(path)
    return path
