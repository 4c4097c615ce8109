"""SparkSession factories tuned for the library's jobs.

These settings do not affect results, so any existing session also works.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The daily mean aggregation has far more groups than fit in the first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Sweeps and streams repeat the same operators, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_THROUGHPUT_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:ReservedCodeCacheSize=512m"
)


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("spellgrid")
    return builder.config(map={**_COMMON_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session sized for inputs from megabytes to a few gigabytes."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _THROUGHPUT_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "4m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Parquet has its own checksums; Hadoop's .crc files would double the file count.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return cluster_session({**local_settings, **(settings or {})})


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark setting inside the block and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
