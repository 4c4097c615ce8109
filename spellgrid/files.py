"""Small-file I/O and directory listing via Hadoop, supporting any path that Spark can read."""

from __future__ import annotations

import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a configuration or array metadata."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def to_local_path(uri: str) -> str | None:
    """Return the local path for a URI on a mounted file system, otherwise ``None``."""
    path = re.sub(r"^file:(//)?", "", uri)
    return path if path.startswith("/") else None


def locate_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from :func:`qualify_path`.

    Arrow is used because Python tasks cannot call the Hadoop API.
    """
    if path := to_local_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def read_bytes_on_executor(uri: str) -> bytes | None:
    """Return the file's contents, or ``None`` if the file does not exist."""
    filesystem, path = locate_in_task(uri)
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_file(path) as file:
        return file.read()


def list_subdirs_on_executor(uri: str) -> list[str]:
    filesystem, path = locate_in_task(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path))
    return [entry.base_name for entry in entries if entry.type == fs.FileType.Directory]
