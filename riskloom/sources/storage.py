"""Small-file I/O and folder listings on any file system that Spark is configured for."""

from __future__ import annotations

import posixpath
from functools import lru_cache

from pyarrow import fs
from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would use, so the path resolves identically in every task."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def locate_in_task(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI or mounted path to a PyArrow file system and a path within it."""
    scheme, is_uri, rest = path.partition("://")
    if not is_uri:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    authority, _, relative_path = rest.partition("/")
    file_system, base_path = _arrow_file_system(scheme, authority)
    return file_system, posixpath.join(base_path, relative_path)


@lru_cache
def _arrow_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Concatenate in the JVM, because fetching entries individually costs several Py4J calls each.
    joined = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, creating parent folders as needed. Fail if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
