"""Data file discovery on a file system or in a table with ``path`` and ``content`` columns."""

from __future__ import annotations

import io
import logging
import os
import posixpath
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched
from operator import or_
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, substring_index

from riskloom.functions.parsing import contains_any
from riskloom.runtime import create_local_dataframe, materialize, ship_package
from riskloom.sources import storage

FORMATS = ("csv", "xlsx", "parquet")

_ENTRY = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "is_folder": pa.bool_()}
)
_ENTRIES_AT_ONCE = 10_000
_log = logging.getLogger(__name__)


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List the ``path`` and ``n_bytes`` of every file under the roots. Missing roots are logged and skipped.

    Executors list directories breadth-first. Spark's built-in file sources would hold the full listing
    on the driver, and would skip empty files and names that start with a dot or underscore.
    """
    ship_package(spark)
    pending_dirs = create_local_dataframe(
        spark, [(_resolve_root(spark, root),) for root in roots], "path string"
    )
    files_by_depth = []
    while not files_by_depth or not pending_dirs.isEmpty():
        entries = materialize(
            pending_dirs.repartition(
                spark.sparkContext.defaultParallelism, "path"
            ).mapInArrow(
                _list_folders, "path string, n_bytes bigint, is_folder boolean"
            )
        )
        files_by_depth.append(entries.filter(~col("is_folder")).drop("is_folder"))
        pending_dirs = entries.filter("is_folder").select("path")
    return reduce(DataFrame.unionByName, files_by_depth).dropDuplicates(["path"])


def _resolve_root(spark: SparkSession, root: str) -> str:
    """Resolve a root path. As in Spark, a path without a scheme uses the default file system."""
    resolved_path = (
        root.rstrip("/")
        if ":/" in root
        else storage.qualified(spark, root).removeprefix("file:")
    )
    file_system, fs_path = storage.locate_in_task(resolved_path)
    if file_system.get_file_info(fs_path).type == fs.FileType.NotFound:
        _log.warning("skipping %s, which does not exist", resolved_path)
    return resolved_path


class StorageError(Exception):
    """A storage I/O failure that does not imply a corrupt file. The task should be retried."""


class _StoredFile(io.RawIOBase):
    """File wrapper that distinguishes I/O failures from corrupt data, since decoders also raise OSError."""

    def __init__(self, path: str):
        file_system, fs_path = storage.locate_in_task(path)
        self._file = self._attempt(file_system.open_input_file, fs_path)
        self.seek, self.tell = self._file.seek, self._file.tell

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        return self._attempt(self._file.readinto, buffer)

    @staticmethod
    def _attempt(operation: Callable, argument):
        try:
            return operation(argument)
        except (FileNotFoundError, PermissionError):
            raise
        except OSError as error:
            raise StorageError(error) from error


def open_file(path: str) -> BinaryIO:
    """Open a file for reading inside a task."""
    return io.BufferedReader(_StoredFile(path), buffer_size=1 << 20)


def data_files(files: DataFrame, roots: Sequence[str] | None = None) -> DataFrame:
    """Filter to files with a supported extension (case-sensitive), restricted to ``roots`` if given.

    Adds ``file_name``, ``file_format`` and, if absent, ``n_bytes`` computed from ``content``.
    """
    path = col("path")
    if roots is not None:
        root_conditions = (path.startswith(root.rstrip("/") + "/") for root in roots)
        files = files.filter(reduce(or_, root_conditions, lit(False)))
    size = col("n_bytes") if "n_bytes" in files.columns else length("content")
    return files.filter(
        reduce(or_, (path.endswith(f".{ext}") for ext in FORMATS))
    ).withColumns(
        {
            "file_name": substring_index(path, "/", -1),
            "file_format": substring_index(path, ".", -1),
            "n_bytes": size.cast("bigint"),
        }
    )


def find_datasets(
    spark: SparkSession,
    roots: Sequence[str],
    keywords: Sequence[str],
    files: DataFrame | None = None,
) -> DataFrame:
    """Catalogue the data files under the roots, from the file system or from ``files`` if given.

    A file is ``matched`` if its base name contains a keyword. The matched files are ``selected``,
    or all files if none matches.
    """
    candidates = (
        data_files(list_files(spark, roots))
        if files is None
        else data_files(files, roots)
    )
    catalog = candidates.withColumn("matched", contains_any(col("file_name"), keywords))
    no_matches = catalog.filter("matched").isEmpty()
    return catalog.withColumn("selected", col("matched") | lit(no_matches))


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        {"path": path, "n_bytes": info.size, "is_folder": not info.is_file}
        for batch in batches
        for directory in batch["path"].to_pylist()
        for path, info in _iter_folder_entries(directory)
        # Skip directory symlinks, since they may form a cycle.
        if info.is_file or not os.path.islink(info.path)
    )
    for chunk in batched(entries, _ENTRIES_AT_ONCE):
        yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY)


def _iter_folder_entries(path: str) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield a directory's direct children, or the path itself if it is a file. Local listings are streamed."""
    file_system, fs_path = storage.locate_in_task(path)
    path_info = file_system.get_file_info(fs_path)
    if path_info.is_file:
        yield path, path_info
    elif path_info.type == fs.FileType.Directory and isinstance(
        file_system, fs.LocalFileSystem
    ):
        with os.scandir(fs_path) as entries:
            for entry in entries:
                yield posixpath.join(path, entry.name), file_system.get_file_info(
                    entry.path
                )
    elif path_info.type == fs.FileType.Directory:
        for info in file_system.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        ):
            yield posixpath.join(path, info.base_name), info
