"""Versioned outputs with atomic commits.

A job writes to a new folder and then creates an empty commit marker. Readers only see versions with a
marker, so partial output is never visible and a completed version atomically replaces the previous one.
No renames or deletes are needed, so this works the same way on object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import create_local_dataframe
from riskloom.sources import storage

_MARKERS = "_published"


class Version(NamedTuple):
    """A single version of an output."""

    number: int
    path: str

    def is_snapshot(self, interval: int) -> bool:
        """Return whether this version of an append-only folder must also include all earlier rows."""
        return self.number > 0 and self.number % interval == 0


class VersionedFolder:
    """A folder of numbered, immutable outputs, with one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        names = storage.list_names(self.spark, f"{self.root}/{_MARKERS}")
        return sorted(
            Version(int(name.split("-")[0]), f"{self.root}/{name}") for name in names
        )

    def since_snapshot(self, interval: int) -> list[Version]:
        """Return the latest snapshot and all later appends, or every version if there is no snapshot."""
        versions = self.versions()
        return versions[
            max(
                (
                    i
                    for i, version in enumerate(versions)
                    if version.is_snapshot(interval)
                ),
                default=0,
            ) :
        ]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete output in {self.root}")
        return versions[-1].path

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield a version to write to, and commit it if the block exits without an error."""
        if number is None:
            number = (
                max((version.number for version in self.versions()), default=-1) + 1
            )
        name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        yield Version(number, f"{self.root}/{name}")
        storage.write_bytes(self.spark, f"{self.root}/{_MARKERS}/{name}", b"")


def current_path(spark: SparkSession, path: str) -> str:
    """Resolve a versioned folder to its latest version. Return any other path unchanged."""
    versions = VersionedFolder(spark, path).versions()
    return versions[-1].path if versions else path


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Atomically replace the table's contents with ``df`` and return a DataFrame over the new version."""
    with VersionedFolder(df.sparkSession, root).publish() as version:
        df.write.parquet(version.path)
    return df.sparkSession.read.schema(df.schema).parquet(version.path)


def read_all(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet folders in a single scan, or return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )
