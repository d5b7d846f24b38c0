"""Keyed tables for streaming upserts, with a cost that scales with the batch size."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, width_bucket
from pyspark.sql.types import StructType

from riskloom.operators.joins import join_group_stats
from riskloom.sources import storage
from riskloom.sources.versions import VersionedFolder, read_all

# Up to this many keys are pushed down as equality predicates; larger key sets use range predicates.
MAX_POINT_LOOKUPS = 256
_MAX_RANGE_LOOKUPS = 128
_KEY_BUCKETS = 1 << 14
_ROWS_PER_PAGE = 2000


class KeyedTable:
    """A table with one row per key, updated by batches of changed rows. Batch IDs start at 0.

    An upsert writes only its own rows, and reads keep the latest row per key. Every ``merge_every`` batches
    are compacted into one part, every ``merge_every`` of those into one at the next level, and so on. This
    keeps both the rewrites per row and the parts listed and opened per read logarithmic. Parts are sorted
    by key, so Parquet statistics prune a lookup to a few pages per part.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        merge_every: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._root = root
        self._stored_schema = f"{schema}, _batch bigint"
        self._merge_every = merge_every

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return bool(self._part(0, batch_id))

    def changes_of(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch."""
        return read_all(self.spark, self._part(0, batch_id), self._stored_schema).drop(
            "_batch"
        )

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert rows with distinct keys and return them as stored. Writes are idempotent per batch ID."""
        batch_df = df.withColumn("_batch", lit(batch_id)).to(
            StructType.fromDDL(self._stored_schema)
        )
        level, part_number = 0, batch_id
        self._write_once(batch_df, level, part_number)
        while (part_number + 1) % self._merge_every == 0:
            merged = self._newest_rows(
                [
                    version.path
                    for version in self._siblings(level, part_number).versions()
                ]
            )
            level, part_number = level + 1, part_number // self._merge_every
            self._write_once(merged.repartitionByRange(*self.keys), level, part_number)
        return self.changes_of(batch_id)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally using only batches earlier than ``before``.

        ``matching`` contains a prefix of the key columns and filters rows to those values before
        deduplication.
        """
        return self._newest_rows(self._paths(before), matching).drop("_batch")

    def _siblings(self, level: int, part_number: int) -> VersionedFolder:
        """Return the folder containing this part's compaction group."""
        return VersionedFolder(
            self.spark, f"{self._root}/{level}/{part_number // self._merge_every}"
        )

    def _part(self, level: int, part_number: int) -> list[str]:
        return [
            v.path
            for v in self._siblings(level, part_number).versions()
            if v.number == part_number
        ]

    def _write_once(self, df: DataFrame, level: int, part_number: int) -> None:
        if not self._part(level, part_number):
            writer = df.sortWithinPartitions(*self.keys).write
            with self._siblings(level, part_number).publish(part_number) as version:
                writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
                    version.path
                )

    def _paths(self, before: int | None) -> list[str]:
        """Return the fewest part paths that cover the batches, working from the highest level down."""
        paths, n_covered = [], 0
        for level in sorted(
            map(int, storage.list_names(self.spark, self._root)), reverse=True
        ):
            batches_per_part = self._merge_every**level
            for part_number, path in self._siblings(
                level, n_covered // batches_per_part
            ).versions():
                if before is None or (part_number + 1) * batches_per_part <= before:
                    paths.append(path)
                    n_covered = (part_number + 1) * batches_per_part
        return paths

    def _newest_rows(
        self, paths: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        df = read_all(self.spark, paths, self._stored_schema)
        if paths and matching is not None:
            candidates = df.filter(_build_pushdown_filter(matching, self.keys[0]))
            df = join_group_stats(candidates, matching.distinct(), matching.columns)
        if len(paths) <= 1:
            return df
        latest_row = max_by(struct(*df.columns), "_batch").alias("_row")
        return df.groupBy(*self.keys).agg(latest_row).select("_row.*")


def _build_pushdown_filter(matching: DataFrame, key: str) -> Column:
    """Build a predicate that covers all keys in ``matching`` and can be checked against Parquet statistics."""
    values = matching.select(key).distinct().limit(MAX_POINT_LOOKUPS + 1).collect()
    if len(values) <= MAX_POINT_LOOKUPS:
        return _any_of(
            [lit(False), *(col(key).eqNullSafe(value) for (value,) in values)]
        )
    return _any_of(
        [
            col(key).isNull(),
            *(col(key).between(*bounds) for bounds in _covering_ranges(matching, key)),
        ]
    )


def _covering_ranges(matching: DataFrame, key: str) -> list[tuple]:
    """Return a small set of ranges covering all keys. For integer keys, exclude the largest gaps.

    Most keys in a batch are recent, and a few late-arriving ones must not force a scan of the full history.
    """
    min_max = F.min(key), F.max(key)
    low, high = matching.agg(*min_max).first()
    if not isinstance(low, int):
        return [(low, high)]
    bucket = width_bucket(
        col(key).cast("double"), lit(float(low)), lit(float(high)), _KEY_BUCKETS
    )
    bucket_bounds = sorted(
        row[1:]
        for row in matching.dropna(subset=key).groupBy(bucket).agg(*min_max).collect()
    )
    gaps = (
        (gap_start, gap_end) for (_, gap_start), (gap_end, _) in pairwise(bucket_bounds)
    )
    largest_gaps = nlargest(
        _MAX_RANGE_LOOKUPS - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    # Evaluating many range predicates per row is only worthwhile if they skip most of the table.
    if 2 * sum(gap_end - gap_start for gap_start, gap_end in largest_gaps) < high - low:
        return [(low, high)]
    return list(batched([low, *sorted(chain.from_iterable(largest_gaps)), high], 2))


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree. For a long IN list, Parquet would use only the min and max."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
