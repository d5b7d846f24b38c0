"""Exact order statistics (k-th smallest value) without sorting or shuffling the values.

The first scan builds a histogram with *log-scale* buckets, so the range need not be known up front.
Each later scan splits only the buckets containing a target rank into 4096 sub-buckets, until every
rank falls in a single-valued bucket. A double has 53 significant bits, so this takes at most six
scans regardless of row count, and typically two or three. Only bucket counts are shuffled, and the
number of buckets per series does not grow with the data.

``RankSelector`` handles a few series and collects the results to the driver.
``select_ranks_by_group`` handles any number of groups and keeps the results in DataFrames. Both
expect a ``value`` column that is a finite double or null.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, ln, signum, when
from pyspark.sql.types import StructType

from riskloom.operators.joins import join_group_stats
from riskloom.runtime import checkpoint_with_metrics, create_local_dataframe

BUCKET_RATIO = 1.01
FAN_OUT = 4096

# One series has under 300,000 buckets, even if it spans the whole range of doubles.
MAX_HISTOGRAM_ROWS = 2_000_000

# Large enough that ln(x) + offset is positive for every positive double.
_LOG_OFFSET = 750


def _first_cell() -> Column:
    value = col("value")
    return (signum(value) * (ln(F.abs(value)) + _LOG_OFFSET) / (BUCKET_RATIO - 1)).cast(
        "bigint"
    )


def _sub_bucket_index() -> Column:
    """Return a value's sub-bucket within the bucket defined by ``low``, ``high`` and ``count``."""
    value = col("value")
    low = col("low")
    high = col("high")
    index = floor((value - low) / (high - low) * FAN_OUT)
    return when(col("count") > FAN_OUT, index).otherwise(value)


def _aggregate_buckets(
    values: DataFrame, owner: Sequence[str], bucket_index: Column
) -> DataFrame:
    return values.groupBy(*owner, bucket_index.alias("_cell")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("count"),
    )


def _is_in_bucket() -> Column:
    return col("value").between(col("low"), col("high"))


class TooManySeriesError(ValueError):
    """Raised when the combined histograms are too large to collect to the driver."""


class Bucket(NamedTuple):
    """A histogram bucket of ``count`` values from ``low`` to ``high``, inclusive.

    ``below`` is the number of values in the series that are less than ``low``.
    """

    low: float
    high: float
    count: int
    below: int


class RankSelector:
    """Computes order statistics for a few large ``series``, such as a table's columns or classes."""

    def __init__(self, values: DataFrame):
        self._values = values.dropna(subset="value")
        self._histograms = _collect_histograms(
            _aggregate_buckets(self._values, ["series"], _first_cell())
        )

    @property
    def counts(self) -> dict[Hashable, int]:
        """The number of values in each non-empty series."""
        return {
            series: buckets[-1].below + buckets[-1].count
            for series, buckets in self._histograms.items()
        }

    def select(
        self, ranks: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], Bucket]:
        """Map each (series, zero-based rank) pair to the single-valued bucket containing that rank."""
        selected = {
            (series, rank): _find_bucket_for_rank(self._histograms[series], rank)
            for series, rank in ranks
        }
        while unresolved := list(
            {(series, b) for (series, _), b in selected.items() if b.low < b.high}
        ):
            sub_buckets = dict(zip(unresolved, self._subdivide(unresolved)))
            selected = {
                (series, rank): _find_bucket_for_rank(
                    sub_buckets.get((series, bucket), [bucket]), rank
                )
                for (series, rank), bucket in selected.items()
            }
        return selected

    def _subdivide(
        self, unresolved: list[tuple[Hashable, Bucket]]
    ) -> list[list[Bucket]]:
        fields = StructType.fromDDL("parent int, low double, high double, count bigint")
        rows = [
            (series, index, b.low, b.high, b.count)
            for index, (series, b) in enumerate(unresolved)
        ]
        schema = StructType([self._values.schema["series"], *fields])
        # At most one row per target rank, so the broadcast does not grow with the data.
        parents = broadcast(
            create_local_dataframe(self._values.sparkSession, rows, schema)
        )
        candidates = self._values.join(parents, "series").filter(_is_in_bucket())
        children = _collect_histograms(
            _aggregate_buckets(candidates, ["parent"], _sub_bucket_index())
        )
        return [
            [
                child._replace(below=parent.below + child.below)
                for child in children[index]
            ]
            for index, (_, parent) in enumerate(unresolved)
        ]


def _collect_histograms(buckets: DataFrame) -> dict[Hashable, list[Bucket]]:
    table = buckets.drop("_cell").limit(MAX_HISTOGRAM_ROWS + 1).toArrow()
    if table.num_rows > MAX_HISTOGRAM_ROWS:
        raise TooManySeriesError(
            "too many columns or classes to select ranks from at once"
        )
    histograms = defaultdict(list)
    running_counts = defaultdict(int)
    for key, low, high, count in zip(*table.sort_by("low").to_pydict().values()):
        histograms[key].append(Bucket(low, high, count, running_counts[key]))
        running_counts[key] += count
    return dict(histograms)


def _find_bucket_for_rank(buckets: list[Bucket], rank: int) -> Bucket:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.below) - 1]


def holds(rank: Column) -> Column:
    """Check whether a bucket row from ``select_ranks_by_group`` contains ``rank``."""
    return (col("below") <= rank) & (rank < col("below") + col("count"))


def select_ranks_by_group(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Return each group's single-valued buckets containing ``ranks``, with the fields of ``Bucket``.

    Ranks are zero-based expressions over ``n_values``, the number of values in the group.
    """
    values = values.dropna(subset="value")

    def filter_target_buckets(buckets: DataFrame, owner: Sequence[str]) -> DataFrame:
        running_window = (
            Window.partitionBy(*owner)
            .orderBy("low")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        below = col("below") + F.sum("count").over(running_window) - col("count")
        return buckets.withColumn("below", below).filter(reduce(or_, map(holds, ranks)))

    histogram = _aggregate_buckets(values, keys, _first_cell()).withColumnRenamed(
        "_cell", "_first_cell"
    )
    n_values = F.sum("count").over(Window.partitionBy(*keys))
    buckets = filter_target_buckets(
        histogram.withColumns({"n_values": n_values, "below": lit(0)}), keys
    )
    bucketed_values = values.withColumn("_first_cell", _first_cell())
    is_unresolved = col("low") < col("high")
    parent_keys = [*keys, "_first_cell", "n_values", "below"]

    resolved, max_bucket_size = [], FAN_OUT + 1
    while max_bucket_size > FAN_OUT:
        buckets, (max_bucket_size,) = checkpoint_with_metrics(
            buckets, F.max(when(is_unresolved, col("count")))
        )
        if not max_bucket_size:
            break
        resolved.append(buckets.filter(~is_unresolved))
        candidates = join_group_stats(
            bucketed_values, buckets.filter(is_unresolved), [*keys, "_first_cell"]
        )
        sub_buckets = _aggregate_buckets(
            candidates.filter(_is_in_bucket()), parent_keys, _sub_bucket_index()
        )
        buckets = filter_target_buckets(sub_buckets.drop("_cell"), parent_keys)
    return reduce(DataFrame.unionByName, resolved, buckets).select(
        *keys, "n_values", *Bucket._fields
    )
