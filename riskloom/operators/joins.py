"""Helpers for joining rows to group-level aggregates, handling null join keys and data skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct

from riskloom.functions.columns import named
from riskloom.runtime import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    conditions = [named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_aggregate(df: DataFrame, aggregate_df: DataFrame, key: str) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing Spark to split skewed partitions.

    Without the checkpoint, the aggregation and join would share a stage, and adaptive query execution
    (AQE) only splits plain shuffles. AQE also skips joins it converts to broadcast, hence the merge hint.
    """
    return df.join(checkpoint(aggregate_df).hint("merge"), key)


def side_by_side(
    first: DataFrame, second: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Combine two summaries that have at most one row per key, or one row each without keys."""
    combined = first.unionByName(second, allowMissingColumns=True)
    value_columns = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*map(named, keys)).agg(
        *[F.first(named(name), ignorenulls=True).alias(name) for name in value_columns]
    )


def join_group_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join potentially skewed rows to a statistics table with a few rows per group.

    The table is measured first and broadcast if it fits in ``BROADCAST_BYTES``. If only k rows
    fit, statistics are broadcast for the hot keys, each holding more than 1/k of the input rows.
    There are fewer than k such keys. Only the remaining small groups are shuffled.
    """
    row_bytes = octet_length(struct(*map(named, stats.columns)).cast("string"))
    stats, (n_stats_rows, max_row_bytes) = checkpoint_with_metrics(
        stats, count("*"), F.max(row_bytes)
    )
    max_broadcast_rows = max(
        1, BROADCAST_BYTES // (max_row_bytes + _ROW_OVERHEAD_BYTES)
    )
    if n_stats_rows <= max_broadcast_rows:
        return join_groups(df, broadcast(stats), keys, how)

    group_sizes = df.groupBy(*map(named, keys)).agg(count("*").alias("_size"))
    group_sizes, (n_rows,) = checkpoint_with_metrics(group_sizes, F.sum("_size"))
    hot_keys = broadcast(
        group_sizes.filter(col("_size") > n_rows / max_broadcast_rows).drop("_size")
    )
    hot_rows, other_rows = (
        join_groups(df, hot_keys, keys, join_type) for join_type in ("semi", "anti")
    )
    hot_stats = broadcast(join_groups(stats, hot_keys, keys, "semi"))
    return join_groups(hot_rows, hot_stats, keys, how).union(
        join_groups(other_rows, stats, keys, how)
    )
