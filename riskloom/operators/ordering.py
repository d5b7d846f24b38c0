"""Ranks and running totals within groups of any size.

A window partitioned by group sends a whole group to one task. This module range-partitions rows
on (group, order) instead, splitting a large group into consecutive *slices* of similar size. Slices
are processed independently and combined using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from riskloom.operators.joins import join_group_stats
from riskloom.runtime import checkpoint, shuffle_partitions

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``SLICE_COLUMN``, a range partition ID that is non-decreasing in each group's sort order.

    Range boundaries are sampled, so the result must be checkpointed if it is read more than once.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID for per-slice windows. Hashing could send several slices to one task."""
    return sliced.repartitionById(shuffle_partitions(sliced.sparkSession), SLICE_COLUMN)


def all_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a group's slice summaries (one row per slice, at most a few per task)."""
    # Without keys, partition by a constant to avoid Spark's spurious unpartitioned window warning.
    return Window.partitionBy(*keys or [F.hash(SLICE_COLUMN) % 1])


def preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Return ``all_slices_window`` restricted to the slices before the current one."""
    return (
        all_slices_window(keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_over_window(name: str, window: WindowSpec) -> Column:
    """Sum a column over a window, returning 0 for an empty frame."""
    return coalesce(F.sum(name).over(window), lit(0))


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    The rows are shuffled once. ``order_by`` should be unique within each group.
    """
    return with_presorted_positions(
        assign_range_slices(df, keys, order_by).sortWithinPartitions(*keys, *order_by),
        keys,
    )


def with_presorted_positions(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add positions like ``with_positions`` when each group's slices are already contiguous and sorted."""
    sorted_df = checkpoint(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    slice_offsets = (
        sorted_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .withColumns(
            {
                "_earlier": sum_over_window("_rows", preceding_slices_window(keys)),
                "group_size": F.sum("_rows").over(all_slices_window(keys)),
            }
        )
    )
    return (
        join_group_stats(sorted_df, slice_offsets, [*keys, SLICE_COLUMN])
        .withColumn("position", col("_earlier") + col("_serial") - col("_first"))
        .drop(SLICE_COLUMN, "_serial", "_rows", "_first", "_earlier")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count_columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<count>`` and the group's ``total_<count>``.

    An offset row holding the totals of the preceding slices is prepended to each slice, so a
    window within the slice yields the running totals of the whole group.
    """
    sliced = checkpoint(assign_range_slices(df, keys, order_by))
    offset_rows = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .select(
            *keys,
            SLICE_COLUMN,
            lit(True).alias("_opens"),
            *[
                sum_over_window(name, preceding_slices_window(keys)).alias(name)
                for name in count_columns
            ],
            *[
                F.sum(name).over(all_slices_window(keys)).alias(f"total_{name}")
                for name in count_columns
            ],
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(desc_nulls_last("_opens"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(cumulative_window) for name in count_columns
    }
    group_totals = {
        f"total_{name}": F.max(f"total_{name}").over(cumulative_window)
        for name in count_columns
    }
    return (
        repartition_by_slice(sliced.unionByName(offset_rows, allowMissingColumns=True))
        .withColumns(running_totals | group_totals)
        .filter(col("_opens").isNull())
        .drop(SLICE_COLUMN, "_opens")
    )


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group with their zero-based ``position``."""
    # Up to this threshold, Spark limits each group before the shuffle, so a plain window is safe.
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count > pushdown_threshold:
        return (
            with_positions(df, keys, order_by)
            .filter(col("position") < count)
            .drop("group_size")
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("position", row_number)
        .filter(col("position") <= count)
        .withColumn("position", col("position").cast("bigint") - 1)
    )
