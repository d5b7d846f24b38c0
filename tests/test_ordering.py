"""Tests for ranks, running totals and group joins on skewed data, where one key has over a third of the rows."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from riskloom.operators import joins, ordering
from tests.support import assert_same_rows, settings

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sites = ["hot"] * 8 + [None, "", *"abcdefgh"]
    skewed_rows = [
        (rng.choice(sites), key, rng.randrange(4))
        for key in rng.sample(range(10**9), 3000)
    ]
    return [*skewed_rows, ("alone", -1, 2)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "site string, key bigint, weight bigint")


def sort_and_group(rows):
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_hot_key_is_split_into_balanced_slices(table):
    slice_sizes_df = (
        ordering.assign_range_slices(table, ["site"], ["key"])
        .groupBy(ordering.SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3000 / 5


def test_positions_match_sort_order(table, rows):
    expected = [
        (*row, len(group), position)
        for group in sort_and_group(rows)
        for position, row in enumerate(group)
    ]
    assert_same_rows(ordering.with_positions(table, ["site"], ["key"]), expected)


def test_positions_handle_ungrouped_and_empty_input(table, rows):
    ranked_df = ordering.with_positions(table, [], [desc("key")]).select(
        "position", "key"
    )
    assert_same_rows(
        ranked_df, enumerate(sorted((row[1] for row in rows), reverse=True))
    )
    assert (
        ordering.with_positions(table.filter("key < -5"), ["site"], ["key"]).count()
        == 0
    )


def test_running_totals_match_python_reference(table, rows):
    expected = [
        (*row[:2], running_total, sum(group_row[2] for group_row in group))
        for group in sort_and_group(rows)
        for row, running_total in zip(
            group, accumulate(group_row[2] for group_row in group)
        )
    ]
    actual = ordering.with_running_totals(table, ["site"], ["key"], ["weight"])
    assert_same_rows(
        actual.select("site", "key", "running_weight", "total_weight"), expected
    )


@pytest.mark.parametrize("limit", ["1000", "2"])
def test_first_rows_below_and_above_window_group_limit_threshold(
    spark, table, rows, limit
):
    expected = [
        (*row, position)
        for group in sort_and_group(rows)
        for position, row in enumerate(group[:5])
    ]
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit}):
        assert_same_rows(ordering.first_rows(table, ["site"], ["key"], 5), expected)


@pytest.mark.parametrize("budget", [joins.BROADCAST_BYTES, 400, 1])
def test_join_group_stats_result_is_independent_of_broadcast_limit(
    table, rows, monkeypatch, budget
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    stats_df = table.groupBy("site").count().filter(~col("site").eqNullSafe("a"))
    expected = [
        (*row, len(group))
        for group in sort_and_group(rows)
        for row in group
        if row[0] != "a"
    ]
    assert_same_rows(joins.join_group_stats(table, stats_df, ["site"]), expected)


def test_hot_key_is_not_shuffled_when_stats_exceed_broadcast_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 400)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.join_group_stats(
            table.repartition(6), table.groupBy("site").count(), ["site"]
        )
        partition_ids_df = (
            joined_df.withColumn("task", spark_partition_id())
            .filter("site = 'hot'")
            .select("task")
        )
        assert partition_ids_df.distinct().count() == 6
