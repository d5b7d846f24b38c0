"""Tests that splits have exact sizes, are statistically uniform, and depend only on the keys and the seed."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from riskloom.operators import splitting
from riskloom.queries import splitting as queries
from tests.support import assert_same_rows


def labelled(spark, *class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return spark.createDataFrame(enumerate(labels), "id bigint, y int")


def count_by(df, *columns):
    return Counter(row[:] for row in df.select(*columns).collect())


def test_train_quotas_use_largest_remainder_method():
    assert splitting.train_quotas({0: 7, 1: 4}, 0.2) == {0: 5, 1: 3}
    assert splitting.train_quotas({0: 6, 1: 6}, 0.2) == {0: 5, 1: 4}
    assert splitting.train_quotas({"a": 10, "b": 5}, 0.2) == {"a": 8, "b": 4}
    assert (
        sum(splitting.train_quotas({0: 10**17 + 3, 1: 2}, 0.2).values())
        == 8 * 10**16 + 4
    )


@pytest.mark.parametrize(
    ("counts", "message"),
    [
        ({0: 20, 1: 1}, "only one row"),
        ({0: 2, 1: 2}, "each side"),
        ({0: 9, None: 9}, "without a label"),
    ],
)
def test_train_quotas_reject_infeasible_splits(counts, message):
    with pytest.raises(ValueError, match=message):
        splitting.train_quotas(counts, 0.2)


def test_split_sizes_are_exact(spark):
    split_df = splitting.stratified_split(labelled(spark, 7, 4), "id", "y")
    expected = {("train", 0): 5, ("train", 1): 3, ("test", 0): 2, ("test", 1): 1}
    assert count_by(split_df, "split_name", "y") == expected
    validation_split_df = splitting.validation_split(
        split_df.where("split_name = 'train'"), "id"
    )
    assert count_by(validation_split_df, "used_for") == {
        ("fit",): 6,
        ("validation",): 2,
    }


def test_split_sizes_are_exact_when_random_draws_collide(spark, monkeypatch):
    monkeypatch.setattr(splitting, "draw", lambda key, *_: 1 + col(key) % 3 / 4)
    split_df = splitting.validation_split(labelled(spark, 101), "id")
    assert count_by(split_df, "used_for") == {("fit",): 80, ("validation",): 21}


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = labelled(spark, 700, 301)
    split_df = splitting.stratified_split(df, "id", "y")
    assert_same_rows(
        splitting.stratified_split(df.repartition(3).sort(desc("id")), "id", "y"),
        split_df,
    )
    assert (
        splitting.stratified_split(df, "id", "y", seed=7).exceptAll(split_df).count()
        > 200
    )


def test_folds_are_balanced_per_class_and_overall(spark):
    sizes = count_by(
        splitting.stratified_folds(labelled(spark, 103, 22, 2), "id", "y"), "y", "fold"
    )
    sizes_by_class = np.array(
        [[sizes[label, fold] for fold in range(5)] for label in range(3)]
    )
    assert sizes_by_class.sum() == 127
    assert (
        np.ptp(sizes_by_class, axis=1).max() == np.ptp(sizes_by_class.sum(axis=0)) == 1
    )


def test_assign_batches_keeps_partial_last_batch(spark):
    batches_df = splitting.assign_batches(
        labelled(spark, 5, 2), ["y"], ["id"], batch_size=2
    )
    assert_same_rows(
        batches_df.drop("y"),
        [
            (0, 0, 0, 2),
            (1, 0, 1, 2),
            (2, 1, 0, 2),
            (3, 1, 1, 2),
            (4, 2, 0, 1),
            (5, 0, 0, 2),
            (6, 0, 1, 2),
        ],
    )


def assert_uniform_across_keys(pdf, is_held_out):
    holdout_mask = is_held_out.to_numpy()[np.argsort(pdf.row_id.to_numpy())]
    holdout_rate = holdout_mask.mean()
    for decile in np.array_split(holdout_mask, 10):
        assert abs(decile.mean() - holdout_rate) < 5 * math.sqrt(
            holdout_rate * (1 - holdout_rate) / len(decile)
        )


def test_raw_table_split_is_uniform_across_keys(spark, tables):
    pdf = queries.stratified_split(spark, tables).toPandas()
    assert pdf.row_id.is_unique and (pdf.split_name == "test").sum() == math.ceil(
        len(pdf) / 5
    )
    assert_uniform_across_keys(pdf, pdf.split_name == "test")


def test_validation_split_is_uniform_across_keys(spark, tables):
    pdf = queries.validation_split(spark, tables).toPandas()
    assert pdf.row_id.is_unique and (pdf.used_for == "fit").sum() == 4 * len(pdf) // 5
    assert_uniform_across_keys(pdf, pdf.used_for == "validation")


def test_epochs_are_shuffled_independently(spark, tables, many_slices):
    pdf = queries.shuffled_epoch_batches(spark, tables).toPandas()
    pdf["position"] = pdf.batch_no * 64 + pdf.slot
    positions = pdf.pivot(index="row_id", columns="epoch", values="position").to_numpy()
    n = len(positions)
    assert (np.sort(positions, axis=0) == np.arange(n)[:, None]).all()
    correlations = np.corrcoef(np.column_stack([positions, np.arange(n)]).T) - np.eye(4)
    assert np.abs(correlations).max() < 5 / math.sqrt(n)
