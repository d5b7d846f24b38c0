"""Test training on Spark: shard layout, reproducibility, resuming and per-group networks."""

import os
from dataclasses import replace

import numpy as np
import pytest

from riskloom.learning import vectors
from riskloom.learning.inspection import compare_networks
from riskloom.learning.network import cross_entropy
from riskloom.learning.scoring import score

FEATURE_NAMES = ("a", "b", "c")
SMALL_MODEL_PARAMS = {
    "hidden_dims": (8, 6, 4),
    "learning_rate": 0.02,
    "shard_rows": 2000,
}


@pytest.fixture(scope="module")
def points():
    """Return features and XOR-style labels that no single feature can predict."""
    features = np.random.default_rng(0).normal(size=(4002, 3)).astype(np.float32)
    return features, (features[:, 0] * features[:, 1] > 0).astype(int)


@pytest.fixture(scope="module")
def examples(spark, points):
    rows = [
        (3 * i, row.tolist(), int(label)) for i, (row, label) in enumerate(zip(*points))
    ]
    return spark.createDataFrame(
        rows, "id bigint, features array<float>, label int"
    ).checkpoint()


def test_tree_reduces_many_partial_sums(spark):
    rows = [
        (slot, part, np.array([1.0, slot * part]).tobytes())
        for slot in (1, 2)
        for part in range(1100)
    ]
    sums = vectors.reduce_partial_sums(
        spark.createDataFrame(rows, vectors.PARTIAL_SUMS_SCHEMA), n_parts=1100
    )
    assert {slot: total.tolist() for slot, total in sums.items()} == {
        1: [1100, 604450],
        2: [1100, 1208900],
    }


@pytest.mark.parametrize("n_parts", [12, 32, 200])
def test_partial_sums_are_reduced_before_collect(spark, monkeypatch, n_parts):
    values = np.random.default_rng(0).normal(size=(n_parts, 20))
    partials_df = spark.createDataFrame(
        [(0, i, row.tobytes()) for i, row in enumerate(values)],
        vectors.PARTIAL_SUMS_SCHEMA,
    )
    collected_rows = []
    collect = type(partials_df).collect

    def collect_and_record(df):
        collected_rows.extend(rows := collect(df))
        return rows

    monkeypatch.setattr(type(partials_df), "collect", collect_and_record)
    assert (
        vectors.reduce_partial_sums(partials_df, n_parts)[0]
        == vectors.pairwise_sum(values)
    ).all()
    assert len(collected_rows) == 1
