"""Tests for classifier metrics against hand-computed values and brute-force pairwise comparisons."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import cbrt

from riskloom.operators import metrics
from riskloom.queries import runs
from tests.support import assert_same_rows, collect_column

SCHEMA = "run string, id bigint, label int, logit double"


@pytest.fixture(scope="module")
def worked(spark):
    pairs = zip([0, 0, 1, 0, 1, 0, 1, 1], [-2.0, -1.0, -1.0, 0.0, -0.0, 1.0, 2.0, 3.0])
    return spark.createDataFrame(
        [("r", row_id, *pair) for row_id, pair in enumerate(pairs)], SCHEMA
    )


def test_metrics_match_hand_computed_values(worked):
    assert collect_column(metrics.classify(worked), "prediction") == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
    ]
    actual = metrics.evaluate(worked, "id", batch_size=3).first().asDict()
    expected = {
        "n_rows": 8,
        "n_positive": 4,
        "n_negative": 4,
        "tp": 3,
        "fp": 2,
        "fn": 1,
        "tn": 2,
        "accuracy": 0.625,
        "precision": 0.6,
        "recall": 0.75,
        "f1_score": 2 / 3,
        "roc_auc": 0.75,
        "mean_loss": 0.578565,
        "test_loss": 0.524031,
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_invalid_rows_are_counted_and_undefined_ratios_are_zero(spark):
    rows = [
        ("r", 1, None, 1.0),
        ("r", 2, 2, 1.0),
        ("r", 3, 1, math.nan),
        ("r", 4, 0, math.inf),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert metrics.filter_valid_rows(df).count() == 0
    assert_same_rows(
        metrics.classification_metrics(df), [(4, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)]
    )


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 1500)
    return {
        "hot": (labels, np.round(rng.normal(labels), 2)),
        None: (labels[:128], rng.normal(size=128) * 800),
        "constant": (labels[:65], np.zeros(65)),
        "one class": (np.ones(3, int), np.array([-1.0, 0.0, 1.0])),
    }


@pytest.fixture(scope="module")
def scored(spark, groups):
    rows = [
        (name, 7 * i, int(label), float(logit))
        for name, labels_and_logits in groups.items()
        for i, (label, logit) in enumerate(zip(*labels_and_logits))
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_auc_matches_pairwise_comparison_across_slices(scored, groups, many_slices):
    expected = []
    for name, (labels, logits) in groups.items():
        signs = np.sign(logits[labels == 1][:, None] - logits[labels == 0])
        expected.append(
            (name, *signs.shape, float(signs.mean() + 1) / 2 if signs.size else None)
        )
    assert_same_rows(metrics.roc_auc(scored, ["run"]), expected)
    assert_same_rows(
        metrics.roc_auc(scored.withColumn("logit", cbrt("logit") + 1), ["run"]),
        expected,
    )


def test_auc_standard_error_matches_delong(scored, groups, many_slices):
    expected = [("one class", None, None)]
    for name, (labels, logits) in list(groups.items())[:3]:
        wins = (np.sign(logits[labels == 1][:, None] - logits[labels == 0]) + 1) / 2
        variance = sum(
            win_rates.var(ddof=1) / len(win_rates)
            for win_rates in (wins.mean(axis=0), wins.mean(axis=1))
        )
        expected.append((name, wins.mean(), math.sqrt(variance)))
    intervals_df = metrics.auc_interval(scored, ["run"])
    assert_same_rows(intervals_df.select("run", "roc_auc", "std_error"), expected)


def test_confidence_interval_contains_exact_auc_for_each_run(spark, tables):
    intervals_df = runs.run_auc_intervals(spark, tables)
    assert_same_rows(
        *(
            df.select("run_id", "roc_auc")
            for df in (intervals_df, runs.run_roc_auc(spark, tables))
        )
    )
    assert all(
        0 <= r.auc_low <= r.roc_auc <= r.auc_high <= 1
        for r in intervals_df.dropna().collect()
    )


def test_roc_curve_counts_rows_at_or_above_each_threshold(scored, groups, many_slices):
    expected = [
        (
            name,
            i,
            float(threshold),
            int(labels[logits >= threshold].sum()),
            int((1 - labels)[logits >= threshold].sum()),
        )
        for name, (labels, logits) in groups.items()
        for i, threshold in enumerate(np.unique(logits)[::-1], start=1)
    ]
    curves_df = metrics.roc_curve(scored, ["run"])
    assert_same_rows(
        curves_df.select("run", "point_no", "threshold_logit", "tp", "fp"), expected
    )


@pytest.mark.parametrize("batch_size", [64, 1024])
def test_batch_mean_loss_matches_numpy(scored, groups, batch_size):
    expected = []
    for name, (labels, logits) in groups.items():
        losses = np.logaddexp(0, logits * (1 - 2 * labels))
        batch_means = [
            losses[start : start + batch_size].mean()
            for start in range(0, len(losses), batch_size)
        ]
        expected.append(
            (name, len(losses), len(batch_means), losses.mean(), np.mean(batch_means))
        )
    assert_same_rows(metrics.log_loss(scored, "id", ["run"], batch_size), expected)


def test_threshold_sweep_breaks_ties_by_lowest_threshold(spark):
    df = spark.createDataFrame(
        [("r", 1, 0, -1.0), ("r", 2, 1, 1.0), ("s", 1, 0, -9.0)], SCHEMA
    )
    best_df = metrics.threshold_sweep(df, ["run"]).where("is_best")
    assert_same_rows(
        best_df.select("run", "threshold_pct", "f1_score"),
        [("r", 30, 1.0), ("s", 5, 0.0)],
    )


def test_approx_auc_error_is_bounded_by_near_ties(spark, tables):
    exact_by_run = {
        row.run_id: row for row in runs.run_roc_auc(spark, tables).collect()
    }
    logits_pdf = (
        runs.read_test_logits(spark, tables)
        .select("run_id", "label", "logit")
        .toPandas()
    )
    estimates = runs.approx_roc_auc(spark, tables).collect()
    assert len(estimates) == len(exact_by_run)
    for row in estimates:
        exact = exact_by_run[row.run_id]
        run_pdf = logits_pdf[logits_pdf.run_id == row.run_id]
        assert row[:3] == exact[:3] and (row.roc_auc is None) == (exact.roc_auc is None)
        if exact.roc_auc is not None:
            pos = run_pdf.logit[run_pdf.label == 1].to_numpy()[:, None]
            neg = run_pdf.logit[run_pdf.label == 0].to_numpy()
            is_near_tie = (pos != neg) & (
                np.abs(np.tanh(pos / 2) - np.tanh(neg / 2)) / 2 <= 0.001
            )
            assert abs(row.roc_auc - exact.roc_auc) <= is_near_tie.mean() / 2 + 1e-12
