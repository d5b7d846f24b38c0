"""Tests that query results are unaffected by executor loss and Spark session configuration."""

import pytest

from riskloom.operators import joins
from riskloom.queries import features, files, profiling, runs, scoring, splitting
from tests.support import assert_same_rows, run_queries, settings

QUERIES = [
    files.dataset_class_distributions,
    profiling.site_profiles,
    features.prepare_per_site,
    splitting.evaluation_batches,
    splitting.shuffled_epoch_batches,
    splitting.stratified_split,
    scoring.evaluate_saved_models,
    runs.run_roc_curves,
    runs.loss_curves,
]


@pytest.fixture(scope="module")
def expected(spark, small_tables):
    return {
        query: future.result()
        for query, future in run_queries(spark, small_tables, QUERIES).items()
    }


@pytest.mark.parametrize(
    "query", [runs.run_roc_auc, runs.run_roc_curves, splitting.evaluation_batches]
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, small_tables, many_slices, query
):
    result_df = query(spark, small_tables)
    original_rows = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), original_rows)


@pytest.mark.parametrize(
    ("changes", "budget"),
    [
        (
            {"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"},
            joins.BROADCAST_BYTES,
        ),
        ({"spark.sql.shuffle.partitions": "1"}, joins.BROADCAST_BYTES),
        (
            {
                "spark.sql.shuffle.partitions": "13",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
            500,
        ),
    ],
    ids=["not adaptive", "one partition", "nothing fits a broadcast"],
)
def test_results_are_independent_of_spark_config(
    spark, small_tables, expected, monkeypatch, changes, budget
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    with settings(spark, changes):
        for query, future in run_queries(spark, small_tables, QUERIES).items():
            assert_same_rows(future.result(), expected[query])
