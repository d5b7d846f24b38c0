"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from riskloom.queries import features, profiling, runs, scoring, splitting


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        features.cap_outliers,
        features.derive_features,
        features.standardize_features,
        features.prepare_without_leakage,
        splitting.stratified_split,
        splitting.validation_split,
    ],
)
def test_fitted_transforms_and_splits_avoid_shuffles_joins_and_udfs(
    spark, small_tables, capsys, query
):
    assert not re.search(
        "Exchange|Join|Python|Arrow", get_query_plan(query(spark, small_tables), capsys)
    )


@pytest.mark.parametrize(
    "query",
    [
        profiling.site_profiles,
        features.prepare_per_site,
        splitting.evaluation_batches,
        runs.run_roc_auc,
        runs.run_roc_curves,
        runs.run_log_loss,
        runs.run_leaderboard,
        runs.early_stopping,
    ],
)
def test_grouped_queries_avoid_python_udfs_and_single_partition_shuffles(
    spark, small_tables, capsys, query
):
    plan = get_query_plan(query(spark, small_tables), capsys)
    assert not re.search(
        r"SinglePartition|Cartesian|NestedLoop|Python|Arrow|percentile\(", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_prepared_rows,
        scoring.site_metrics,
        scoring.evaluate_on_new_labels,
        scoring.feature_ablation,
    ],
)
def test_scoring_uses_single_arrow_udf_pass(spark, small_tables, capsys, query):
    assert re.findall(
        r"\w+EvalPython", get_query_plan(query(spark, small_tables), capsys)
    ) == ["ArrowEvalPython"]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables, capsys):
    plan = get_query_plan(splitting.validation_split(spark, small_tables), capsys)
    assert (
        "EqualTo(split_name,train)" in plan
        and "struct<row_id:bigint,split_name:string>" in plan
    )
    assert "note" not in get_query_plan(
        features.transform_new_rows(spark, small_tables), capsys
    )


def test_log_loss_applies_window_group_limit_before_shuffle(
    spark, small_tables, capsys
):
    assert re.search(
        "WindowGroupLimit.*64, Partial",
        get_query_plan(runs.run_log_loss(spark, small_tables), capsys),
    )
