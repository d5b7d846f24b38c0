"""End-to-end tests for the batch jobs: output files, reports, restarts and the CLI."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom import cli
from riskloom.operators.metrics import TEST_METRICS
from riskloom.operators.preparation import fit_preparation
from riskloom.plans.scoring import score_forms
from riskloom.queries import features, inputs, scoring, scoring_sql
from riskloom.queries.features_sql import PREPARED_FEATURE_VALUES
from riskloom.screening import FEATURES, KEY, LABEL, MEASURES, RECIPE
from riskloom.sources import models
from riskloom.sources.versions import current_path
from tests.support import assert_same_rows, rows_scanned, run_sql


@pytest.fixture(scope="module")
def raw(spark, small_tables):
    return inputs.health_records(spark, small_tables)


def stop(*_args, **_kwargs):
    raise InterruptedError


def test_prepared_feature_values_match_sql(spark, tables):
    prepared_df = features.prepare_features(spark, tables)
    assert_same_rows(
        prepared_df.drop("split_name"), run_sql(tables, PREPARED_FEATURE_VALUES)
    )
    split_sizes = dict(prepared_df.groupBy("split_name").count().collect())
    assert split_sizes["test"] == math.ceil(
        (split_sizes["train"] + split_sizes["test"]) / 5
    )
    assert split_sizes["rejected"] == prepared_df.where(col(LABEL).isNull()).count()


def test_preparation_scans_raw_table_at_most_ten_times(spark, medium_tables):
    n_rows = inputs.health_records(spark, medium_tables).count()
    with rows_scanned(spark) as row_counts:
        features.prepare_features(spark, medium_tables).write.format("noop").mode(
            "append"
        ).save()
    assert n_rows < sum(row_counts) <= 10 * n_rows


def test_fitting_on_train_split_avoids_data_leakage(spark, small_tables, raw):
    prepared_df = features.prepare_without_leakage(spark, small_tables)
    train_keys_df = prepared_df.where("split_name = 'train'").select(KEY)
    fitted = fit_preparation(raw.join(train_keys_df, KEY), RECIPE)
    expected = fitted.transform(raw.dropna(subset=LABEL)).select(KEY, *FEATURES, LABEL)
    assert_same_rows(prepared_df.drop("split_name"), expected)


@pytest.mark.parametrize(
    "name", ["evaluate_saved_models", "compare_saved_models", "feature_ablation"]
)
def test_model_pagination_returns_complete_results(
    spark, small_tables, monkeypatch, name
):
    monkeypatch.setattr(models, "NETWORKS_PER_PAGE", 2)
    expected = run_sql(small_tables, getattr(scoring_sql, name.upper()))
    assert_same_rows(getattr(scoring, name)(spark, small_tables), expected)


def test_scoring_reports_missing_column(spark, small_tables, raw, tmp_path):
    with pytest.raises(ValueError, match="absent columns: weight"):
        score_forms(
            raw.drop("weight"),
            inputs.load_latest_model(spark, small_tables),
            str(tmp_path),
        )


def test_cli_runs_pipeline_from_csv_to_scores(spark, raw, tmp_path, capsys):
    (tmp_path / "data").mkdir()
    csv_path = f"{tmp_path}/data/diab.csv"
    raw.select(*MEASURES, LABEL).toPandas().to_csv(csv_path, index=False)
    for command in (
        f"explore {tmp_path}/data {tmp_path}/absent --output {tmp_path}/explored",
        f"prepare {csv_path} --output {tmp_path}/project",
        f"train --data_dir {tmp_path}/project --hidden_dims 8,6,4 --epochs 2 --optimizer rmsprop",
        f"score {csv_path} --model {tmp_path}/project/model --output {tmp_path}/scores",
        f"consolidate {tmp_path}/data --output {tmp_path}/merged",
        f"prepare-and-train {tmp_path}/merged --output {tmp_path}/both --epochs 1 --fit_on train",
    ):
        cli.main(command.split())
    assert capsys.readouterr().out.count("roc_auc") == 2
    assert (
        len(pd.read_parquet(current_path(spark, f"{tmp_path}/scores")).dropna())
        == raw.count()
    )


def test_cli_fails_fast_on_invalid_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["train", "--data_dir", "nowhere", "--hidden_dims", "64,32"])
    assert "three positive widths" in capsys.readouterr().err
