"""Queries that run inference with the stored networks and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.classification import CONFUSION_RATIOS, is_labelled
from riskloom.functions.columns import utc_month
from riskloom.learning import inspection
from riskloom.learning.scoring import score_with_all_networks, to_examples
from riskloom.operators import metrics
from riskloom.plans.scoring import score_forms
from riskloom.queries import inputs
from riskloom.runtime import checkpoint, repartition_small_scan, work_folder
from riskloom.screening import FEATURES, KEY, LABEL, MEASURES
from riskloom.sources.models import map_network_pages
from riskloom.sources.tables import read_table

QUALITY = ("n_rows", "mean_loss", *CONFUSION_RATIOS, "roc_auc")


def _compute_metrics(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    summary = metrics.score_summary(
        scored.withColumnRenamed(LABEL, "label"), group_cols
    )
    return summary.select(*group_cols, *QUALITY)


def _score_with_all_models(examples: DataFrame, tables: str) -> DataFrame:
    networks_df = inputs.read_stored_networks(examples.sparkSession, tables)
    return map_network_pages(
        networks_df,
        lambda networks: score_with_all_networks(examples, networks, FEATURES),
    )


def score_prepared_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the logit, probability and prediction for each prepared row and stored network."""
    scored = _score_with_all_models(inputs.examples(spark, tables), tables)
    return scored.select("model_id", KEY, "logit", "probability", "prediction")


def score_new_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Run the scoring job on the intake forms with the latest stored model."""
    forms = read_table(spark, tables, "intake_rows")
    return score_forms(
        forms, inputs.load_latest_model(spark, tables), work_folder(spark, "scores")
    )


def evaluate_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the six test metrics for each stored network on the test split."""
    scored = _score_with_all_models(inputs.examples(spark, tables, "test"), tables)
    logits_df = checkpoint(scored.select("model_id", KEY, "label", "logit"))
    return metrics.evaluate(logits_df, KEY, ["model_id"]).select(
        "model_id", "n_rows", *metrics.TEST_METRICS
    )


def site_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the latest stored model on the labelled raw rows, grouped by site."""
    labelled = repartition_small_scan(
        inputs.health_records(spark, tables).filter(is_labelled(LABEL))
    )
    return _compute_metrics(
        inputs.load_latest_model(spark, tables).score(labelled), ["site"]
    )


def evaluate_on_new_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each stored network on the labelled forms, grouped by month received."""
    forms = inputs.read_labelled_forms(spark, tables).withColumn(
        "month_start", utc_month("received_at")
    )
    examples = to_examples(forms, inputs.load_stored_preparation(spark, tables))
    scored = _score_with_all_models(examples, tables)
    return _compute_metrics(scored, ["model_id", "month_start"])


def compare_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the predictions of each pair of stored networks on the test split."""
    test_df = inputs.examples(spark, tables, "test")
    networks_df = inputs.read_stored_networks(spark, tables)

    def compare_page(left: dict) -> DataFrame:
        remaining_df = networks_df.filter(networks_df["model_id"] >= min(left))
        return map_network_pages(
            remaining_df,
            lambda right: inspection.compare_networks(test_df, left, right, FEATURES),
        )

    return map_network_pages(networks_df, compare_page)


def feature_ablation(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the increase in each stored network's test loss when one feature at a time is masked."""
    test_df = inputs.examples(spark, tables, "test")
    networks_df = inputs.read_stored_networks(spark, tables)
    return map_network_pages(
        networks_df,
        lambda networks: inspection.feature_ablation(test_df, networks, FEATURES),
    )


def explain_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each measure's contribution to the latest model's score for each intake form."""
    forms = repartition_small_scan(inputs.forms(spark, tables).select(KEY, *MEASURES))
    return inspection.explain_scores(forms, inputs.load_latest_model(spark, tables))
