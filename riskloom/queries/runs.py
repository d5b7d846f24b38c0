"""Queries on past training runs: their logged logits, losses and parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.classification import CONFUSION_RATIOS
from riskloom.operators import experiments, metrics, stopping
from riskloom.operators.features import quantile_bin
from riskloom.plans.recording import record_logged_runs
from riskloom.queries.inputs import health_records, read_test_logits
from riskloom.runtime import work_folder
from riskloom.screening import INCOME_BINS, KEY
from riskloom.sources.runs import RunStore
from riskloom.sources.tables import read_table

BY_RUN = ["run_id"]


def _read_runs_and_losses(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "training_runs"), read_table(
        spark, tables, "epoch_losses"
    )


def classify_logits(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each logged logit to a probability and a predicted class."""
    classified = metrics.classify(read_test_logits(spark, tables, usable_only=False))
    return classified.select("run_id", KEY, "probability", "prediction")


def run_log_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cross-entropy per run, as both the mean over rows and the mean of batch means."""
    return metrics.log_loss(read_test_logits(spark, tables), KEY, BY_RUN)


def run_classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 per run."""
    return metrics.classification_metrics(
        read_test_logits(spark, tables, usable_only=False), BY_RUN
    )


def run_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC per run."""
    return metrics.roc_auc(read_test_logits(spark, tables), BY_RUN)


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate ``run_roc_auc`` from a probability histogram to avoid ranking rows."""
    return metrics.approx_roc_auc(read_test_logits(spark, tables), BY_RUN)


def run_auc_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute AUC per run with a 95% confidence interval, to separate real gains from sampling noise."""
    return metrics.auc_interval(read_test_logits(spark, tables), BY_RUN)


def run_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compare predicted and observed positive rates per run in ten equal-width probability bins."""
    return metrics.calibration(read_test_logits(spark, tables), BY_RUN)


def run_roc_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves per run."""
    return metrics.roc_curve(read_test_logits(spark, tables), BY_RUN)


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute metrics per run at thresholds from 5% to 95% and flag the one with the best F1."""
    return metrics.threshold_sweep(read_test_logits(spark, tables), BY_RUN)


def run_metrics_by_income(spark: SparkSession, tables: str) -> DataFrame:
    """Compute metrics per run and income quartile to find subgroups where a model underperforms."""
    category_col = INCOME_BINS.name
    incomes = quantile_bin(health_records(spark, tables), [INCOME_BINS], strict=False)
    scored = read_test_logits(spark, tables).join(
        incomes.select(KEY, category_col), KEY, "left"
    )
    summary = metrics.score_summary(
        scored.fillna({category_col: "Unknown"}), ["run_id", category_col]
    )
    return summary.select(
        "run_id", category_col, "n_rows", *CONFUSION_RATIOS, "roc_auc"
    )


def early_stopping(spark: SparkSession, tables: str) -> DataFrame:
    """Replay early stopping with a patience of 10 and return each run's stop step and best step."""
    return stopping.early_stopping(read_table(spark, tables, "epoch_losses")).drop(
        "patience"
    )


def patience_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare patience values by epochs saved and validation loss across all runs."""
    return stopping.patience_sweep(read_table(spark, tables, "epoch_losses"))


def loss_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate losses by optimizer, activation and epoch."""
    return experiments.loss_curves(*_read_runs_and_losses(spark, tables))


def run_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank finished runs by best validation loss, with their main hyperparameters and test AUC."""
    return experiments.leaderboard(
        *_read_runs_and_losses(spark, tables), read_test_logits(spark, tables)
    )


def parameter_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize finished runs, diverged runs and best validation loss per hyperparameter value."""
    return experiments.parameter_effects(*_read_runs_and_losses(spark, tables))


def record_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Append all logged runs to a new run store, and return its entries."""
    store = RunStore(spark, work_folder(spark, "runs"))
    record_logged_runs(
        store,
        *_read_runs_and_losses(spark, tables),
        read_test_logits(spark, tables),
        KEY,
    )
    return store.entries()
