"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries.inputs import load_latest_model
from riskloom.runtime import work_folder
from riskloom.screening import DATA_ROOTS, DATASET_KEYWORDS, KEY
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming.datasets import DatasetCatalogue
from riskloom.streaming.forms import DailyProfile, FormScores, LatestRisk
from riskloom.streaming.losses import StoppingMonitor
from riskloom.streaming.online_training import OnlineTraining
from riskloom.streaming.outcomes import LiveMetrics

# Cap the files per micro-batch to limit reprocessing if a job restarts during a backlog.
FILES_PER_BATCH = 256


def _read_form_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "intake_rows", FILES_PER_BATCH)


def _read_label_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "intake_labels", FILES_PER_BATCH)


def stream_new_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Update the catalogue of dataset shapes as new files arrive."""
    job = DatasetCatalogue(spark, work_folder(spark, "catalogue"))
    files = stream_table(spark, tables, "data_files", FILES_PER_BATCH)
    job.start(files, DATA_ROOTS, DATASET_KEYWORDS).awaitTermination()
    return job.table.read().drop("error")


def stream_score_intake(spark: SparkSession, tables: str) -> DataFrame:
    """Score incoming forms and append each result exactly once."""
    job = FormScores(spark, work_folder(spark, "form-scores"))
    job.start(
        _read_form_stream(spark, tables), load_latest_model(spark, tables)
    ).awaitTermination()
    return job.read()


def stream_latest_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the latest risk score per person. Late-arriving forms never overwrite newer ones."""
    job = LatestRisk(spark, work_folder(spark, "latest-risk"))
    job.start(
        _read_form_stream(spark, tables), load_latest_model(spark, tables)
    ).awaitTermination()
    return job.table.read()


def stream_daily_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate daily counts and ranges of the incoming measures, including late-arriving forms."""
    job = DailyProfile(spark, work_folder(spark, "daily-profile"))
    job.start(_read_form_stream(spark, tables)).awaitTermination()
    return job.table.read()


def stream_live_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Update confusion matrix counts per site as forms and labels arrive."""
    job = LiveMetrics(spark, work_folder(spark, "live-metrics"))
    model = load_latest_model(spark, tables)
    job.start(
        _read_form_stream(spark, tables), _read_label_stream(spark, tables), model
    ).awaitTermination()
    return job.table.read()


def stream_early_stopping(spark: SparkSession, tables: str) -> DataFrame:
    """Track each run's best step and early stopping status as losses arrive, using its own patience."""
    job = StoppingMonitor(spark, work_folder(spark, "stopping"))
    losses = stream_table(spark, tables, "epoch_losses", FILES_PER_BATCH)
    job.start(losses, read_table(spark, tables, "training_runs")).awaitTermination()
    return job.table.read()


def stream_online_training(spark: SparkSession, tables: str) -> DataFrame:
    """Score each form with that day's online-trained model and join the label that arrived later."""
    job = OnlineTraining(
        spark, work_folder(spark, "online-training"), load_latest_model(spark, tables)
    )
    job.start(
        _read_form_stream(spark, tables), _read_label_stream(spark, tables)
    ).awaitTermination()
    return job.table.read().join(job.examples.read().select(KEY, "label"), KEY)
