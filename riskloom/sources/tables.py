"""Explicit schemas for the screening tables, with batch and streaming readers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from riskloom.screening import FEATURES, LABEL, MEASURES
from riskloom.sources import storage


def _text_columns(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "health_records": (
        "row_id bigint, site string, calories_wk bigint, hrs_exercise_wk double, "
        "exercise_intensity double, annual_income double, weight double, is_diabetic int"
    ),
    "data_files": "path string, modified_at timestamp, content binary",
    "prepared_rows": f"row_id bigint, split_name string, {_text_columns(*FEATURES, LABEL)}",
    "intake_rows": (
        "row_id bigint, person_id bigint, site string, measured_at timestamp, "
        f"received_at timestamp, {_text_columns(*MEASURES, 'note')}"
    ),
    "intake_labels": "row_id bigint, is_diabetic int, reported_at timestamp",
    "training_runs": (
        "run_id string, run_name string, status string, started_at timestamp, "
        "params map<string,string>"
    ),
    "epoch_losses": (
        "run_id string, step int, train_loss double, val_loss double, logged_at timestamp"
    ),
    "test_logits": (
        "run_id string, row_id bigint, is_diabetic int, logit double, scored_at timestamp"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if available to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new Parquet files as they arrive."""
    path = table_path(folder, name)
    if not storage.is_folder(spark, path):
        # The file source accepts a folder or a glob pattern, but not a path to a single file.
        path = posixpath.join(folder, f"{{{name}}}.parquet")
    # By default, Spark ignores new files with a timestamp more than a week older than the latest file.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
