"""Queries that assign rows to dataset splits and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.classification import is_labelled
from riskloom.operators import profiling, splitting
from riskloom.queries.inputs import health_records
from riskloom.runtime import run_concurrently, work_folder
from riskloom.screening import KEY, LABEL
from riskloom.sources.tables import read_table
from riskloom.sources.versions import replace_table


def _split(raw_df: DataFrame) -> DataFrame:
    return splitting.stratified_split(raw_df.filter(is_labelled(LABEL)), KEY, LABEL)


def _read_train_keys(spark: SparkSession, tables: str) -> DataFrame:
    return (
        read_table(spark, tables, "prepared_rows")
        .filter(col("split_name") == "train")
        .select(KEY)
    )


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the labelled raw rows 80/20 within each class and quarantine rows without a valid label."""
    raw_df = health_records(spark, tables)
    quarantine_path = work_folder(spark, "rejected")
    split_df, _ = run_concurrently(
        spark,
        lambda: _split(raw_df),
        lambda: replace_table(raw_df.filter(~is_labelled(LABEL)), quarantine_path),
    )
    return split_df.select(KEY, LABEL, "split_name")


def split_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the size and class counts of each split from ``stratified_split``."""
    return profiling.split_report(
        _split(health_records(spark, tables)), "split_name", LABEL
    )


def validation_split(spark: SparkSession, tables: str) -> DataFrame:
    """Hold out exactly 20% of the prepared training rows for validation."""
    return splitting.validation_split(_read_train_keys(spark, tables), KEY)


def evaluation_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each split's rows to evaluation batches of 64, ordered by ``row_id``."""
    prepared_df = read_table(spark, tables, "prepared_rows").select(KEY, "split_name")
    return splitting.assign_batches(prepared_df, ["split_name"], [KEY])


def shuffled_epoch_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the training rows to batches of 64, reshuffling for each of three epochs."""
    batches = splitting.shuffled_batches(
        _read_train_keys(spark, tables), KEY, epochs=range(3)
    )
    return batches.select("epoch", KEY, "batch_no", "slot")
