"""Shared readers for the screening tables used as query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.learning.scoring import RiskModel
from riskloom.operators.cleaning import assemble_features, coerce_numeric
from riskloom.operators.labels import get_latest_labels
from riskloom.operators.metrics import filter_valid_rows
from riskloom.operators.preparation import Preparation
from riskloom.runtime import repartition_small_scan
from riskloom.screening import FEATURES, KEY, LABEL, MEASURES, RECIPE
from riskloom.sources import models
from riskloom.sources.tables import read_table


def health_records(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw health records table, which has one row per screening."""
    return read_table(spark, tables, "health_records")


def examples(spark: SparkSession, tables: str, split: str | None = None) -> DataFrame:
    """Read prepared rows as ``row_id``, ``features`` and ``label``, optionally filtered by split."""
    df = read_table(spark, tables, "prepared_rows")
    if split is not None:
        df = df.filter(col("split_name") == split)
    return assemble_features(repartition_small_scan(df), FEATURES, LABEL, keep=[KEY])


def forms(spark: SparkSession, tables: str) -> DataFrame:
    """Read intake forms, parse their measures as numbers and deduplicate by key."""
    return coerce_numeric(
        read_table(spark, tables, "intake_rows"), MEASURES
    ).dropDuplicates([KEY])


def read_latest_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest label for each labelled form."""
    return get_latest_labels(
        read_table(spark, tables, "intake_labels"), KEY, LABEL, "reported_at"
    )


def read_labelled_forms(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join intake forms with their latest labels."""
    return forms(spark, tables).join(read_latest_labels(spark, tables), KEY)


def read_test_logits(
    spark: SparkSession, tables: str, usable_only: bool = True
) -> DataFrame:
    """Read test set ``label`` and ``logit`` values from past runs, deduplicated by run and row."""
    df = read_table(spark, tables, "test_logits").withColumnRenamed(LABEL, "label")
    return (filter_valid_rows(df) if usable_only else df).dropDuplicates(
        ["run_id", KEY]
    )


def load_stored_preparation(spark: SparkSession, tables: str) -> Preparation:
    """Load the preparation state fitted on an earlier cohort."""
    return Preparation.from_frame(
        read_table(spark, tables, "saved_preparation"), RECIPE
    )


def read_stored_networks(spark: SparkSession, tables: str) -> DataFrame:
    """Read the table of all stored networks."""
    return read_table(spark, tables, "saved_models")


def load_latest_model(spark: SparkSession, tables: str) -> RiskModel:
    """Build a model from the stored preparation and the network with the highest ``model_id``."""
    latest_network = models.get_latest_network(read_stored_networks(spark, tables))
    return RiskModel(load_stored_preparation(spark, tables), *latest_network)
