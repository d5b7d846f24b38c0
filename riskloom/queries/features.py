"""Queries that cap, derive, scale and prepare features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from riskloom.functions.columns import utc_month
from riskloom.operators import features, outliers, preparation
from riskloom.plans import preparation as job
from riskloom.queries.inputs import forms, health_records, load_stored_preparation
from riskloom.runtime import create_local_dataframe, work_folder
from riskloom.screening import EXERCISE_LEVEL, FEATURES, KEY, LABEL, MEASURES, RECIPE
from riskloom.sources.models import load_preparation, save_preparation
from riskloom.sources.versions import VersionedFolder, replace_table

RANK_ERROR = 0.001
CATEGORIES = {binning.name: binning.levels for binning in RECIPE.binnings}


def iqr_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the quartiles and 1.5 * IQR outlier fences for each raw measure."""
    return outliers.iqr_fences(health_records(spark, tables), MEASURES)


def outlier_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each measure's IQR fences, outlier count and whether preparation would cap it."""
    return outliers.outlier_report(health_records(spark, tables), MEASURES).drop(
        "n_rows", "n_values"
    )


def approx_outlier_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``outlier_report`` from approximate quartiles, in two scans regardless of data size."""
    report_df = outliers.outlier_report(
        health_records(spark, tables), MEASURES, rank_error=RANK_ERROR
    )
    return report_df.drop("iqr", "outlier_pct")


def cap_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Clip raw measures to their IQR fences if their outlier rate exceeds the threshold."""
    return outliers.cap_outliers(health_records(spark, tables), MEASURES).select(
        KEY, *MEASURES, LABEL
    )


def quantile_bin(spark: SparkSession, tables: str) -> DataFrame:
    """Bin uncapped weight and income into quartiles using exact bin edges."""
    return features.quantile_bin(health_records(spark, tables), RECIPE.binnings).select(
        KEY, *CATEGORIES
    )


def approx_quantile_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``quantile_bin`` with approximate edges; only rows near an edge may change bins."""
    raw_df = health_records(spark, tables)
    binned_df = features.quantile_bin(
        raw_df, RECIPE.binnings, strict=False, rank_error=RANK_ERROR
    )
    return binned_df.select(KEY, *CATEGORIES)


def one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode the ``quantile_bin`` columns, dropping the first level of each."""
    return features.one_hot(quantile_bin(spark, tables), CATEGORIES)


def interaction(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each row's uncapped exercise level as hours times intensity."""
    term = EXERCISE_LEVEL
    df = features.add_interaction(
        health_records(spark, tables), term.left, term.right, term.name
    )
    return df.select(KEY, term.name)


def derive_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive weight quartile, exercise level and income quartile from the capped measures."""
    raw_df = health_records(spark, tables)
    derived_df = preparation.fit_caps_and_edges(raw_df, RECIPE).derive(raw_df)
    return derived_df.select(
        KEY, "weight_category", "exercise_level", "income_category"
    )


def category_positive_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the positive rate by weight quartile and income quartile."""
    raw_df = health_records(spark, tables)
    return job.category_positive_rates(
        raw_df, preparation.fit_caps_and_edges(raw_df, RECIPE, strict=False)
    )


def standardize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Standardize the uncapped measures, saving the means and standard deviations for other jobs."""
    raw_df = health_records(spark, tables)
    scaling_params = features.fit_scaling(raw_df, MEASURES)
    rows = [(name, *params) for name, params in scaling_params.items()]
    scaling_df = create_local_dataframe(
        spark, rows, "feature string, center double, spread double"
    )
    replace_table(scaling_df.coalesce(1), work_folder(spark, "scaling"))
    return features.apply_scaling(raw_df, scaling_params).select(KEY, *MEASURES)


def fit_preparation(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the preparation state, then reload it and return it as a DataFrame."""
    fitted_preparation = preparation.fit_preparation(
        health_records(spark, tables), RECIPE
    )
    with VersionedFolder(spark, work_folder(spark, "preparation")).publish() as version:
        save_preparation(spark, fitted_preparation, version.path)
    edge_cols = [get("edges", i).alias(f"edge_{i + 1}") for i in range(3)]
    loaded_df = load_preparation(spark, version.path).to_frame(spark)
    return loaded_df.select(
        "feature", "cap_low", "cap_high", *edge_cols, "center", "spread"
    )


def prepare_features(spark: SparkSession, tables: str) -> DataFrame:
    """Run the preparation job and return every row with its split and twelve features."""
    return job.prepare(
        health_records(spark, tables), work_folder(spark, "prepared")
    ).rows


def prepare_without_leakage(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare features for labelled rows, fitting all parameters on the training split only."""
    prepared = job.split_and_fit(health_records(spark, tables), fit_on="train")
    with VersionedFolder(spark, work_folder(spark, "prepared")).publish() as version:
        prepared.write_state(version.path)
    return prepared.rows.filter(col("split_name") != job.REJECTED)


def prepare_per_site(spark: SparkSession, tables: str) -> DataFrame:
    """Cap and standardize the measures within each site."""
    scaled_df = preparation.cap_and_scale_by_group(
        health_records(spark, tables), ["site"], MEASURES
    )
    return scaled_df.select(KEY, "site", *MEASURES)


def transform_new_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the twelve features for each intake form using the stored preparation state."""
    return (
        load_stored_preparation(spark, tables)
        .transform(forms(spark, tables))
        .select(KEY, *FEATURES)
    )


def intake_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report monthly drift in intake forms to show when the stored preparation needs refitting."""
    monthly_df = forms(spark, tables).withColumn(
        "month_start", utc_month("received_at")
    )
    return preparation.drift_report(
        monthly_df, load_stored_preparation(spark, tables), ["month_start"]
    )
