"""Profiling queries: table shapes, summary statistics, class distributions and correlations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators import correlation, profiling
from riskloom.operators.cleaning import clean_features
from riskloom.operators.features import add_interaction
from riskloom.operators.preparation import fit_caps_and_edges
from riskloom.plans import preparation as job
from riskloom.queries.inputs import health_records
from riskloom.runtime import repartition_small_scan
from riskloom.screening import EXERCISE_LEVEL, FEATURES, KEY, LABEL, MEASURES, RECIPE
from riskloom.sources.tables import read_table

OVERVIEW_TABLES = ("health_records", "intake_rows", "prepared_rows", "test_logits")
NUMERIC_COLUMNS = (*MEASURES, LABEL)


def table_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Report the shape, column types and missing value counts of the four row-level tables."""
    overview_dfs = [
        profiling.table_overview(read_table(spark, tables, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in OVERVIEW_TABLES
    ]
    return reduce(DataFrame.unionByName, overview_dfs)


def missing_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing values per column of the raw table, omitting columns with none."""
    return profiling.missing_counts(health_records(spark, tables))


def head(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five rows of the raw table, ordered by ``row_id``."""
    return profiling.head(health_records(spark, tables), [KEY])


def describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the raw measures and the label."""
    return profiling.describe_numeric(
        health_records(spark, tables), NUMERIC_COLUMNS
    ).drop("n_rows")


def site_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ``describe_numeric`` statistics grouped by site."""
    return profiling.describe_numeric(
        health_records(spark, tables), NUMERIC_COLUMNS, ["site"]
    )


def approx_site_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each site's quartiles in one scan, with a relative rank error of at most 0.001."""
    return profiling.approx_quartiles(health_records(spark, tables), MEASURES, ["site"])


def describe_text_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, distinct count and mode of each text column in the intake forms."""
    return profiling.describe_categorical(read_table(spark, tables, "intake_rows"))


def approx_text_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate ``describe_text_columns`` using sketches, for high-cardinality columns."""
    return profiling.approx_describe_categorical(
        read_table(spark, tables, "intake_rows")
    )


def feature_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Report each cleaned feature's range, mean and standard deviation by split to compare scaling."""
    cleaned_df = clean_features(
        repartition_small_scan(read_table(spark, tables, "prepared_rows")), FEATURES
    )
    return profiling.feature_ranges(cleaned_df, FEATURES, ["split_name"]).drop(
        "n_values"
    )


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the raw table's row count and proportion per class, plus the positive percentage."""
    distribution_df = profiling.class_distribution(health_records(spark, tables))
    return distribution_df.withColumn("positive_pct", 100 * col("label_mean")).drop(
        "label_mean"
    )


def positive_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the raw table's mean label as a fraction and a percentage."""
    return profiling.positive_rate(health_records(spark, tables), LABEL)


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute correlations among the raw measures and the label, excluding missing values pairwise."""
    return correlation.correlation_matrix(
        health_records(spark, tables), NUMERIC_COLUMNS
    )


def wide_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the upper triangle of the correlation matrix over all embedding dimensions."""
    return correlation.vector_correlations(
        read_table(spark, tables, "embeddings"), "embedding"
    )


def target_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the capped features by their correlation with the label."""
    raw_df = health_records(spark, tables)
    return job.capped_correlations(
        raw_df, fit_caps_and_edges(raw_df, RECIPE, strict=False)
    )


def top_correlates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three and bottom three capped features by label correlation."""
    ranked_df = target_correlations(spark, tables)
    return correlation.top_correlates(ranked_df.filter(col("feature") != LABEL))


def dataset_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the preparation job's final summary of the raw table."""
    ranked_df = target_correlations(spark, tables)
    return job.dataset_summary(health_records(spark, tables), RECIPE, ranked_df)


def site_top_correlates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each site's top three and bottom three uncapped features by label correlation."""
    term = EXERCISE_LEVEL
    df = add_interaction(
        health_records(spark, tables), term.left, term.right, term.name
    )
    correlations_df = correlation.label_correlations(
        df, RECIPE.numeric_features, LABEL, ["site"]
    )
    return correlation.top_correlates(correlations_df, ["site"])
