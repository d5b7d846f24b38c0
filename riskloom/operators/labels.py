"""Split labels from features, and join them when they arrive separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from riskloom.functions.classification import is_labelled
from riskloom.functions.columns import named


def split_label(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into features and labels, keeping the key column in both."""
    return df.drop(label), df.select(named(key), named(label))


def attach_label(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Combine features and labels with a one-to-one full outer join.

    ``found_in`` indicates which side contains the key: ``both``, ``form_only`` or ``label_only``.
    """
    joined = features.withColumn("_form", lit(True)).join(
        labels.withColumn("_label", lit(True)), key, "full"
    )
    found_in = (
        when(col("_form").isNull(), "label_only")
        .when(col("_label").isNull(), "form_only")
        .otherwise("both")
    )
    value_columns = [
        named(name) for name in features.columns + labels.columns if name != key
    ]
    return joined.select(named(key), found_in.alias("found_in"), *value_columns)


def get_latest_labels(
    reports: DataFrame, key: str, label: str, reported_at: str
) -> DataFrame:
    """Return the latest valid label (0 or 1) for each key. Timestamp ties resolve to 1."""
    latest_time = F.max(reported_at)
    latest_positive_time = F.max(when(named(label) == 1, named(reported_at)))
    return (
        reports.filter(is_labelled(label))
        .groupBy(key)
        .agg(latest_positive_time.eqNullSafe(latest_time).cast("int").alias(label))
    )
