"""Outlier detection and capping using interquartile range (IQR) fences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from riskloom.functions.columns import clip, finite
from riskloom.operators.quantiles import ColumnQuantiles, column_quantiles
from riskloom.runtime import create_local_dataframe

FENCE_QUANTILES = (0.25, 0.75)


class Fences(NamedTuple):
    """A column's quartiles and outlier bounds. All fields are None if the column has no values."""

    q1: float | None = None
    q3: float | None = None
    iqr: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    def is_outside(self, value: Column) -> Column:
        """Return whether a value is strictly outside the fences."""
        return (value < lit(self.lower_fence)) | (value > lit(self.upper_fence))

    def clip(self, value: Column) -> Column:
        """Clip values to the lower and upper fences."""
        return clip(value, self.lower_fence, self.upper_fence)


def fences_from_quantiles(
    quantiles: ColumnQuantiles, columns: Sequence[str], whisker: float
) -> dict[str, Fences]:
    """Compute each column's fences as ``q1 - whisker * iqr`` and ``q3 + whisker * iqr``."""
    fences = dict.fromkeys(columns, Fences())
    for name in fences.keys() & quantiles.keys():
        q1, q3 = (quantiles[name][p].value for p in FENCE_QUANTILES)
        margin = whisker * (q3 - q1)
        fences[name] = Fences(q1, q3, q3 - q1, q1 - margin, q3 + margin)
    return fences


def fit_fences(
    df: DataFrame, columns: Sequence[str], whisker: float = 1.5, rank_error: float = 0.0
) -> dict[str, Fences]:
    """Fit fences for each column. Quartiles are exact unless ``rank_error`` is positive."""
    quantiles = column_quantiles(
        df, dict.fromkeys(columns, FENCE_QUANTILES), rank_error
    )
    return fences_from_quantiles(quantiles, columns, whisker)


def exceeds_outlier_threshold(n_outliers: Column, min_pct: float) -> Column:
    """Build an aggregate that checks whether outliers exceed ``min_pct`` percent of all rows."""
    return 100 * n_outliers > min_pct * count("*")


def iqr_fences(
    df: DataFrame, columns: Sequence[str], whisker: float = 1.5
) -> DataFrame:
    """Return one row per column with its quartiles and fences."""
    return fences_to_dataframe(df.sparkSession, fit_fences(df, columns, whisker))


def fences_to_dataframe(spark: SparkSession, fences: Mapping[str, Fences]) -> DataFrame:
    """Convert fitted fences to a DataFrame with one row per ``feature``."""
    schema = "feature string, " + ", ".join(f"{name} double" for name in Fences._fields)
    return create_local_dataframe(
        spark, [(name, *bounds) for name, bounds in fences.items()], schema
    )


def outlier_report(
    df: DataFrame,
    columns: Sequence[str],
    whisker: float = 1.5,
    min_pct: float = 1.0,
    rank_error: float = 0.0,
) -> DataFrame:
    """Report each column's fences, outlier count and whether it qualifies for capping."""
    return count_outliers(df, fit_fences(df, columns, whisker, rank_error), min_pct)


def count_outliers(
    df: DataFrame, fences: Mapping[str, Fences], min_pct: float
) -> DataFrame:
    """Build the outlier report for the given fences in one scan. Missing values count as non-outliers."""
    entries = []
    for name, bounds in fences.items():
        value = finite(name)
        n_outliers = count_if(bounds.is_outside(value))
        entries.append(
            struct(
                lit(name).alias("feature"),
                count("*").alias("n_rows"),
                count(value).alias("n_values"),
                *[
                    lit(stat).cast("double").alias(field)
                    for field, stat in bounds._asdict().items()
                ],
                n_outliers.alias("n_outliers"),
                try_divide(100 * n_outliers, count("*")).alias("outlier_pct"),
                exceeds_outlier_threshold(n_outliers, min_pct).alias("capped"),
            )
        )
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def select_capping_fences(
    df: DataFrame, fences: Mapping[str, Fences], min_pct: float
) -> dict[str, Fences]:
    """Return the fences of columns whose outlier percentage exceeds ``min_pct``."""
    should_cap = [
        exceeds_outlier_threshold(count_if(bounds.is_outside(finite(name))), min_pct)
        for name, bounds in fences.items()
    ]
    return dict(compress(fences.items(), df.agg(*should_cap).collect()[0]))


def cap_outliers(
    df: DataFrame, columns: Sequence[str], whisker: float = 1.5, min_pct: float = 1.0
) -> DataFrame:
    """Clip each column to its fences if more than ``min_pct`` percent of the rows are outliers.

    Every listed column becomes a double that is finite or null, capped or not, so that the schema
    does not depend on the data.
    """
    caps = select_capping_fences(df, fit_fences(df, columns, whisker), min_pct)
    return df.withColumns(
        {name: caps.get(name, Fences()).clip(finite(name)) for name in columns}
    )
