"""Data profiling: table shape, column statistics and class distributions, in long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from riskloom.functions import statistics
from riskloom.functions.columns import finite, is_missing, named
from riskloom.operators.cleaning import columns_of_type
from riskloom.operators.joins import side_by_side
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    grouped_quantiles,
    approx_quantiles_aggregate,
)
from riskloom.operators.reshaping import LongForm, with_null_row
from riskloom.runtime import create_local_dataframe
from riskloom.screening import LABEL_KEYWORDS

STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows. ``order_by`` is required because DataFrames are unordered."""
    return df.orderBy(*map(named, order_by)).limit(n)


def table_overview(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type, missing count and the table's shape."""
    column_summaries = [
        struct(
            lit(column_no).alias("column_no"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("column_type"),
            lit(isinstance(field.dataType, NumericType)).alias("is_numeric"),
            F.count("*").alias("n_rows"),
            lit(len(df.schema)).alias("n_columns"),
            count_if(is_missing(field)).alias("n_missing"),
        )
        for column_no, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_summaries).alias("columns")).select(inline("columns"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the number of missing values in each column that has any."""
    return (
        table_overview(df)
        .filter(col("n_missing") > 0)
        .select("column_name", "n_missing")
    )


def range_aggregates(value: Column) -> list[Column]:
    """Build constant-memory aggregates for ``min_value``, ``max_value``, ``mean`` and sample ``std``."""
    return [
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        statistics.mean(value).alias("mean"),
        statistics.sample_std(value).alias("std"),
    ]


def _numeric_columns(
    df: DataFrame, columns: Sequence[str] | None, keys: Sequence[str]
) -> Sequence[str]:
    return columns_of_type(df, NumericType, keys) if columns is None else columns


def counts_and_ranges(value: Column) -> list[Column]:
    """Build aggregates for the row count and non-null count, followed by ``range_aggregates``."""
    return [
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_values"),
        *range_aggregates(value),
    ]


def feature_ranges(
    df: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the range, mean and std of each numeric column's finite values, per group, in one scan."""
    values = {name: finite(name) for name in _numeric_columns(df, columns, keys)}
    return LongForm(df, values, keys, "feature").agg(*counts_and_ranges(col("value")))


def describe_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, moments and exact quartiles of the finite entries of ``value``, per group."""
    ranges = (
        df.withColumn("value", finite("value"))
        .groupBy(*keys)
        .agg(*counts_and_ranges(col("value")))
    )
    summary = side_by_side(ranges, grouped_quantiles(df, keys, "value"), keys)
    return summary.select(*keys, "n_rows", "n_values", *STATISTICS)


def describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, moments and exact quartiles of each numeric column, overall or per group."""
    columns = _numeric_columns(df, columns, keys)
    long_form = LongForm(df, {name: finite(name) for name in columns}, keys)
    if keys:
        return long_form.labelled(describe_values(long_form.rows, long_form.group))
    quantiles = column_quantiles(df, dict.fromkeys(columns, list(QUARTILES.values())))
    rows = [
        (
            name,
            *(
                quantiles[name][p].value if name in quantiles else None
                for p in QUARTILES.values()
            ),
        )
        for name in columns
    ]
    quartiles_df = create_local_dataframe(
        df.sparkSession, rows, "column_name string, q1 double, median double, q3 double"
    )
    summary = side_by_side(
        long_form.agg(*counts_and_ranges(col("value"))), quartiles_df, ["column_name"]
    )
    return summary.fillna(0, ["n_rows", "n_values"]).select(
        "column_name", "n_rows", "n_values", *STATISTICS
    )


def approx_quartiles(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count and range per group, and approximate quartiles from mergeable sketches."""

    def summarize_column(name: str) -> Column:
        value = finite(name)
        estimates = approx_quantiles_aggregate(
            value, list(QUARTILES.values()), rank_error
        )
        return struct(
            lit(name).alias("feature"),
            F.count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            *[
                estimates[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ],
            F.max(value).alias("max_value"),
        )

    summaries = array(*map(summarize_column, _numeric_columns(df, columns, keys)))
    return (
        df.groupBy(*keys)
        .agg(summaries.alias("summaries"))
        .select(*keys, inline_outer("summaries"))
    )


def _unpivot_as_strings(df: DataFrame, columns: Sequence[str] | None) -> LongForm:
    columns = columns_of_type(df, StringType) if columns is None else columns
    return LongForm(
        with_null_row(df), {name: named(name).cast("string") for name in columns}
    )


def describe_texts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, distinct count and mode of ``value`` per group. Ties go to the smallest value."""
    is_not_null = col("value").isNotNull()
    count = col("count")
    top = F.min(when(is_not_null, struct((-count).alias("rarity"), "value")))
    return (
        df.groupBy(*keys, "value")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum(when(is_not_null, count).otherwise(0)).alias("n_values"),
            F.count("value").alias("n_distinct"),
            top["value"].alias("top_value"),
            (-top["rarity"]).alias("top_count"),
        )
    )


def describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the count, distinct count and mode of each string column. Only nulls count as missing."""
    long_form = _unpivot_as_strings(df, columns)
    return long_form.labelled(describe_texts(long_form.rows, long_form.group))


def approx_describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None, max_items_tracked: int = 10_000
) -> DataFrame:
    """Approximate ``describe_categorical`` with two fixed-size sketches per column.

    Raw values are not shuffled. Distinct counts have an error of about 0.7%, and frequencies are
    off by at most 5 / ``max_items_tracked`` of the value count.
    """
    value = col("value")
    # Hash first so that empty strings are counted; the HLL sketch would otherwise skip them.
    hll_sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 14)
    top_k = call_function("approx_top_k", value, lit(2), lit(max_items_tracked))
    sketches = _unpivot_as_strings(df, columns).agg(
        F.count(value).alias("n_values"),
        hll_sketch_estimate(hll_sketch).alias("n_distinct"),
        top_k.alias("frequent"),
        F.min(value).alias("smallest"),
    )
    top = get(F.filter("frequent", lambda entry: entry["item"].isNotNull()), 0)
    # If no frequency exceeds the sketch's error bound, treat all values as tied and use the smallest.
    return sketches.select(
        "column_name",
        "n_values",
        "n_distinct",
        coalesce(top["item"], "smallest").alias("top_value"),
        coalesce(top["count"], when(col("n_values") > 0, 1)).alias("top_count"),
    )


def infer_label_column(
    names: Sequence[str], keywords: Sequence[str] = LABEL_KEYWORDS
) -> str | None:
    """Return the first column whose lowercased name contains one of the keywords, or None."""
    return next(
        (
            name
            for name in names
            if any(keyword in name.lower() for keyword in keywords)
        ),
        None,
    )


def _numeric_label(field: StructField) -> Column:
    is_numeric_or_boolean = isinstance(field.dataType, (NumericType, BooleanType))
    return finite(field.name if is_numeric_or_boolean else lit(None))


def rank_classes(
    class_counts: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str | Column],
    numeric_label: Column,
) -> DataFrame:
    """Add ``class_rank``, ``share`` and ``label_mean`` to a DataFrame of ``n_rows`` per class.

    Classes are ranked by descending size, then by ``tiebreakers``. ``numeric_label`` is the class's
    numeric value. An inferred label may have as many classes as rows, so groups are never
    collected into a single task.
    """
    weighted = class_counts.withColumns(
        {"classes": lit(1), "label_sum": numeric_label * col("n_rows")}
    )
    ranked = with_running_totals(
        weighted,
        keys,
        [desc("n_rows"), *tiebreakers],
        ["classes", "n_rows", "label_sum"],
    )
    return ranked.select(
        *map(named, class_counts.columns),
        (col("n_rows") / col("total_n_rows")).alias("share"),
        col("running_classes").cast("int").alias("class_rank"),
        (col("total_label_sum") / col("total_n_rows")).alias("label_mean"),
    )


def class_distribution(df: DataFrame, label: str | None = None) -> DataFrame | None:
    """Return the row count, share and rank of each class, excluding missing labels.

    Returns None if no label column is given and none can be inferred.
    """
    label = label or infer_label_column(df.columns)
    if label is None:
        return None
    field = df.schema[label]
    class_counts = (
        df.filter(~is_missing(field))
        .groupBy(named(label))
        .agg(F.count("*").alias("n_rows"))
    )
    return rank_classes(class_counts, [], [named(label)], _numeric_label(field))


def positive_rate(df: DataFrame, label: str) -> DataFrame:
    """Return the label mean as a fraction and a percentage. Both are null for a string label."""
    rate = avg(_numeric_label(df.schema[label]))
    return df.agg(rate.alias("positive_rate"), (100 * rate).alias("positive_pct"))


def split_report(df: DataFrame, split: str, label: str) -> DataFrame:
    """Return the size and class distribution of each split."""
    return with_class_shares(
        df.groupBy(split, named(label)).agg(F.count("*").alias("n_rows")), split
    )


def with_class_shares(counts: DataFrame, split: str) -> DataFrame:
    """Add ``split_size`` and ``class_share`` to a DataFrame of ``n_rows`` per split and class."""
    split_size = F.sum("n_rows").over(Window.partitionBy(split))
    return counts.withColumns(
        {"split_size": split_size, "class_share": col("n_rows") / split_size}
    )
