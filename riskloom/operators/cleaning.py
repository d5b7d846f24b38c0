"""Select, validate and clean columns, and assemble feature vectors for neural network input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, nanvl, struct, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
)

from riskloom.functions.columns import finite, named
from riskloom.functions.parsing import (
    parse_boolean,
    parse_number,
    without_missing_tokens,
)
from riskloom.operators.reshaping import LongForm


def columns_of_type(
    df: DataFrame, data_type: type, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of columns of the given data type, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in exclude
    ]


def require_columns(
    df: DataFrame, columns: Sequence[str], numeric: bool = False
) -> None:
    """Raise a ValueError listing any missing columns or, if ``numeric`` is set, any non-numeric ones."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"absent columns: {', '.join(missing)}")
    numeric_cols = columns_of_type(df, NumericType)
    if numeric and (
        non_numeric := [name for name in columns if name not in numeric_cols]
    ):
        raise ValueError(f"columns that are not numeric: {', '.join(non_numeric)}")


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Select columns of any numeric type, in schema order. Booleans are excluded."""
    return df.select(*map(named, columns_of_type(df, NumericType, exclude)))


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse string columns as doubles; unparseable values become null. Other columns are unchanged."""
    require_columns(df, columns or ())
    string_cols = [
        n for n in columns_of_type(df, StringType) if columns is None or n in columns
    ]
    return df.withColumns({name: parse_number(named(name)) for name in string_cols})


def fill_missing(
    df: DataFrame, value: float = 0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN in numeric columns. Boolean columns are cast to 0/1 integers first."""
    filled = {}
    for field in df.schema:
        if columns is not None and field.name not in columns:
            continue
        data_type = (
            IntegerType() if isinstance(field.dataType, BooleanType) else field.dataType
        )
        if isinstance(data_type, NumericType):
            column = named(field.name).cast(data_type)
            fill_value = lit(value).cast(data_type)
            if isinstance(data_type, (FloatType, DoubleType)):
                column = nanvl(column, fill_value)
            filled[field.name] = coalesce(column, fill_value)
    return df.withColumns(filled)


def _cast_to_double(field: StructField) -> Column:
    column = named(field.name)
    if isinstance(field.dataType, StringType):
        return coalesce(parse_number(column), parse_boolean(column).cast("double"))
    return column.cast("double")


def _clean_feature(field: StructField) -> Column:
    return coalesce(finite(_cast_to_double(field).cast("float")), lit(0.0)).cast(
        "float"
    )


def clean_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Coerce features of any type to 32-bit floats. True becomes 1; invalid, missing or overflowing values become 0."""
    require_columns(df, features)
    return df.withColumns({name: _clean_feature(df.schema[name]) for name in features})


def feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the features as one array column, cleaned as in ``clean_features``."""
    require_columns(df, features)
    return array(*[_clean_feature(df.schema[name]) for name in features])


def assemble_features(
    df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build training examples with the ``keep`` columns, a cleaned ``features`` array and a 0/1 ``label``.

    No rows are dropped. Any label other than 1, including a missing label, becomes class 0;
    ``cleaning_report`` shows how often this happens.
    """
    require_columns(df, [label])
    return df.select(
        *map(named, keep),
        feature_vector(df, features).alias("features"),
        _cast_to_double(df.schema[label]).eqNullSafe(1.0).cast("int").alias("label"),
    )


def cleaning_report(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count missing, numeric, boolean and invalid values per group and string column."""
    long_form = LongForm(df, {name: named(name) for name in columns}, keys)
    text = col("value")
    kind = (
        when(without_missing_tokens(text).isNull(), "missing")
        .when(parse_boolean(text).isNotNull(), "booleans")
        .when(parse_number(text).isNotNull(), "numbers")
        .otherwise("junk")
    )
    is_invalid = col("kind") == "junk"
    count = col("count")
    value_counts = (
        long_form.rows.withColumn("kind", kind)
        .groupBy(*long_form.group, "kind", when(is_invalid, text).alias("junk"))
        .count()
    )
    return (
        long_form.labelled(value_counts)
        .groupBy(*long_form.group)
        .agg(
            F.sum(count).alias("n_rows"),
            *[
                F.sum(when(col("kind") == name, count).otherwise(0)).alias(f"n_{name}")
                for name in ("missing", "numbers", "booleans", "junk")
            ],
            F.min(when(is_invalid, struct(-count, "junk")))["junk"].alias("top_junk"),
        )
    )
