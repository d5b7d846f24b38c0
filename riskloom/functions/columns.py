"""Column helpers for name quoting, missing values, clipping and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    isnan,
    lit,
    nanvl,
    trunc,
    unix_seconds,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

SECONDS_PER_DAY = 86_400


def named(column: str | Column) -> Column:
    """Reference a column by its literal name, escaping dots and backticks. A Column is returned unchanged."""
    if isinstance(column, Column):
        return column
    return col("`" + column.replace("`", "``") + "`")


def finite(column: str | Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = named(column).cast("double")
    # Infinity times zero is NaN. Unlike a CASE, this form lets Spark evaluate `value` only once.
    return nanvl(value + value * 0.0, lit(None))


def is_missing(field: StructField) -> Column:
    """Return whether the value is null, or NaN in a floating-point column. Strings are not parsed."""
    column = named(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return column.isNull() | isnan(column)
    return column.isNull()


def clip(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Clip a value to the given bounds. Null bounds are ignored and null values stay null."""
    low = lit(low).cast("double")
    high = lit(high).cast("double")
    return when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact where a double would lose precision."""
    return call_function("div", dividend, lit(divisor))


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = floor(unix_seconds(named(timestamp)) / SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def utc_month(timestamp: str | Column) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")
