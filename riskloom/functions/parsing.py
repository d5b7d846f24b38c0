"""Parse numbers, booleans and missing values from string columns, and infer column types."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import bit_and, lit, lower, when

from riskloom.functions.columns import finite

# Missing-value markers in CSV files and workbooks, matched exactly and without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's cast also accepts 1d, 2f, 0x1p3 and Infinity, so validate against these patterns first.
_DECIMAL_LITERAL = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_LITERAL = r"\A *+[+-]?[0-9]++ *+\z"


def without_missing_tokens(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal literal, allowing surrounding spaces. Return null if invalid."""
    return finite(when(text.rlike(_DECIMAL_LITERAL), text).try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent. Return null if invalid."""
    return when(text.rlike(_INTEGER_LITERAL), text).try_cast("bigint")


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, without trimming. Return null if invalid."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text).try_cast("boolean")


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any of the keywords, ignoring case."""
    lowered = lower(text)
    return reduce(
        or_, (lowered.contains(keyword.lower()) for keyword in keywords), lit(False)
    )


_FITS_LONG, _FITS_DOUBLE, _FITS_BOOLEAN = 1, 2, 4

# Values matching these patterns cannot overflow, so type inference can skip the cost of a cast.
_SHORT_INTEGER = r"\A-?[0-9]{1,18}+\z"
_SHORT_DECIMAL = r"\A-?[0-9]{1,18}+\.[0-9]*+\z"


def inferred_type(value: Column) -> Column:
    """Return an aggregate that infers the narrowest type for all values: long, double, boolean or string.

    Missing values must already be null. Nulls fit every type except long. Empty input yields string.
    """
    type_mask = (
        when(value.isNull(), _FITS_DOUBLE | _FITS_BOOLEAN)
        .when(value.contains(".") & value.rlike(_SHORT_DECIMAL), _FITS_DOUBLE)
        .when(value.rlike(_SHORT_INTEGER), _FITS_LONG | _FITS_DOUBLE)
        .when(parse_integer(value).isNotNull(), _FITS_LONG | _FITS_DOUBLE)
        .when(parse_number(value).isNotNull(), _FITS_DOUBLE)
        .when(parse_boolean(value).isNotNull(), _FITS_BOOLEAN)
        .otherwise(0)
    )
    common_mask = bit_and(type_mask)
    return (
        when(common_mask.bitwiseAND(_FITS_LONG) > 0, "long")
        .when(common_mask.bitwiseAND(_FITS_DOUBLE) > 0, "double")
        .when(common_mask.bitwiseAND(_FITS_BOOLEAN) > 0, "boolean")
        .otherwise("string")
    )
