"""Aggregates that stay exact on constant input.

Merging partial moments introduces rounding error, which can give a constant column a tiny variance and
therefore a large z-score or correlation. These aggregates detect constant input by comparing min and max.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    covar_pop,
    lit,
    rint,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from riskloom.functions.columns import clip


def is_constant(value: Column) -> Column:
    """Return whether all non-null values are equal, or null if there are none."""
    return F.min(value) == F.max(value)


def mean(value: Column) -> Column:
    """Compute the arithmetic mean."""
    return when(is_constant(value), F.min(value)).otherwise(avg(value))


def repeatable_mean(value: Column) -> Column:
    """Compute a mean that is bitwise reproducible in any row order, for values of roughly unit magnitude.

    Each value is split into components on fixed binary grids, which sum without rounding error
    (Demmel and Nguyen, 2013).
    """
    total = lit(0.0)
    for resolution in (2.0**-12, 2.0**-28, 2.0**-44):
        component = rint(value * (1 / resolution)) * resolution
        total = total + F.sum(component)
        value = value - component
    return try_divide(total, count(value))


def sample_std(value: Column) -> Column:
    """Compute the sample standard deviation (denominator n - 1), or null for fewer than two values."""
    return when(is_constant(value) & (count(value) > 1), 0.0).otherwise(
        stddev_samp(value)
    )


def population_std(value: Column) -> Column:
    """Compute the population standard deviation (denominator n)."""
    return when(is_constant(value), 0.0).otherwise(stddev_pop(value))


def spread(value: Column) -> Column:
    """Return the z-score denominator: the population standard deviation, or 1 if that is 0."""
    std = population_std(value)
    return when(std == 0, 1.0).otherwise(std)


def pair_count(left: Column, right: Column) -> Column:
    """Count the rows where both values are non-null."""
    return count_if(left.isNotNull() & right.isNotNull())


def pearson(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant over them."""
    left, right = when(right.isNotNull(), left), when(left.isNotNull(), right)
    r = try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))
    return when(~is_constant(left) & ~is_constant(right), clip(r, -1.0, 1.0))
