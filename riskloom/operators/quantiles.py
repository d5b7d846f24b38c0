"""Quantiles, interpolated linearly at position (n - 1) * p of the sorted values.

Spark's ``percentile`` collects every distinct value of a group into one task. The exact operators
here return the same results with bounded work per task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, percentile_approx, when

from riskloom.functions.columns import finite
from riskloom.operators.reshaping import LongForm
from riskloom.operators.selection import (
    RankSelector,
    TooManySeriesError,
    holds,
    select_ranks_by_group,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


class Quantile(NamedTuple):
    """A quantile stored as two adjacent sorted values and an interpolation fraction."""

    lower: float
    upper: float
    fraction: float

    @property
    def value(self) -> float:
        """The interpolated quantile."""
        if not self.fraction:
            return self.lower
        return self.lower + (self.upper - self.lower) * self.fraction

    def clipped(self, low: float, high: float) -> Quantile:
        """Return this quantile for the clipped column. Clipping preserves order, so no scan is needed."""
        lower, upper = (
            min(max(value, low), high) for value in (self.lower, self.upper)
        )
        return Quantile(lower, upper, self.fraction)


ColumnQuantiles = dict[str, dict[float, Quantile]]


def column_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]], rank_error: float = 0.0
) -> ColumnQuantiles:
    """Compute the requested quantiles of each column's finite values, omitting columns with none.

    Results are exact by default; a non-zero ``rank_error`` approximates them in a single scan. If the
    combined histograms are too large to collect, each half of the columns is processed recursively.
    """
    if rank_error:
        return _approx_column_quantiles(df, probabilities, rank_error)
    try:
        return _exact_column_quantiles(df, probabilities)
    except TooManySeriesError:
        if len(probabilities) == 1:
            raise
    entries = list(probabilities.items())
    return column_quantiles(df, dict(entries[0::2])) | column_quantiles(
        df, dict(entries[1::2])
    )


def _exact_column_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]]
) -> ColumnQuantiles:
    names = list(probabilities)
    selector = RankSelector(
        LongForm(df, {name: finite(name) for name in names}, name="series").rows
    )
    positions = {
        series: {p: (count - 1) * p for p in probabilities[names[series]]}
        for series, count in selector.counts.items()
    }
    buckets = selector.select(
        (series, round_fn(position))
        for series, by_probability in positions.items()
        for position in by_probability.values()
        for round_fn in (math.floor, math.ceil)
    )
    return {
        names[series]: {
            p: Quantile(
                buckets[series, math.floor(pos)].low,
                buckets[series, math.ceil(pos)].low,
                pos % 1,
            )
            for p, pos in by_probability.items()
        }
        for series, by_probability in positions.items()
    }


def approx_quantiles_aggregate(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Build an aggregate for an array of quantiles, each within ``rank_error`` * n of its exact rank."""
    # Double the sketch accuracy to allow for the off-by-one error from integer ranks.
    return percentile_approx(
        value, [float(p) for p in probabilities], math.ceil(2 / rank_error)
    )


def _approx_column_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]], rank_error: float
) -> ColumnQuantiles:
    sketches = [
        approx_quantiles_aggregate(finite(name), probabilities[name], rank_error)
        for name in probabilities
    ]
    return {
        name: {
            p: Quantile(value, value, 0.0)
            for p, value in zip(probabilities[name], estimates)
        }
        for name, estimates in zip(probabilities, df.agg(*sketches).collect()[0])
        if estimates
    }


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles: one row per group with finite values, one column per named probability."""
    positions = {
        name: (col("n_values") - 1) * float(p) for name, p in probabilities.items()
    }
    ranks = [round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil)]
    buckets = select_ranks_by_group(
        df.select(*keys, finite(column).alias("value")), keys, ranks
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(holds(round_fn(position)), col("low")))
            for round_fn in (floor, ceil)
        )
        fraction = F.max(position % 1)
        return when(fraction == 0, lower).otherwise(lower + (upper - lower) * fraction)

    return buckets.groupBy(*keys).agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )
