"""Individual feature transforms, each fitted with an aggregation and applied as a projection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from riskloom.functions import statistics
from riskloom.functions.columns import finite, named
from riskloom.operators.quantiles import column_quantiles
from riskloom.recipe import Binning, indicator_name

# ``repeatable_mean`` has no rounding error while the sum of squared values is below this limit.
_EXACT_SUM_LIMIT = 2.0**40


def add_interaction(df: DataFrame, left: str, right: str, output_col: str) -> DataFrame:
    """Add the product of two columns, or null if either value is missing."""
    return df.withColumn(output_col, finite(named(left).cast("double") * named(right)))


def bin_probabilities(binning: Binning) -> list[float]:
    """Return the quantile probabilities of the bin boundaries, from 0 to 1 inclusive."""
    return [i / len(binning.levels) for i in range(len(binning.levels) + 1)]


def inner_edges(
    binning: Binning, bounds: Sequence[float], strict: bool
) -> tuple[float, ...]:
    """Return the interior bin edges. With ``strict``, a zero-width bin raises ``ValueError``."""
    if strict and len(set(bounds)) < len(bounds):
        raise ValueError(f"repeated bin edges for {binning.measure}: {list(bounds)}")
    return tuple(bounds[1:-1])


def bin_level(value: Column, edges: Sequence[float], levels: Sequence[str]) -> Column:
    """Return the level of a value's bin. Bins are right-inclusive and the outer bins are unbounded."""
    if not edges:
        return lit(None).cast("string")
    level = when(value > edges[-1], levels[-1])
    for edge, name in zip(edges, levels):
        level = level.when(value <= edge, name)
    return level


def quantile_bin(
    df: DataFrame,
    binnings: Sequence[Binning],
    strict: bool = True,
    rank_error: float = 0.0,
) -> DataFrame:
    """Add a categorical column per binning. Quantiles are exact unless ``rank_error`` is positive."""
    probabilities = {
        binning.measure: bin_probabilities(binning) for binning in binnings
    }
    quantiles_by_column = column_quantiles(df, probabilities, rank_error)
    categories = {}
    for binning in binnings:
        quantiles = quantiles_by_column.get(binning.measure)
        bounds = (
            [quantiles[p].value for p in bin_probabilities(binning)]
            if quantiles
            else []
        )
        edges = inner_edges(binning, bounds, strict)
        categories[binning.name] = bin_level(
            finite(binning.measure), edges, binning.levels
        )
    return df.withColumns(categories)


def one_hot(
    df: DataFrame, levels: Mapping[str, Sequence[str]], drop_first: bool = True
) -> DataFrame:
    """Replace categorical columns with a 0/1 indicator per level, appended in the given order.

    Levels absent from the data still get a column, and a null category is encoded as all zeros.
    """
    indicators = {
        indicator_name(name, level): named(name).eqNullSafe(level).cast("int")
        for name, column_levels in levels.items()
        for level in column_levels[1 if drop_first else 0 :]
    }
    return df.withColumns(indicators).drop(*levels)


class Scaling(NamedTuple):
    """Standardization parameters for a column. Both are None if the column has no values."""

    center: float | None
    spread: float | None

    def apply(self, value: Column) -> Column:
        """Return the z-score of the value."""
        return (value - lit(self.center)) / lit(self.spread)

    def coarsened(self) -> Scaling:
        """Return a rounded copy without the digits that depend on summation order."""
        rounded_spread = float(f"{self.spread:.6e}")
        return Scaling(
            round(self.center / rounded_spread, 3) * rounded_spread, rounded_spread
        )


def scaling_aggregate(value: Column) -> Column:
    """Build an aggregate struct of the mean and population standard deviation (1 if constant)."""
    return struct(
        statistics.mean(value).alias("center"), statistics.spread(value).alias("spread")
    )


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Fit scaling parameters to each column's finite values in a single scan."""
    fitted = df.agg(*[scaling_aggregate(finite(name)) for name in columns]).collect()[0]
    return {name: Scaling(*params) for name, params in zip(columns, fitted)}


def fit_deterministic_scaling(
    df: DataFrame, estimates: Mapping[str, Scaling]
) -> dict[str, Scaling]:
    """Fit scalings like ``fit_scaling``, with bitwise identical results for any row order.

    Training amplifies any difference in its input, so reproducibility depends on this. Values are
    standardized before summation using initial estimates, which must also be deterministic (e.g.
    derived from quartiles). Only columns with a poor estimate need a second scan.
    """
    scalings, columns_to_refit = _refine_scalings(df, estimates)
    if columns_to_refit:
        scalings |= _refine_scalings(
            df, {name: scalings[name].coarsened() for name in columns_to_refit}
        )[0]
    return scalings


def _refine_scalings(
    df: DataFrame, estimates: Mapping[str, Scaling]
) -> tuple[dict[str, Scaling], list[str]]:
    def aggregate_moments(name: str) -> Column:
        value = finite(name)
        z = estimates[name].apply(finite(name))
        mean = statistics.repeatable_mean
        is_constant_or_empty = coalesce(statistics.is_constant(value), lit(True))
        return struct(
            scaling_aggregate(value),
            is_constant_or_empty,
            F.count(value),
            mean(z),
            mean(z * z),
        )

    scalings, columns_to_refit = {}, []
    stats = df.agg(*map(aggregate_moments, estimates)).first() if estimates else []
    for (name, (center, spread)), (
        fallback,
        is_constant_or_empty,
        count,
        mean_z,
        mean_z_sq,
    ) in zip(estimates.items(), stats):
        scalings[name] = Scaling(*fallback)
        if is_constant_or_empty:
            continue
        variance = mean_z_sq - mean_z * mean_z
        if count * mean_z_sq < _EXACT_SUM_LIMIT and variance > 1e-3 * max(mean_z_sq, 1):
            scalings[name] = Scaling(
                center + mean_z * spread, math.sqrt(variance) * spread
            )
        else:
            columns_to_refit.append(name)
    return scalings, columns_to_refit


def apply_scaling(df: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
    """Replace columns with their z-scores, preserving nulls."""
    return df.withColumns(
        {name: scaling.apply(finite(name)) for name, scaling in scalings.items()}
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardize columns by their mean and population standard deviation. Constant columns become 0."""
    return apply_scaling(df, fit_scaling(df, columns))
