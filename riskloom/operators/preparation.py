"""Fit a complete preprocessing recipe and apply the fitted state to any DataFrame.

Quantiles for fences and bins are computed together for all columns. One scan then counts
outliers and another fits the scalings, without shuffling any rows. The state is applied as a
projection with literal values, so it also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    first,
    lit,
    struct,
    when,
)

from riskloom.functions import statistics
from riskloom.functions.columns import clip, finite, named
from riskloom.operators import features
from riskloom.operators.cleaning import require_columns
from riskloom.operators.joins import join_group_stats
from riskloom.operators.outliers import (
    FENCE_QUANTILES,
    Fences,
    select_capping_fences,
    fences_from_quantiles,
    exceeds_outlier_threshold,
)
from riskloom.operators.quantiles import column_quantiles, grouped_quantiles
from riskloom.operators.reshaping import LongForm
from riskloom.recipe import Recipe
from riskloom.runtime import create_local_dataframe

STATE_SCHEMA = (
    "feature string, cap_low double, cap_high double, edges array<double>, "
    "center double, spread double"
)

# Values in small groups often fall exactly on a fence; rounding error must not make them outliers.
FENCE_TOLERANCE = 1e-9


class FeatureState(NamedTuple):
    """Fitted parameters for one numeric feature. A cap of None leaves that side unbounded."""

    cap_low: float | None
    cap_high: float | None
    edges: Sequence[float]
    center: float | None
    spread: float | None

    def capped(self, value: Column) -> Column:
        """Clip the value to the fitted caps."""
        if self.cap_low is None and self.cap_high is None:
            return value
        return clip(value, self.cap_low, self.cap_high)

    def scaled(self, value: Column) -> Column:
        """Return the z-score of an already capped value."""
        return features.Scaling(self.center, self.spread).apply(value)


@dataclass(frozen=True)
class Preparation:
    """A recipe with its fitted state. Newly fitted instances also keep all ``fences`` for reporting."""

    recipe: Recipe
    states: Mapping[str, FeatureState]
    fences: Mapping[str, Fences] = field(default_factory=dict, compare=False)

    def derive(self, df: DataFrame) -> DataFrame:
        """Cap the inputs, then add interaction terms and bin categories from the capped values."""
        recipe, states = self.recipe, self.states
        require_columns(df, recipe.inputs, numeric=True)
        df = df.withColumns({name: finite(name) for name in recipe.inputs})
        df = df.withColumns(
            {name: states[name].capped(named(name)) for name in recipe.inputs}
        )
        for term in recipe.interactions:
            df = features.add_interaction(df, term.left, term.right, term.name)
        return df.withColumns(
            {
                b.name: features.bin_level(
                    named(b.measure), states[b.measure].edges, b.levels
                )
                for b in recipe.binnings
            }
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Apply ``derive`` and one-hot encode the categories, returning unscaled features."""
        return features.one_hot(
            self.derive(df),
            {binning.name: binning.levels for binning in self.recipe.binnings},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the inputs into the recipe's features. Other columns pass through."""
        return self.encode(df).withColumns(
            {
                name: self.states[name].scaled(named(name))
                for name in self.recipe.numeric_features
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the fitted state to a DataFrame with one row per numeric feature."""
        rows = [(name, *state) for name, state in self.states.items()]
        return create_local_dataframe(spark, rows, STATE_SCHEMA)

    @classmethod
    def from_frame(cls, state_df: DataFrame, recipe: Recipe) -> Preparation:
        """Restore a preparation from the output of ``to_frame``."""
        feature_names = recipe.numeric_features
        rows = (
            state_df.filter(col("feature").isin(*feature_names))
            .limit(len(feature_names) + 1)
            .collect()
        )
        if sorted(row.feature for row in rows) != sorted(feature_names):
            raise ValueError(
                f"the stored preparation needs one row each for {', '.join(feature_names)}"
            )
        states = {
            row.feature: FeatureState(
                row.cap_low, row.cap_high, tuple(row.edges), row.center, row.spread
            )
            for row in rows
        }
        return cls(recipe, {name: states[name] for name in feature_names})


def fit_preparation(df: DataFrame, recipe: Recipe, strict: bool = True) -> Preparation:
    """Fit caps, bin edges and scalings. With ``strict``, duplicate bin edges raise ``ValueError``."""
    unscaled = fit_caps_and_edges(df, recipe, strict)
    scalings = features.fit_deterministic_scaling(
        unscaled.derive(df), _estimate_scalings(recipe, unscaled.fences)
    )
    scaled_states = {
        name: unscaled.states[name]._replace(**scaling._asdict())
        for name, scaling in scalings.items()
    }
    return replace(unscaled, states=unscaled.states | scaled_states)


def _estimate_scalings(
    recipe: Recipe, fences: Mapping[str, Fences]
) -> dict[str, features.Scaling]:
    """Estimate the center and spread of each scaled feature from the input quartiles."""
    estimates = {
        name: features.Scaling(
            (bounds.q1 or 0) / 2 + (bounds.q3 or 0) / 2, bounds.iqr or 1.0
        )
        for name, bounds in fences.items()
    }
    for term in recipe.interactions:
        (left_center, left_spread), (right_center, right_spread) = (
            estimates[term.left],
            estimates[term.right],
        )
        spread = (
            abs(left_center) * right_spread
            + abs(right_center) * left_spread
            + left_spread * right_spread
        )
        estimates[term.name] = features.Scaling(
            left_center * right_center, spread or 1.0
        )
    return {
        name: scaling
        for name, scaling in estimates.items()
        if name not in recipe.unscaled
    }


def fit_caps_and_edges(
    df: DataFrame, recipe: Recipe, strict: bool = True
) -> Preparation:
    """Fit only the caps and bin edges required by ``derive``. The result uses identity scaling."""
    require_columns(df, recipe.inputs, numeric=True)
    probabilities = {name: list(FENCE_QUANTILES) for name in recipe.inputs}
    for binning in recipe.binnings:
        probabilities[binning.measure] += features.bin_probabilities(binning)
    quantiles = column_quantiles(df, probabilities)
    fences = fences_from_quantiles(quantiles, recipe.inputs, recipe.whisker)
    caps = {
        name: (column_fences.lower_fence, column_fences.upper_fence)
        for name, column_fences in select_capping_fences(
            df, fences, recipe.min_outlier_pct
        ).items()
    }

    edges = {}
    for binning in recipe.binnings:
        if (name := binning.measure) in quantiles:
            bounds = [quantiles[name][p] for p in features.bin_probabilities(binning)]
            if name in caps:
                bounds = [bound.clipped(*caps[name]) for bound in bounds]
            edges[name] = features.inner_edges(
                binning, [bound.value for bound in bounds], strict
            )

    states = {
        name: FeatureState(
            *caps.get(name, (None, None)), edges.get(name, ()), center=0.0, spread=1.0
        )
        for name in recipe.numeric_features
    }
    return Preparation(recipe, states, fences)


def cap_and_scale_by_group(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    whisker: float = 1.5,
    min_pct: float = 1.0,
) -> DataFrame:
    """Cap and standardize columns using per-group statistics, for any number of groups."""
    cleaned = df.withColumns({name: finite(name) for name in columns})

    def with_group_stats(
        column_stats: DataFrame, *stat_fields: Column | str
    ) -> DataFrame:
        """Add a ``_facts`` array to each row, holding its group's statistics for each column."""
        stats_struct = struct(*stat_fields)
        aggregates = [
            first(when(col("column_no") == i, stats_struct), True)
            for i in range(len(columns))
        ]
        group_stats = column_stats.groupBy(*keys).agg(
            array(*aggregates).alias("_facts")
        )
        return join_group_stats(cleaned, group_stats, keys, "left")

    long_form = LongForm(
        cleaned, {name: named(name) for name in columns}, keys, "column_no"
    )
    quartiles = grouped_quantiles(
        long_form.rows, long_form.group, "value", {"q1": 0.25, "q3": 0.75}
    )
    q1, q3 = col("q1"), col("q3")
    margin = whisker * (q3 - q1)
    rows_with_fences = with_group_stats(
        quartiles, (q1 - margin).alias("low"), (q3 + margin).alias("high")
    )

    value_structs = {
        name: col("_facts")[i].withField("x", named(name))
        for i, name in enumerate(columns)
    }
    x = col("value.x")
    low = col("value.low")
    high = col("value.high")
    n_outliers = count_if((x < low - FENCE_TOLERANCE) | (x > high + FENCE_TOLERANCE))
    should_cap = exceeds_outlier_threshold(n_outliers, min_pct)
    fitted = (
        LongForm(rows_with_fences, value_structs, keys, "column_no")
        .rows.groupBy(*long_form.group)
        .agg(
            when(should_cap, first(low)).alias("low"),
            when(should_cap, first(high)).alias("high"),
            when(should_cap, features.scaling_aggregate(clip(x, low, high)))
            .otherwise(features.scaling_aggregate(x))
            .alias("scaling"),
        )
    )

    z_scores = {}
    for index, name in enumerate(columns):
        stats = col("_facts")[index]
        z_scores[name] = (
            clip(named(name), stats["low"], stats["high"]) - stats["center"]
        ) / stats["spread"]
    scaled = with_group_stats(
        fitted, "low", "high", "scaling.center", "scaling.spread"
    ).withColumns(z_scores)
    return scaled.drop("_facts")


def drift_report(
    df: DataFrame, preparation: Preparation, keys: Sequence[str]
) -> DataFrame:
    """Report drift in new data relative to a stored preparation, per group and measure.

    Without drift, ``mean_z`` is near 0, ``std_z`` is near 1 and ``top_bin_share`` is near
    1 / (number of bins).
    """
    measure_structs = {}
    for name in preparation.recipe.measures:
        state = preparation.states[name]
        value = finite(name)
        capped = clip(value, state.cap_low, state.cap_high)
        in_top_bin = capped > state.edges[-1] if state.edges else lit(None)
        measure_structs[name] = struct(
            (capped != value).alias("outside"),
            state.scaled(capped).alias("z"),
            in_top_bin.cast("double").alias("in_top_bin"),
        )
    z = col("value.z")
    return LongForm(df, measure_structs, keys, "feature").agg(
        count("*").alias("n_rows"),
        count(z).alias("n_values"),
        count_if("value.outside").alias("n_outside"),
        statistics.mean(z).alias("mean_z"),
        statistics.population_std(z).alias("std_z"),
        avg("value.in_top_bin").alias("top_bin_share"),
    )
