"""Declarative specification for transforming raw measures into model features."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace


def indicator_name(column: str, level: str) -> str:
    """Return the one-hot indicator column name for a level, safe to use unquoted in SQL."""
    return column + "_" + re.sub(r"\W+", "_", level.lower())


@dataclass(frozen=True)
class Interaction:
    """A feature that is the product of two capped measures."""

    name: str
    left: str
    right: str


@dataclass(frozen=True)
class Binning:
    """Quantile binning of a capped measure, with levels in ascending order."""

    name: str
    measure: str
    levels: tuple[str, ...]

    @property
    def indicators(self) -> tuple[str, ...]:
        """Indicator column names for all levels except the first, which is the reference level."""
        return tuple(indicator_name(self.name, level) for level in self.levels[1:])


@dataclass(frozen=True)
class Recipe:
    """Feature engineering configuration: outlier capping, interactions, binning and scaling.

    ``measures`` are capped and z-scored; ``unscaled`` columns are only capped. A column is capped
    at ``whisker`` interquartile ranges beyond its quartiles, but only if more than
    ``min_outlier_pct`` percent of all rows fall outside those bounds. ``order``, if given, sets the
    order of those columns among the features.
    """

    key: str
    label: str
    measures: tuple[str, ...]
    interactions: tuple[Interaction, ...] = ()
    binnings: tuple[Binning, ...] = ()
    unscaled: tuple[str, ...] = ()
    whisker: float = 1.5
    min_outlier_pct: float = 1.0
    order: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        """The raw columns that features are derived from."""
        return self.order or self.measures + self.unscaled

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """The input columns followed by the interaction features."""
        return self.inputs + tuple(
            interaction.name for interaction in self.interactions
        )

    @property
    def features(self) -> tuple[str, ...]:
        """All model features, in order."""
        return self.numeric_features + sum(
            (binning.indicators for binning in self.binnings), ()
        )

    def features_from(self, column: str) -> tuple[str, ...]:
        """Return the features that depend on an input column. They are null or all 0 when it is missing."""
        interaction_names = [
            term.name for term in self.interactions if column in (term.left, term.right)
        ]
        binnings = [binning for binning in self.binnings if binning.measure == column]
        return (
            column,
            *interaction_names,
            *(name for binning in binnings for name in binning.indicators),
        )

    def extended_to(self, columns: Sequence[str]) -> Recipe:
        """Return a recipe with a table's extra numeric columns added as ``unscaled``, in table order."""
        known_cols = {
            self.key,
            self.label,
            *self.features,
            *(binning.name for binning in self.binnings),
        }
        if not (
            extra_cols := tuple(name for name in columns if name not in known_cols)
        ):
            return self
        order = [
            name
            for name in dict.fromkeys([*columns, *self.inputs])
            if name in self.inputs + extra_cols
        ]
        return replace(self, unscaled=self.unscaled + extra_cols, order=tuple(order))

    @classmethod
    def from_dict(cls, fields: dict) -> Recipe:
        """Deserialize a recipe from ``dataclasses.asdict`` output, including after a JSON round trip."""
        parsed_fields = {
            "measures": tuple(fields["measures"]),
            "unscaled": tuple(fields.get("unscaled", ())),
            "order": tuple(fields.get("order", ())),
            "interactions": tuple(
                Interaction(**entry) for entry in fields.get("interactions", ())
            ),
            "binnings": tuple(
                Binning(entry["name"], entry["measure"], tuple(entry["levels"]))
                for entry in fields.get("binnings", ())
            ),
        }
        return cls(**(fields | parsed_fields))
