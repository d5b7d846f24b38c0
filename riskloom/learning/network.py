"""Feed-forward classifier: blocks of linear, batch norm, activation and dropout layers, then an output logit.

Parameters and normalisation statistics are held in two flat vectors, the format used to send them
to tasks, aggregate them across tasks and store them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

NORMALISATION_EPSILON = 1e-5
LEAKY_SLOPE = 0.01

ACTIVATIONS = {
    "relu": lambda z: np.maximum(z, 0.0 * z),
    "leaky_relu": lambda z: np.maximum(z, LEAKY_SLOPE * z),
    "elu": lambda z: np.maximum(z, np.expm1(np.minimum(z, 0.0))),
    "tanh": np.tanh,
}

NETWORK_SCHEMA = (
    "activation string, dropout double, feature_names array<string>, "
    "blocks array<struct<weights: array<array<double>>, bias: array<double>, "
    "bn_scale: array<double>, bn_shift: array<double>, bn_mean: array<double>, "
    "bn_var: array<double>>>, out_weights array<double>, out_bias double"
)

# Matrix multiplication rounds differently in partial edge blocks. Scoring in padded, fixed-size tiles
# gives identical rows identical logits regardless of position, and keeps the data in the CPU cache.
_TILE_ROWS = 192


class Block(NamedTuple):
    """Array views of one hidden block. ``weights`` has one row per output unit."""

    weights: np.ndarray
    bias: np.ndarray
    bn_scale: np.ndarray
    bn_shift: np.ndarray
    bn_mean: np.ndarray
    bn_var: np.ndarray


@dataclass(frozen=True, eq=False)
class Network:
    """A network's architecture, trainable ``parameters`` and normalisation ``statistics``.

    During training, both arrays may have a leading axis with one replica per shard.
    """

    feature_names: tuple[str, ...]
    widths: tuple[int, ...]
    activation: str
    dropout: float
    parameters: np.ndarray
    statistics: np.ndarray

    @classmethod
    def initial(
        cls,
        feature_names: Sequence[str],
        widths: Sequence[int],
        activation: str,
        dropout: float,
        seed: int,
    ) -> Network:
        """Create an untrained network with weights and biases drawn uniformly from +/- 1 / sqrt(fan_in)."""
        rng = np.random.default_rng(seed)
        parameters, statistics = [], []
        for fan_in, units in zip([len(feature_names), *widths], widths):
            parameters += [rng.uniform(-1, 1, units * (fan_in + 1)) / np.sqrt(fan_in)]
            parameters += [np.ones(units), np.zeros(units)]
            statistics += [np.zeros(units), np.ones(units)]
        parameters.append(rng.uniform(-1, 1, widths[-1] + 1) / np.sqrt(widths[-1]))
        vectors = np.concatenate(parameters), np.concatenate(statistics)
        return cls(tuple(feature_names), tuple(widths), activation, dropout, *vectors)

    @classmethod
    def from_record(cls, record: Mapping) -> Network:
        """Deserialize a network from a record matching ``NETWORK_SCHEMA``."""
        if record["activation"] not in ACTIVATIONS:
            raise ValueError(f"unknown activation {record['activation']!r}")
        blocks = [
            [np.ravel(block[name]) for name in Block._fields]
            for block in record["blocks"]
        ]
        trainable = [array for block in blocks for array in block[:4]]
        return cls(
            tuple(record["feature_names"]),
            tuple(len(block["bias"]) for block in record["blocks"]),
            record["activation"],
            record["dropout"],
            np.concatenate([*trainable, record["out_weights"], [record["out_bias"]]]),
            np.concatenate([array for block in blocks for array in block[4:]]),
        )

    def to_record(self) -> dict:
        """Serialize the network to a record that ``from_record`` can read."""
        blocks, head = self.layers()
        return {
            "activation": self.activation,
            "dropout": self.dropout,
            "feature_names": list(self.feature_names),
            "blocks": [
                {name: array.tolist() for name, array in block._asdict().items()}
                for block in blocks
            ],
            "out_weights": head[:-1].tolist(),
            "out_bias": float(head[-1]),
        }

    def copy(self) -> Network:
        """Return a copy whose parameters and statistics can be modified independently."""
        return replace(
            self, parameters=self.parameters.copy(), statistics=self.statistics.copy()
        )

    def input_order(self, feature_names: Sequence[str]) -> list[int]:
        """Return the index of each network input in ``feature_names``."""
        if missing := [
            name for name in self.feature_names if name not in feature_names
        ]:
            raise ValueError(
                f"the model needs features that the table lacks: {', '.join(missing)}"
            )
        return [feature_names.index(name) for name in self.feature_names]

    def with_inputs(self, feature_names: Sequence[str]) -> Network:
        """Return an equivalent network with its inputs reordered to match ``feature_names``."""
        if sorted(feature_names) != sorted(self.feature_names):
            raise ValueError(
                f"the model takes exactly the features {', '.join(self.feature_names)}"
            )
        reordered = replace(self.copy(), feature_names=tuple(feature_names))
        weights = reordered.layers()[0][0].weights
        weights[:, self.input_order(feature_names)] = weights.copy()
        return reordered

    def layers(self) -> tuple[list[Block], np.ndarray]:
        """Return views of the hidden blocks and the output layer (weights followed by bias)."""
        blocks = []
        parameters = self.parameters
        statistics = self.statistics
        for fan_in, units in zip([len(self.feature_names), *self.widths], self.widths):
            weights, *vectors, parameters = np.split(
                parameters, units * (fan_in + np.arange(4)), axis=-1
            )
            *moments, statistics = np.split(statistics, [units, 2 * units], axis=-1)
            blocks.append(
                Block(
                    weights.reshape(*weights.shape[:-1], units, fan_in),
                    *vectors,
                    *moments,
                )
            )
        return blocks, parameters

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute one logit per row, without dropout and using the stored normalisation statistics."""
        blocks, head = self.layers()
        activation_fn = ACTIVATIONS[self.activation]
        fused_layers = []
        for block in blocks:
            scale = block.bn_scale / np.sqrt(block.bn_var + NORMALISATION_EPSILON)
            bias = (block.bias - block.bn_mean) * scale + block.bn_shift
            # Use contiguous weights and a tiled bias to avoid NumPy's slower strided and broadcast loops.
            fused_layers.append(
                (
                    np.ascontiguousarray(block.weights.T * scale),
                    np.tile(bias, (_TILE_ROWS, 1)),
                )
            )

        padded = np.pad(
            features.astype(np.float64), ((0, -len(features) % _TILE_ROWS), (0, 0))
        )
        result = np.empty(len(padded))
        for start in range(0, len(padded), _TILE_ROWS):
            hidden = padded[start : start + _TILE_ROWS]
            for weights, bias in fused_layers:
                hidden = hidden @ weights
                hidden += bias
                hidden = activation_fn(hidden)
            result[start : start + _TILE_ROWS] = (hidden * head[:-1]).sum(
                axis=1
            ) + head[-1]
        return result[: len(features)]


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute per-row binary cross-entropy."""
    # Equivalent to logaddexp(0, negative_margin), which has no SIMD implementation in NumPy.
    negative_margin = np.where(labels > 0, -logits, logits)
    return np.maximum(negative_margin, 0.0) + np.log1p(np.exp(-np.abs(negative_margin)))
