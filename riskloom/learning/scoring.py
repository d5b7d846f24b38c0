"""Batch and streaming inference. Features are matched to network inputs by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, posexplode_outer

from riskloom.functions.columns import named
from riskloom.learning.network import Network
from riskloom.learning.vectors import as_matrix
from riskloom.operators.cleaning import coerce_numeric
from riskloom.operators.metrics import classify
from riskloom.operators.preparation import Preparation
from riskloom.runtime import ship_package


def with_logits(
    examples: DataFrame, networks: Sequence[Network], feature_names: Sequence[str]
) -> DataFrame:
    """Replace the ``features`` array with a ``logits`` array that has one element per network.

    Each row is serialized to Python only once, regardless of the number of networks.
    """
    bindings = [(network, network.input_order(feature_names)) for network in networks]
    n_features = len(feature_names)

    @arrow_udf("array<double>")
    def network_logits(features: pa.Array) -> pa.Array:
        matrix = as_matrix(features, n_features)
        logits = np.column_stack(
            [
                network.logits(matrix[:, input_order])
                for network, input_order in bindings
            ]
        )
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(bindings)
        return pa.ListArray.from_arrays(offsets, logits.ravel())

    ship_package(examples.sparkSession)
    return examples.withColumn("logits", network_logits("features")).drop("features")


def score(
    examples: DataFrame, network: Network, feature_names: Sequence[str]
) -> DataFrame:
    """Replace the ``features`` array with ``logit``, ``probability`` and ``prediction``."""
    scored_df = with_logits(examples, [network], feature_names)
    return classify(scored_df.withColumn("logit", col("logits")[0]).drop("logits"))


def score_with_all_networks(
    examples: DataFrame, networks: Mapping[int, Network], feature_names: Sequence[str]
) -> DataFrame:
    """Score examples with every network, returning one row per example and ``model_id``."""
    scored_df = with_logits(examples, list(networks.values()), feature_names)
    exploded_df = scored_df.select(
        "*", posexplode_outer("logits").alias("_no", "logit")
    )
    model_id = lit(list(networks)).cast("array<bigint>")[col("_no")]
    return classify(exploded_df.withColumn("model_id", model_id).drop("logits", "_no"))


def score_with_assigned_network(
    examples: DataFrame,
    networks: Sequence[Network],
    feature_names: Sequence[str],
    index_column: str,
) -> DataFrame:
    """Score each row with the network whose index is given in ``index_column``."""
    bindings = [(network, network.input_order(feature_names)) for network in networks]
    n_features = len(feature_names)

    @arrow_udf("double")
    def assigned_network_logit(
        features: pa.Array, network_indices: pa.Array
    ) -> pa.Array:
        matrix = as_matrix(features, n_features)
        indices = network_indices.to_numpy()
        logits = np.empty(len(matrix))
        for index in np.unique(indices):
            (network, input_order), mask = bindings[index], indices == index
            logits[mask] = network.logits(matrix[mask][:, input_order])
        return pa.array(logits)

    ship_package(examples.sparkSession)
    return classify(
        examples.withColumn(
            "logit", assigned_network_logit("features", index_column)
        ).drop("features")
    )


def to_examples(raw_df: DataFrame, preparation: Preparation) -> DataFrame:
    """Replace raw numeric or string inputs with a ``features`` array, filling missing values with 0."""
    recipe = preparation.recipe
    prepared_df = preparation.transform(coerce_numeric(raw_df, recipe.inputs))
    features = array(*[coalesce(named(name), lit(0.0)) for name in recipe.features])
    return prepared_df.withColumn("features", features).drop(*recipe.features)


@dataclass(frozen=True)
class RiskModel:
    """A saved preprocessing pipeline and network for scoring raw rows end to end."""

    preparation: Preparation
    model_id: int
    network: Network

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Replace the raw input columns with ``logit``, ``probability`` and ``prediction``."""
        examples = to_examples(raw_df, self.preparation)
        return score(examples, self.network, self.preparation.recipe.features)
