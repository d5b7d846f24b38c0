"""Model inspection: pairwise comparison, feature ablation and Shapley values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
    zip_with,
)

from riskloom.functions.classification import cross_entropy, predicted_class, sigmoid
from riskloom.learning.network import Network
from riskloom.learning.scoring import RiskModel, to_examples, with_logits


def _compare_network_pairs(
    examples: DataFrame,
    networks: Sequence[Network],
    feature_names: Sequence[str],
    pairs: Sequence[tuple[int, int]],
) -> DataFrame:
    """Compare predictions on the same rows for each pair of network indices, keyed by ``matchup``."""
    indices_a, indices_b = (
        lit([pair[side] for pair in pairs]).cast("array<int>") for side in (0, 1)
    )
    exploded_df = with_logits(examples, networks, feature_names).select(
        "label", "logits", posexplode(indices_a).alias("matchup", "first")
    )
    logit_a = col("logits")[col("first")]
    logit_b = col("logits")[indices_b[col("matchup")]]
    label = col("label")
    a_correct = predicted_class(logit_a) == label
    b_correct = predicted_class(logit_b) == label
    probability_diff = F.abs(sigmoid(logit_a) - sigmoid(logit_b))
    return exploded_df.groupBy("matchup").agg(
        count_if(a_correct & b_correct).alias("both_right"),
        count_if(a_correct & ~b_correct).alias("only_a_right"),
        count_if(~a_correct & b_correct).alias("only_b_right"),
        count_if(~a_correct & ~b_correct).alias("both_wrong"),
        avg(probability_diff).alias("mean_gap"),
        F.max(probability_diff).alias("max_gap"),
        avg(cross_entropy(logit_a, label)).alias("loss_a"),
        avg(cross_entropy(logit_b, label)).alias("loss_b"),
    )


def compare_networks(
    examples: DataFrame,
    networks_a: Mapping[int, Network],
    networks_b: Mapping[int, Network],
    feature_names: Sequence[str],
) -> DataFrame:
    """Compare correctness and probabilities of each network in A with each network in B that has a higher id."""
    networks = {**networks_a, **networks_b}
    ids = sorted(networks)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if ids[a] in networks_a and ids[b] in networks_b
    ]
    comparison_df = _compare_network_pairs(
        examples, [networks[model_id] for model_id in ids], feature_names, pairs
    )
    id_columns = [
        lit([ids[pair[side]] for pair in pairs])
        .cast("array<bigint>")[col("matchup")]
        .alias(name)
        for side, name in enumerate(("model_a", "model_b"))
    ]
    return comparison_df.select(*id_columns, "*").drop("matchup", "loss_a", "loss_b")


def without_feature(network: Network, name: str) -> Network:
    """Return a copy of the network that treats the given feature as always 0."""
    ablated = network.copy()
    first_block = ablated.layers()[0][0]
    first_block.weights[:, [feature == name for feature in network.feature_names]] = 0.0
    return ablated


def feature_ablation(
    examples: DataFrame, networks: Mapping[int, Network], feature_names: Sequence[str]
) -> DataFrame:
    """Ablate each feature of each network and report the loss and the number of flipped predictions."""
    variants, pairs = list(networks.values()), []
    for index, network in enumerate(networks.values()):
        for name in feature_names:
            pairs.append((index, len(variants)))
            variants.append(without_feature(network, name))

    pair_index = col("matchup")
    model_ids = lit([model_id for model_id in networks for _ in feature_names]).cast(
        "array<bigint>"
    )
    importance_window = Window.partitionBy("model_id").orderBy(
        desc("ablated_loss"), "feature"
    )
    return (
        _compare_network_pairs(examples, variants, feature_names, pairs)
        .select(
            model_ids[pair_index].alias("model_id"),
            lit(list(feature_names))[pair_index % len(feature_names)].alias("feature"),
            col("loss_a").alias("base_loss"),
            col("loss_b").alias("ablated_loss"),
            (col("only_a_right") + col("only_b_right")).alias("n_flipped"),
        )
        .withColumn("importance_rank", row_number().over(importance_window))
    )


def explain_scores(forms: DataFrame, model: RiskModel) -> DataFrame:
    """Attribute the difference between each form's ``logit`` and a blank form's ``base_logit`` to the inputs.

    Each input's column holds its exact Shapley value: its marginal contribution averaged over all input
    orderings. Excluded inputs are treated as missing. Every subset is scored, so the cost doubles with
    each input.
    """
    recipe = model.preparation.recipe
    n_inputs = len(recipe.inputs)

    def build_subset_network(subset: int) -> Network:
        excluded = [
            name for index, name in enumerate(recipe.inputs) if not subset >> index & 1
        ]
        return reduce(
            without_feature,
            (f for name in excluded for f in recipe.features_from(name)),
            model.network,
        )

    def shapley_value(input_bit: int) -> Column:
        subsets = [subset for subset in range(1 << n_inputs) if not subset & input_bit]
        weights = [
            1 / (n_inputs * comb(n_inputs - 1, subset.bit_count()))
            for subset in subsets
        ]
        contributions = zip_with(
            lit(subsets),
            lit(weights),
            lambda s, w: w * (logits[s + input_bit] - logits[s]),
        )
        return aggregate(contributions, lit(0.0), lambda acc, x: acc + x)

    networks = [build_subset_network(subset) for subset in range(1 << n_inputs)]
    logits = col("logits")
    return with_logits(
        to_examples(forms, model.preparation), networks, recipe.features
    ).select(
        recipe.key,
        logits[0].alias("base_logit"),
        logits[len(networks) - 1].alias("logit"),
        *(
            shapley_value(1 << index).alias(name)
            for index, name in enumerate(recipe.inputs)
        ),
    )
