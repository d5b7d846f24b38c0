"""Fine-tuning on exact gradients over all rows.

Without dropout and with fixed normalisation statistics, the gradient is a plain sum over rows. The
result therefore does not depend on how the rows are partitioned, beyond floating-point error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskloom.learning.learner import Backpropagation, Learner
from riskloom.learning.network import Network, cross_entropy
from riskloom.learning.options import TrainingOptions
from riskloom.learning.vectors import (
    PARTIAL_SUMS_SCHEMA,
    as_matrix,
    build_partial_sums_batch,
    reduce_partial_sums,
)
from riskloom.runtime import checkpoint, ship_package

_ROWS_PER_CHUNK = 256


class FineTuneResult(NamedTuple):
    """A tuned network, and its mean loss before the first update and after each one."""

    network: Network
    losses: list[float]


def fine_tune(
    examples: DataFrame,
    feature_names: Sequence[str],
    starts: Sequence[tuple[Network, TrainingOptions]],
    n_updates: int,
) -> list[FineTuneResult]:
    """Update each network ``n_updates`` times. One job per update serves all of them."""
    ship_package(examples.sparkSession)
    rows = checkpoint(examples.select("features", "label"))
    n_parts = rows.rdd.getNumPartitions()
    learners = [Learner.starting_from(network) for network, _ in starts]
    results = [FineTuneResult(learner.network, []) for learner in learners]
    bound = [
        (tuned.network, tuned.network.input_order(feature_names)) for tuned in results
    ]
    for update in range(n_updates + 1):
        parts = rows.mapInArrow(
            partial(_compute_gradient_sums, bound, len(feature_names)),
            PARTIAL_SUMS_SCHEMA,
        )
        totals = reduce_partial_sums(parts, n_parts)
        if not totals:
            raise ValueError("there are no rows to train on")
        for slot, total in totals.items():
            means = total[1:] / total[0]
            results[slot].losses.append(float(means[0]))
            if update < n_updates:
                learners[slot].step(means[1:], starts[slot][1])
    return results


def _compute_gradient_sums(
    bound: Sequence[tuple[Network, list[int]]],
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Per network: the partition's row count, summed loss and summed gradient, as one vector."""
    passes = [Backpropagation(network, normalising=False) for network, _ in bound]
    sums = {}
    for batch in batches:
        features = as_matrix(batch["features"], width).astype(np.float64)
        labels = batch["label"].to_numpy().astype(np.float64)
        for start in range(0, len(labels), _ROWS_PER_CHUNK):
            rows, truth = (
                part[start : start + _ROWS_PER_CHUNK] for part in (features, labels)
            )
            for slot, (backpropagation, (_, order)) in enumerate(zip(passes, bound)):
                loss = cross_entropy(
                    backpropagation.run(rows[:, order].T, truth), truth
                ).mean()
                means = np.concatenate([[1.0, loss], backpropagation.gradient])
                sums[slot] = sums.get(slot, 0.0) + len(rows) * means
    yield build_partial_sums_batch(TaskContext.get().partitionId(), sums)
