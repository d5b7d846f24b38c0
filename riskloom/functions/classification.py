"""Binary classification expressions: probabilities, predictions, losses and metrics. Class 1 is positive."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from riskloom.functions.columns import named

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
CONFUSION_RATIOS = ("accuracy", "precision", "recall", "f1_score")


def is_labelled(label: str | Column) -> Column:
    """Return whether the label is 0 or 1. The result is never null."""
    return coalesce(named(label).isin(0, 1), lit(False))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to the probability of class 1. Extreme logits saturate at 0 or 1."""
    return 1.0 / (1.0 + exp(-logit))


def predicted_class(logit: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is at or above the threshold, otherwise 0.

    The comparison uses logits, because the probability of a tiny negative logit would round to 0.5.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"threshold must lie strictly between 0 and 1, not {threshold}"
        )
    return (logit >= math.log(threshold / (1 - threshold))).cast("int")


def cross_entropy(logit: Column, label: Column | int) -> Column:
    """Compute per-row binary cross-entropy without clipping. The result is finite for any finite logit."""
    return greatest(logit, lit(0.0)) - logit * label + log1p(exp(-F.abs(logit)))


def confusion_counts(
    label: Column, prediction: Column, weight: Column | int = 1
) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring rows with a null label or prediction."""
    cells = zip(CONFUSION_COUNTS, ((1, 1), (0, 1), (1, 0), (0, 0)))
    return [
        F.sum(
            when((label == actual) & (prediction == predicted), weight).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in cells
    ]


def confusion_ratios() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the confusion counts. A zero denominator yields 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    fractions = (
        (tp + tn, tp + fp + fn + tn),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    )
    return {
        name: coalesce(try_divide(*fraction), lit(0.0))
        for name, fraction in zip(CONFUSION_RATIOS, fractions)
    }
