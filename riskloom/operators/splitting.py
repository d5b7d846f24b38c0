"""Exact-size random splits and mini-batches.

Rows are ordered by a seeded hash of their unique key. That order is independent of storage layout
and partitioning, and deterministic across task retries. A split only needs the hash values at its
boundaries, so the rows are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from riskloom.functions.columns import named, integer_divide
from riskloom.operators.ordering import (
    SLICE_COLUMN,
    with_presorted_positions,
    with_positions,
)
from riskloom.operators.selection import RankSelector
from riskloom.runtime import shuffle_partitions

DEFAULT_SEED = 42
VALIDATION = "validation"
SLICES_PER_PARTITION = 16

SplitSizes = Mapping[Hashable, Sequence[int]]


def draw(key: str, seed: int, *salts: str | Column) -> Column:
    """Return a deterministic uniform value in [1, 2) per row. Different salts give independent values."""
    hash_value = xxhash64(lit(str(seed)), *map(lit, salts), named(key))
    return 1.0 + shiftrightunsigned(hash_value, 12) / 2.0**52


def with_random_positions(
    df: DataFrame, keys: Sequence[str], random_value: Column, key: str
) -> DataFrame:
    """Number rows like ``with_positions``, ordered by a ``draw`` value. Intended for a few groups.

    The values are uniform, so equal-width ranges give balanced slices without sampling the rows.
    """
    n_slices = SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sliced = df.withColumns(
        {"_draw": random_value, SLICE_COLUMN: floor(random_value * n_slices)}
    )
    ordered = sliced.repartition(SLICE_COLUMN).sortWithinPartitions(
        SLICE_COLUMN, *keys, "_draw", named(key)
    )
    return with_presorted_positions(ordered.drop("_draw"), keys)


def share_of(count: Column, share: float) -> Column:
    """Compute ``floor(count * share)`` using exact integer arithmetic."""
    fraction = _to_fraction(share)
    return integer_divide(count * fraction.numerator, fraction.denominator)


def _to_fraction(share: float) -> Fraction:
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not {share}")
    return Fraction(share).limit_denominator(1_000_000)


def train_quotas(
    counts: Mapping[Hashable, int], test_share: float
) -> dict[Hashable, int]:
    """Allocate training rows to classes proportionally, using the largest remainder method."""
    if None in counts:
        raise ValueError("cannot stratify rows without a label")
    if singleton_classes := [label for label, count in counts.items() if count < 2]:
        raise ValueError(
            f"classes with only one row cannot be split: {sorted(singleton_classes)}"
        )
    total = sum(counts.values())
    n_train = total - math.ceil(total * _to_fraction(test_share))
    if min(n_train, total - n_train) < len(counts):
        raise ValueError(f"each side needs at least {len(counts)} rows, one per class")
    quotas = {label: n_train * count // total for label, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda label: (-(n_train * counts[label] % total), label)
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``: ``test`` for ``test_share`` of the rows (rounded up), otherwise ``train``."""
    return df.withColumn(
        "split_name", stratified_split_column(df, key, label, test_share, seed)
    )


def stratified_split_column(
    df: DataFrame, key: str, label: str, test_share: float, seed: int
) -> Column:
    """Build the ``split_name`` expression that ``stratified_split`` adds to ``df``."""

    def get_split_sizes(counts: Mapping[Hashable, int]) -> SplitSizes:
        return {
            name: [quota] for name, quota in train_quotas(counts, test_share).items()
        }

    split_index = _assign_splits(
        df, key, named(label), draw(key, seed, "test"), get_split_sizes
    )
    return when(split_index == 0, "train").otherwise("test")


def validation_split(
    df: DataFrame, key: str, fit_share: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``used_for``: ``fit`` for ``fit_share`` of the rows (rounded down), otherwise ``validation``."""

    def get_split_sizes(counts: Mapping[Hashable, int]) -> SplitSizes:
        return {
            name: [math.floor(count * _to_fraction(fit_share))]
            for name, count in counts.items()
        }

    split_index = _assign_splits(
        df, key, lit(0), draw(key, seed, VALIDATION), get_split_sizes
    )
    return df.withColumn(
        "used_for", when(split_index == 0, "fit").otherwise(VALIDATION)
    )


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold``. Fold sizes differ by at most one, both per class and overall."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")

    def get_fold_sizes(counts: Mapping[Hashable, int]) -> SplitSizes:
        n_assigned, by_class = 0, {}
        for name in sorted(counts, key=str):
            base_size, remainder = divmod(counts[name], n_folds)
            by_class[name] = [
                base_size + ((fold - n_assigned) % n_folds < remainder)
                for fold in range(n_folds)
            ]
            n_assigned += counts[name]
        return by_class

    return df.withColumn(
        "fold",
        _assign_splits(df, key, named(label), draw(key, seed, "fold"), get_fold_sizes),
    )


def _assign_splits(
    df: DataFrame,
    key: str,
    stratum: Column,
    random_value: Column,
    get_split_sizes: Callable[[Mapping[Hashable, int]], SplitSizes],
) -> Column:
    """Build an expression for each row's zero-based split index.

    Each stratum is ordered by ``random_value`` and divided into splits of the given sizes. Any
    remaining rows form one additional split.
    """
    selector = RankSelector(
        df.select(stratum.alias("series"), random_value.alias("value"))
    )
    counts = selector.counts
    boundary_ranks = [
        (name, rank)
        for name, sizes in get_split_sizes(counts).items()
        for rank in accumulate(sizes)
        if rank < counts[name]
    ]
    boundaries = selector.select(boundary_ranks)
    split_index = lit(0)
    for name, rank in boundary_ranks:
        boundary = boundaries[name, rank]
        in_stratum = equal_null(stratum, lit(name))
        is_past_boundary = random_value >= boundary.low
        if rank > boundary.below:
            # The boundary falls between rows with the same random value, so break the tie by key.
            tied_keys = df.filter(in_stratum & (random_value == boundary.low)).select(
                named(key)
            )
            first_key = (
                tied_keys.orderBy(named(key)).offset(rank - boundary.below).first()[0]
            )
            is_past_boundary &= (random_value > boundary.low) | (
                named(key) >= first_key
            )
        split_index += (in_stratum & is_past_boundary).cast("int")
    return split_index


def assign_batches(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    batch_size: int = 64,
) -> DataFrame:
    """Batch each group's rows in the given order, adding ``batch_no``, ``slot`` and ``batch_size``.

    A group's last batch is kept even if it is incomplete.
    """
    return _with_batch_columns(with_positions(df, keys, order), batch_size)


def shuffled_batches(
    df: DataFrame,
    key: str,
    epochs: Sequence[int],
    batch_size: int = 64,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat the rows for each ``epoch`` and batch them in a new random order per epoch."""
    per_epoch = df.withColumn("epoch", explode(lit(list(epochs))))
    random_value = draw(key, seed, "epoch", col("epoch"))
    return _with_batch_columns(
        with_random_positions(per_epoch, ["epoch"], random_value, key), batch_size
    )


def _with_batch_columns(numbered_df: DataFrame, batch_size: int) -> DataFrame:
    position = col("position")
    batch_no = integer_divide(position, batch_size)
    remaining = col("group_size") - batch_no * batch_size
    return numbered_df.withColumns(
        {
            "batch_no": batch_no,
            "slot": (position % batch_size).cast("int"),
            "batch_size": least(remaining, lit(batch_size)).cast("int"),
        }
    ).drop("position", "group_size")
