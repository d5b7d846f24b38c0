"""Skew handling for hot keys (``piles``): very large groups of rows with the same id and text.

Hash partitioning cannot spread identical rows across tasks, and row numbers are not stable after executor
loss. Instead, two representative rows are processed per hot key and the result is joined back to all its rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from riskloom.operators.joins import join_group_stats
from riskloom.runtime import checkpoint

# Two rows are needed for a hot key's text to still be detected as a duplicate.
_MAX_REPRESENTATIVES = 2
_ROW_OVERHEAD_BYTES = 64


class CorpusStats(NamedTuple):
    """Corpus size in bytes and the ``row_hash`` of each hot key (``None`` if there are no hot keys)."""

    n_bytes: int
    piles: DataFrame | None


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text`` so that duplicate rows share a key."""
    return xxhash64("doc_id", "text").alias("row_hash")


def compute_corpus_stats(rows: DataFrame, skew_threshold_bytes: int) -> CorpusStats:
    """Compute the corpus size and check for hot keys in one scan.

    A key is hot if it has more than two rows and their total size exceeds ``skew_threshold_bytes``.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES
    key_stats = rows.groupBy(row_hash()).agg(
        count("*").alias("n_rows"), F.sum(row_bytes).alias("n_bytes")
    )
    is_hot_key = (col("n_rows") > _MAX_REPRESENTATIVES) & (
        col("n_bytes") > skew_threshold_bytes
    )
    n_bytes, has_hot_keys = key_stats.agg(F.sum("n_bytes"), bool_or(is_hot_key)).first()
    return CorpusStats(
        n_bytes or 0,
        key_stats.filter(is_hot_key).select("row_hash") if has_hot_keys else None,
    )


def apply_via_representatives(
    rows: DataFrame, hot_keys: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the equivalent of ``func(rows)`` while passing it at most two rows per hot key.

    ``func`` must map each row of ``doc_id``, ``text`` and a ``row`` struct to that struct plus its result columns.
    """
    flagged = join_group_stats(
        rows.select("*", row_hash()),
        hot_keys.withColumn("piled", lit(1)),
        ["row_hash"],
        "left",
    )
    regular_rows = flagged.filter(isnull("piled"))
    skewed_rows = flagged.filter(isnotnull("piled"))

    join_key = struct("doc_id", sha2("text", 256).alias("digest"))
    copy_numbers = sequence(lit(1), least("count", lit(_MAX_REPRESENTATIVES)))
    representatives = (
        skewed_rows.groupBy("doc_id", "text")
        .count()
        .withColumn("number", explode(copy_numbers))
    )
    representatives = representatives.select(
        "doc_id", "text", when(col("number") == 1, join_key).alias("identity")
    )
    reduced_rows = regular_rows.unionByName(representatives, allowMissingColumns=True)

    results = checkpoint(
        func(
            reduced_rows.select(
                "doc_id", "text", struct("row", "identity").alias("row")
            )
        )
    )
    results = results.select("row.*", *results.drop("row").columns)
    representative_results = results.filter(isnotnull("identity")).drop("row")
    expanded = join_group_stats(
        skewed_rows.select("row", join_key.alias("identity")),
        representative_results,
        ["identity"],
    )
    return results.filter(isnotnull("row")).unionByName(expanded).drop("identity")
