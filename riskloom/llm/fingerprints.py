"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark built-ins.

Text is tokenised into lower-case words, so case and whitespace are ignored. Each n-gram of ``gram`` words
gets a rolling hash, and the minimum of every ``window`` consecutive hashes is selected with its position,
taking the rightmost on a tie. Two texts that share ``gram + window - 1`` consecutive words are guaranteed
to share a hash within that passage, while matches shorter than ``gram`` words are ignored as noise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.columns import named
from riskloom.operators.joins import join_aggregate
from riskloom.runtime import materialize

# Thai, Lao, kana and ideographs are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
WORD_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"
)

# The low bits of each hash are reserved so that a single integer comparison also breaks ties by position.
POSITION_BITS = 8
# Spark copies an array on every append, so the rolling hash is computed in short segments.
_SEGMENT_SIZE = 16


def winnow(text: str | Column, gram: int = 3, window: int = 6) -> Column:
    """Compute a text's fingerprint: an array of (``hash``, ``position``) ordered by zero-based word position.

    A null text or one without words has an empty fingerprint. A text shorter than an n-gram is treated as
    one n-gram, and one shorter than a window as one window. Runtime is linear in the length of the text.
    """
    if gram < 1 or not 1 <= window <= 1 << POSITION_BITS:
        raise ValueError(
            f"gram must be positive, and window from 1 to {1 << POSITION_BITS}"
        )

    def build_fingerprint(word_hashes: Column) -> Column:
        selected = _evaluate_once(
            _rolling_hashes(word_hashes, gram),
            lambda hashes: _window_minima(hashes, window),
        )
        return when(size(word_hashes) > 0, selected).otherwise(array())

    words = regexp_extract_all(lower(named(text).cast("string")), lit(WORD_PATTERN), 0)
    return _evaluate_once(
        transform(words, lambda word: xxhash64(word)), build_fingerprint
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    left, right = left["hash"], right["hash"]
    jaccard = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(jaccard, lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` pairs."""
    pairs = transform(
        fingerprint,
        lambda entry: concat_ws("@", F.hex(entry["hash"]), entry["position"]),
    )
    return array_join(pairs, " ")


def fingerprint_documents(docs: DataFrame, gram: int = 3, window: int = 6) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Requires no shuffle."""
    return docs.withColumn("fingerprint", winnow("text", gram, window))


def find_copied_passages(docs: DataFrame, gram: int = 3, window: int = 6) -> DataFrame:
    """Return each ``doc_id`` and ``position`` whose hash also occurs in a document with a lower id.

    ``source_id`` and ``source_position`` identify the first occurrence of the hash, so a passage shared
    by n documents yields n - 1 rows rather than all pairs. Rows with a null id are ignored.
    """
    hashes = materialize(
        docs.dropna(subset="doc_id").select(
            "doc_id", inline(winnow("text", gram, window))
        )
    )
    source = struct(
        col("doc_id").alias("source_id"), col("position").alias("source_position")
    )
    first_occurrences = hashes.groupBy("hash").agg(F.min(source).alias("source"))
    duplicates = join_aggregate(hashes, first_occurrences, "hash").filter(
        col("doc_id") > col("source.source_id")
    )
    return duplicates.select("doc_id", "position", "source.*")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))


def _rolling_hashes(word_hashes: Column, gram: int) -> Column:
    """Hash n-grams with a cyclic polynomial: each step rotates, XORs out the oldest word and XORs in the next."""
    last_start = greatest(size(word_hashes) - gram, lit(0))

    def append_next_hash(hashes: Column, start: Column) -> Column:
        delta = _rotate_left(word_hashes[start - 1], gram).bitwiseXOR(
            word_hashes[start + (gram - 1)]
        )
        return array_append(
            hashes, _rotate_left(element_at(hashes, -1), 1).bitwiseXOR(delta)
        )

    def hash_segment(start: Column) -> Column:
        initial_hash = aggregate(
            sequence(start, least(start + gram, size(word_hashes)) - 1),
            lit(0).cast("bigint"),
            lambda acc, pos: _rotate_left(acc, 1).bitwiseXOR(word_hashes[pos]),
        )
        positions = when(
            start < last_start,
            sequence(start + 1, least(start + (_SEGMENT_SIZE - 1), last_start)),
        )
        return aggregate(
            positions.otherwise(array()), array(initial_hash), append_next_hash
        )

    hashes = flatten(
        transform(sequence(lit(0), last_start, lit(_SEGMENT_SIZE)), hash_segment)
    )
    return transform(hashes, lambda value: value.bitwiseAND(-1 << POSITION_BITS))


def _window_minima(hashes: Column, window: int) -> Column:
    def find_rightmost_min(end: Column) -> Column:
        sort_keys = [
            get(hashes, end - offset).bitwiseOR(offset) for offset in range(window)
        ]
        min_key = least(*sort_keys) if window > 1 else sort_keys[0]
        return end - min_key.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")

    window_ends = sequence(least(size(hashes), lit(window)) - 1, size(hashes) - 1)
    positions = array_distinct(transform(window_ends, find_rightmost_min))
    return transform(
        positions, lambda pos: struct(hashes[pos].alias("hash"), pos.alias("position"))
    )
