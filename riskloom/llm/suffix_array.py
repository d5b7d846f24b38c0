"""Remove passages that also occur in an earlier document, using byte-level suffix arrays.

``repeats`` partitions the suffixes so that those sharing a window-length prefix land in the same group.
Each group is sorted by the difference-cover algorithm (Kärkkäinen, Sanders and Burkhardt, 2006), after
which equal windows are adjacent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskloom.llm.arrays import numbered, list_parent_indices, ranges
from riskloom.llm.repeats import SubstringDedupConfig, remove_repeated_spans
from riskloom.llm.text import Texts


@dataclass(frozen=True, kw_only=True)
class ByteDedupConfig(SubstringDedupConfig):
    """Config for removing each ``window`` of bytes that also occurs in a document with a smaller ID."""

    window: int = 50

    bytes_per_symbol = 1
    passage_bits = 8

    @property
    def prefix_lengths(self) -> Sequence[int]:
        return [(self.window + 1) // 2]

    def read(self, texts: Texts) -> Texts:
        return texts

    def codes(self, symbols: Texts) -> np.ndarray:
        return symbols.data

    def settle_copies(
        self, content_ids: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_duplicate = doc_ids > _min_by_class(doc_ids, content_ids)[content_ids]
        return is_duplicate, ~is_duplicate

    def find(self, excerpts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        content_ids, distinct_contents = numbered(excerpts["content"].combine_chunks())
        texts = Texts.of(distinct_contents)
        n_windows = np.diff(texts.offsets)[content_ids] - self.window + 1
        classes = window_equivalence_classes(texts, self.window)[
            ranges(texts.offsets[content_ids], n_windows)
        ]
        row_indices = list_parent_indices(n_windows)
        starts = ranges(0, n_windows)
        is_duplicate, _ = self.settle_copies(
            classes, excerpts["doc_id"].to_numpy()[row_indices]
        )
        return (
            row_indices[is_duplicate],
            starts[is_duplicate],
            starts[is_duplicate] + self.window,
        )

    def cut(
        self, texts: Texts, symbols: Texts, starts: np.ndarray, stops: np.ndarray
    ) -> Texts:
        return texts.without(starts, stops)


def remove_later_passages(
    docs: DataFrame, search: ByteDedupConfig = ByteDedupConfig()
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller ``doc_id``.

    The first document containing a passage keeps all its occurrences. Windows never cross document
    boundaries and are all evaluated against the original input. ``text`` is replaced by ``kept``, the
    remaining UTF-8 bytes, which may be cut mid-character. Also adds ``n_bytes``, ``n_removed`` and
    ``removed``, the maximal (start, stop) byte spans.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other, and null
    IDs sort last. Returns one row per input row. Other columns are preserved unless their names collide
    with the added columns.
    """
    deduplicated = remove_repeated_spans(
        docs.drop("kept", "n_bytes", "n_removed", "removed"), search
    )
    remaining_bytes = coalesce("kept", lit(b"")).alias("kept")
    return deduplicated.select(
        "row.*", remaining_bytes, col("size").alias("n_bytes"), "n_removed", "removed"
    )


def window_equivalence_classes(texts: Texts, window: int) -> np.ndarray:
    """Assign a class ID to each byte that starts a full window. IDs match if and only if the windows do."""
    classes = np.zeros(len(texts.data), np.int64)
    sizes = np.diff(texts.offsets)
    if not len(sizes):
        return classes
    # Terminate each text with a unique sentinel so that comparisons never cross into the next text.
    suffix_array = build_suffix_array(
        np.insert(
            texts.data + np.int64(1), texts.offsets[1:], 257 + np.arange(len(sizes))
        )
    )
    n_windows = sizes - window + 1
    window_starts = ranges(texts.offsets[:-1], n_windows)
    byte_offsets = np.full(len(suffix_array), -1)
    byte_offsets[window_starts + list_parent_indices(n_windows)] = window_starts
    starts = byte_offsets[suffix_array]
    starts = starts[starts >= 0]

    prefixes = sliding_window_view(texts.data, window)[starts]
    classes[starts[1:]] = np.cumsum((prefixes[1:] != prefixes[:-1]).any(axis=1))
    return classes


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a positive integer sequence using DC3 (difference cover {1, 2} modulo 3)."""
    n = len(symbols)
    padded = np.append(symbols, [0, 0, 0])
    base = int(symbols.max(initial=0)) + 1
    pairs = padded[:-1] * base + padded[1:]
    if base * base * max(base, n + 2) >= 1 << 63:
        pairs = _dense_ranks(pairs)

    # Sort the sampled triples and recurse on their ranks unless they are already unique. Residue class 1
    # must end in a padded triple so that its suffixes do not extend into residue class 2.
    sample = np.append(np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3))
    triple_ranks = _dense_ranks(pairs[sample] * base + padded[sample + 2])
    sample = sample[
        (
            np.argsort(triple_ranks)
            if triple_ranks.max(initial=0) == len(triple_ranks)
            else build_suffix_array(triple_ranks)
        )
    ]
    sample = sample[sample < n]
    ranks = np.zeros(n + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    def sort_key(starts: np.ndarray, step: int) -> np.ndarray:
        return (padded, pairs)[step - 1][starts] * (n + 2) + ranks[starts + step]

    # Merge in the non-sample suffixes. Compare them with class 1 at offset 1 and with class 2 at offset 2,
    # where both positions fall in the sample.
    non_sample = np.arange(0, n, 3)
    non_sample = non_sample[np.argsort(sort_key(non_sample, 1))]
    n_smaller = sum(
        np.searchsorted(
            sort_key(sample[sample % 3 == step], step), sort_key(non_sample, step)
        )
        for step in (1, 2)
    )
    return np.insert(sample, n_smaller, non_sample)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1] + 1


def _min_by_class(values: np.ndarray, classes: np.ndarray) -> np.ndarray:
    min_values = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(min_values, classes, values)
    return min_values
