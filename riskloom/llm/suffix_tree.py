"""Remove all occurrences of long repeated word sequences, using a prefix-partitioned suffix tree.

The tree indexes only suffixes that start at anchors, since every repeat of at least one window contains
an anchor. ``repeats`` partitions it following Mansour et al. (2011): a prefix is extended until its
suffixes fit in memory, and small subtrees share a task. A deep internal node of a subtree is a
right-maximal repeat. Extending it to the left for as long as two of its leaves match makes it maximal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from riskloom.llm.arrays import list_parent_indices, ranges
from riskloom.llm.repeats import SubstringDedupConfig, remove_repeated_spans
from riskloom.llm.text import Texts, Words


@dataclass(frozen=True, kw_only=True)
class WordDedupConfig(SubstringDedupConfig):
    """Config for removing each ``window`` of words that also occurs anywhere else in the corpus."""

    window: int = 35

    bytes_per_symbol = 4

    @property
    def prefix_lengths(self) -> Sequence[int]:
        max_length = (self.window + 2) // 3
        return sorted(
            {
                min(1 << exponent, max_length)
                for exponent in range(max_length.bit_length() + 1)
            }
        )

    def read(self, texts: Texts) -> Words:
        return texts.words()

    def codes(self, symbols: Words) -> np.ndarray:
        return symbols.hashes()

    def settle_copies(
        self, content_ids: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_first = np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0
        return np.bincount(content_ids)[content_ids] > 1, is_first

    def find(self, excerpts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Texts.of(excerpts["content"]).words()
        anchor_offsets = excerpts["lead"].to_numpy()
        word_ids = words.numbered()[0].astype(np.int32)
        anchors = words.offsets[:-1] + anchor_offsets
        suffixes = _gather_padded_windows(
            word_ids, anchors, 1, words.offsets[1:] - anchors, self.window
        )
        left_contexts = _gather_padded_windows(
            word_ids,
            anchors - 1,
            -1,
            anchor_offsets,
            self.window - self.prefix_lengths[-1],
        )
        matches = [
            np.zeros((3, 0), np.int64),
            *find_maximal_repeats(Subtree.build(suffixes), left_contexts, self.window),
        ]
        row_indices, n_before, n_after = np.concatenate(matches, axis=1)
        return (
            row_indices,
            anchor_offsets[row_indices] - n_before,
            anchor_offsets[row_indices] + n_after,
        )

    def cut(
        self, texts: Texts, symbols: Words, starts: np.ndarray, stops: np.ndarray
    ) -> Texts:
        text_ends = texts.offsets[np.searchsorted(symbols.offsets, starts, "right")]
        next_word_starts = np.append(symbols.starts, len(texts.data))[stops]
        return texts.without(
            symbols.starts[starts], np.minimum(next_word_starts, text_ends)
        )


def remove_repeated_words(
    docs: DataFrame, search: WordDedupConfig = WordDedupConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs elsewhere, in the same or another document.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    and all windows are evaluated against the original input. The words and their trailing whitespace are
    deleted from ``text``, which is otherwise unchanged. Adds ``n_words``, ``n_removed`` and ``removed``,
    the maximal (start, stop) word spans.

    Null text stays null. IDs are ignored, so duplicate rows count as repeats too. Returns one row per
    input row. Other columns are preserved unless their names collide with the added columns.
    """
    docs = docs.drop("n_words", "n_removed", "removed")
    text = col("kept").cast("string")
    columns = [
        (text if name == "text" else col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return remove_repeated_spans(docs, search).select(
        *columns, col("size").alias("n_words"), "n_removed", "removed"
    )


def drop_repeated_words(
    docs: DataFrame,
    search: WordDedupConfig = WordDedupConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Like ``remove_repeated_words``, but add no columns and drop rows that lose all their words.

    For rows whose text changes, ``length_column`` is updated to the new character count.
    """
    text = col("kept").cast("string")
    columns = {name: col("row")[name] for name in docs.columns} | {"text": text}
    if length_column in columns:
        length = F.length(text).cast(docs.schema[length_column].dataType)
        columns[length_column] = when(col("n_removed") > 0, length).otherwise(
            columns[length_column]
        )
    deduplicated = remove_repeated_spans(docs, search).filter(
        (col("n_removed") < col("size")) | (col("size") == 0)
    )
    return deduplicated.select([column.alias(name) for name, column in columns.items()])


@dataclass(frozen=True)
class Subtree:
    """A suffix tree stored as its ordered leaves and their longest common prefix (LCP) array."""

    leaves: np.ndarray
    fork_depths: np.ndarray

    @classmethod
    def build(cls, suffixes: np.ndarray) -> Subtree:
        """Build a tree whose leaves are row indices into ``suffixes``. Each row must end in a unique sentinel."""
        leaves = np.argsort(
            suffixes.view(f"V{suffixes.itemsize * suffixes.shape[1]}").ravel()
        )
        return cls(
            leaves, _common_prefix_lengths(suffixes[leaves[:-1]], suffixes[leaves[1:]])
        )

    def internal_nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first leaf position and the leaf count of each internal node at string depth ``depth``."""
        boundaries = np.concatenate(
            [[0], np.flatnonzero(self.fork_depths < depth) + 1, [len(self.leaves)]]
        )
        nodes = np.unique(
            np.searchsorted(
                boundaries, np.flatnonzero(self.fork_depths == depth), "right"
            )
            - 1
        )
        return boundaries[nodes], boundaries[nodes + 1] - boundaries[nodes]


def find_maximal_repeats(
    tree: Subtree, left_contexts: np.ndarray, min_length: int
) -> Iterator[np.ndarray]:
    """Yield the occurrences of maximal repeats with at least ``min_length`` symbols.

    Each array has three rows: the leaf, the match length before its start and the match length from its
    start. ``left_contexts`` holds the symbols preceding each suffix, reversed. Once a node's leaves are
    sorted by left context, each leaf shares its longest extension with an adjacent leaf.
    """
    context_ranks = np.argsort(Subtree.build(left_contexts).leaves)
    for depth in np.unique(
        tree.fork_depths[tree.fork_depths > min_length - left_contexts.shape[1]]
    ):
        leaf_starts, leaf_counts = tree.internal_nodes(depth)
        leaves = tree.leaves[ranges(leaf_starts, leaf_counts)]
        nodes = list_parent_indices(leaf_counts)
        leaves = leaves[np.lexsort((context_ranks[leaves], nodes))]
        extensions = _common_prefix_lengths(
            left_contexts[leaves[:-1]], left_contexts[leaves[1:]]
        )
        match_indices = np.flatnonzero(
            (nodes[:-1] == nodes[1:]) & (extensions + depth >= min_length)
        )
        for occurrences in (leaves[match_indices], leaves[match_indices + 1]):
            yield np.stack(
                [
                    occurrences,
                    extensions[match_indices],
                    np.full(len(match_indices), depth),
                ]
            )


def _gather_padded_windows(
    word_ids: np.ndarray, starts: np.ndarray, step: int, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Gather up to ``width`` word IDs from each start, padding each row with its own unique sentinel."""
    positions = np.arange(width + 1)
    sentinels = -1 - np.arange(len(starts), dtype=word_ids.dtype)
    windows = word_ids.take(starts[:, None] + step * positions, mode="clip")
    return np.where(positions < sizes[:, None], windows, sentinels[:, None])


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right).argmax(axis=1)
