"""Minimizer anchors: identical text windows select the same relative position (Roberts et al., 2004)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_ngrams,
    mix64,
    is_run_start,
    ranges,
)

# Process windows in chunks that fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class AnchorSpans(NamedTuple):
    """Spans of text, each covering the consecutive windows that share an anchor."""

    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def only(self, mask: np.ndarray) -> AnchorSpans:
        """Return the spans selected by ``mask``."""
        return AnchorSpans(*(column[mask] for column in self))


def find_anchor_spans(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> AnchorSpans:
    """Assign every window that fits within a document to exactly one span.

    A window's anchor is the start of its n-gram with the smallest hash, taking the rightmost on ties.
    About ``(window_size - ngram_size) / 2`` consecutive windows share an anchor.
    """
    anchors = np.empty(len(symbols), np.int32)
    n_candidates = window_size - ngram_size + 1
    for start in range(0, len(symbols) - window_size + 1, _WINDOWS_PER_CHUNK):
        sort_keys = (
            hash_ngrams(
                symbols[start : start + _WINDOWS_PER_CHUNK + window_size - 1],
                ngram_size,
            )
            | _POSITION_MASK
        )
        sort_keys -= np.arange(len(sort_keys), dtype=np.uint64)
        min_keys = _sliding_minima(sort_keys, n_candidates)
        anchors[start : start + len(min_keys)] = start + (~min_keys & _POSITION_MASK)

    n_partial_windows = np.minimum(np.diff(offsets), window_size - 1)
    anchors[ranges(offsets[1:] - n_partial_windows, n_partial_windows)] = -1
    boundaries = np.append(np.flatnonzero(is_run_start(anchors)), len(anchors))
    valid = np.flatnonzero(anchors[boundaries[:-1]] >= 0)
    return AnchorSpans(
        anchors[boundaries[valid]],
        boundaries[valid],
        boundaries[valid + 1] + window_size - 1,
    )


def prefix_hashes(
    symbols: np.ndarray, starts: np.ndarray, lengths: Sequence[int]
) -> np.ndarray:
    """Hash the n-grams beginning at ``starts``, returning one row per length. ``lengths`` must be ascending."""
    hash_state = np.ones(len(starts), np.uint64)
    hashes = []
    for length in range(1, lengths[-1] + 1):
        hash_state *= GOLDEN_RATIO_64
        hash_state += symbols[length - 1 :].take(starts)
        if length in lengths:
            hashes.append(mix64(hash_state))
    return np.stack(hashes)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
