"""Vectorised NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_ngrams(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` tokens in a logarithmic number of passes."""
    hashes, span = tokens.astype(np.uint64), 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = (
            hashes[:-step] * np.uint64(pow(int(GOLDEN_RATIO_64), span, 1 << 64))
            + hashes[step:]
        )
        span += step
    return mix64(hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def list_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each list."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. An empty list sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than hash-based ``np.unique`` on large arrays."""
    values = np.sort(values)
    return values[is_run_start(values)]


def numbered(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance, returning the indices and the dictionary."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column. Null lists are treated as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), sizes_to_offsets(sizes)
