"""Word shingle sets and fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    numbered,
    list_parent_indices,
    ranges,
    sorted_distinct,
)
from riskloom.llm.text import Texts

# A sketch value stores the pass index in its high bits, followed by this many random bits.
_RANDOM_BITS = 40
_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles per text. The set for text i is ``members[offsets[i]:offsets[i + 1]]``.

    Members are collision-free shingle IDs, comparable only within one batch of texts. ``hashes`` maps
    each ID to a hash that is stable across tasks.
    """

    members: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, length: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``length`` words. Shorter texts get one shingle, blank texts none."""
        words = Texts.of(texts).ascii_lower().words()
        word_ids, vocabulary = words.numbered()
        word_hashes = np.append(vocabulary.hashes(), np.uint64(0))
        pad_id = len(word_hashes) - 1
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - length + 1, n_words > 0)
        starts = ranges(words.offsets[:-1], counts)
        text_indices = list_parent_indices(counts)
        ends = words.offsets[1:][text_indices]

        shingle_ids = word_ids[starts]
        hashes = word_hashes
        for step in range(1, length):
            next_word_ids = np.where(
                starts + step < ends, word_ids.take(starts + step, mode="clip"), pad_id
            )
            shingle_ids, distinct_pairs = numbered(
                shingle_ids * len(word_hashes) + next_word_ids
            )
            prefix_ids, last_word_ids = np.divmod(
                distinct_pairs.to_numpy(), len(word_hashes)
            )
            hashes = mix64(
                hashes[prefix_ids] * GOLDEN_RATIO_64 + word_hashes[last_word_ids]
            )

        memberships = sorted_distinct(text_indices << 32 | shingle_ids)
        offsets = np.searchsorted(memberships, np.arange(len(counts) + 1) << 32)
        return cls(memberships & 0xFFFFFFFF, offsets, hashes)

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.offsets)

    def members_of(self, text_indices: np.ndarray) -> np.ndarray:
        """Return the concatenated shingle IDs of the given texts."""
        return self.members[
            ranges(
                self.offsets[text_indices],
                self.offsets[text_indices + 1] - self.offsets[text_indices],
            )
        ]

    def sketches(self, n_bins: int) -> np.ndarray:
        """Compute one sketch per set. Two sketches match in a bin with probability equal to the Jaccard similarity.

        Each of the first ``n_bins`` passes hashes every shingle into a random bin. Pass ``n_bins + b`` hashes
        into bin b, so a non-empty set fills every bin. A bin keeps the minimum hash from the earliest pass
        that reached it, so a set can stop early once all its bins are filled. This takes
        O(size + n_bins log n_bins) hashes, and the match rate satisfies Chernoff bounds even for tiny sets.
        """
        sizes = self.sizes
        sketches = np.full((len(sizes), n_bins), _EMPTY)
        unfilled = np.flatnonzero(sizes)
        for pass_index, salt in enumerate(mix64(np.arange(1, 2 * n_bins + 1))):
            if not len(unfilled):
                break
            salted_hashes = mix64(self.hashes[self.members_of(unfilled)] ^ salt)
            random_bins = (
                (salted_hashes >> _RANDOM_BITS) * n_bins >> 64 - _RANDOM_BITS
            ).astype(np.int64)
            bins = random_bins if pass_index < n_bins else pass_index - n_bins
            values = (
                salted_hashes & (1 << _RANDOM_BITS) - 1 | pass_index << _RANDOM_BITS
            )
            np.minimum.at(
                sketches.ravel(),
                np.repeat(unfilled * n_bins, sizes[unfilled]) + bins,
                values,
            )
            unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY]
        return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into LSH bands and hash each band together with its index."""
    keys = mix64(np.arange(1, n_bands + 1))
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys + values)
    return keys.view(np.int64)
