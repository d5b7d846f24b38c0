"""An inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries.

Blocks are fixed entry ranges shared by all terms (Dimopoulos, Nepomnyachiy and Suel, 2013).
Each query first sums its terms' block maxima to find the *live* blocks, the only ones that can contain a
match. WAND then advances one cursor per term through each live block, and scores an entry only if the
summed block maxima of the cursors positioned on it meet the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from riskloom.llm.arrays import (
    slice_by_size,
    list_sums,
    numbered,
    is_run_start,
    list_parent_indices,
    ranges,
    sorted_distinct,
)

_CURSORS_PER_BATCH = 1 << 19


class BlockMaxIndex:
    """Finds all entries whose integer impacts, summed over a query's distinct terms, meet ``threshold``."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: int,
        block_size: int = 8,
    ):
        """Build the index from postings, given as parallel arrays of term, zero-based entry id and impact."""
        self._vocabulary, terms = np.unique(terms, return_inverse=True)
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._postings = terms << 32 | self._entries
        self._threshold = threshold

        # A run is one term's postings within one block.
        keys = terms << 32 | self._entries // block_size
        run_starts = np.flatnonzero(is_run_start(keys))
        self._runs = keys[run_starts]
        self._run_offsets = np.append(run_starts, len(keys))
        self._run_maxima = np.maximum.reduceat(self._impacts, run_starts)

        # The most frequent terms occur in nearly every query and block. Use a fixed upper bound for their
        # contribution to each entry's score, so that the search for live blocks can skip them.
        self._allowance = threshold // 2
        is_rare = self._impact_with_commoner_terms(terms) > self._allowance
        rare_maxima = np.maximum.reduceat(self._impacts * is_rare, run_starts)
        self._rare_runs = self._runs[rare_maxima > 0]
        self._rare_maxima = rare_maxima[rare_maxima > 0]
        self._rare_offsets = np.searchsorted(
            self._rare_runs, np.arange(len(self._vocabulary) + 1) << 32
        )

    def search(
        self, terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return (query, entry, score) rows, where query i is ``terms[starts[i]:stops[i]]``."""
        term_ids = self._term_numbers(terms)
        in_vocab = np.flatnonzero(term_ids >= 0)
        starts = np.searchsorted(in_vocab, starts)
        stops = np.searchsorted(in_vocab, stops)
        pairs = sorted_distinct(
            list_parent_indices(stops - starts) << 32
            | term_ids[in_vocab][ranges(starts, stops - starts)]
        )
        term_ids = pairs & 0xFFFFFFFF
        offsets = np.searchsorted(pairs, np.arange(len(starts) + 1) << 32)

        results = [np.zeros((0, 3), np.int64)]
        n_runs = list_sums(
            self._rare_offsets[term_ids + 1] - self._rare_offsets[term_ids], offsets
        )
        for query_slice in slice_by_size(n_runs, _CURSORS_PER_BATCH):
            queries, blocks = self._live_blocks(
                pairs[offsets[query_slice.start] : offsets[query_slice.stop]]
            )
            sizes = offsets[queries + 1] - offsets[queries]
            for batch in slice_by_size(sizes, _CURSORS_PER_BATCH):
                search_ids = list_parent_indices(sizes[batch])
                run_keys = (
                    term_ids[ranges(offsets[queries[batch]], sizes[batch])] << 32
                    | blocks[batch][search_ids]
                )
                for matched_ids, entries, scores in self._wand(search_ids, run_keys):
                    results.append(
                        np.column_stack([queries[batch][matched_ids], entries, scores])
                    )
        return np.concatenate(results)

    def _impact_with_commoner_terms(self, terms: np.ndarray) -> np.ndarray:
        order = np.lexsort((-np.bincount(terms)[terms], self._entries))
        totals = np.empty_like(self._impacts)
        totals[order] = _segmented_cumsum(
            self._impacts[order], is_run_start(self._entries[order])
        )
        return totals

    def _term_numbers(self, terms: np.ndarray) -> np.ndarray:
        term_idx, unique_terms = numbered(terms)
        return _find_sorted_indices(self._vocabulary, unique_terms.to_numpy())[term_idx]

    def _live_blocks(
        self, query_term_pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        queries = query_term_pairs >> 32
        terms = query_term_pairs & 0xFFFFFFFF
        sizes = self._rare_offsets[terms + 1] - self._rare_offsets[terms]
        runs = ranges(self._rare_offsets[terms], sizes)
        query_blocks = (
            np.repeat(queries, sizes) << 32 | self._rare_runs[runs] & 0xFFFFFFFF
        )
        query_blocks, inverse = np.unique(query_blocks, return_inverse=True)
        live = query_blocks[
            np.bincount(inverse, self._rare_maxima[runs]) + self._allowance
            >= self._threshold
        ]
        return live >> 32, live & 0xFFFFFFFF

    def _wand(
        self, search_ids: np.ndarray, run_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND for all (query, block) searches, advancing each by one pivot per iteration."""
        runs = _find_sorted_indices(self._runs, run_keys)
        search_ids = search_ids[runs >= 0]
        runs = runs[runs >= 0]
        cursors = self._run_offsets[runs]
        end_sentinel = 0xFFFFFFFF
        while len(cursors):
            order = np.argsort(search_ids << 32 | self._entries[cursors])
            runs, cursors = runs[order], cursors[order]
            entries = self._entries[cursors]
            is_group_start = is_run_start(search_ids)
            group_starts = np.flatnonzero(is_group_start)
            group_idx = np.cumsum(is_group_start) - 1

            meets_threshold = (
                _segmented_cumsum(self._run_maxima[runs], is_group_start)
                >= self._threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries, end_sentinel), group_starts
            )
            is_aligned = entries[group_starts] == pivots
            to_advance = np.flatnonzero(entries < (pivots + is_aligned)[group_idx])
            scored = to_advance[is_aligned[group_idx[to_advance]]]
            scores = np.bincount(
                group_idx[scored], self._impacts[cursors[scored]], len(group_starts)
            ).astype(np.int64)
            is_match = scores >= self._threshold
            yield search_ids[group_starts[is_match]], pivots[is_match], scores[is_match]

            targets = (
                self._runs[runs[to_advance]] >> 32 << 32
                | (pivots + is_aligned)[group_idx[to_advance]]
            )
            cursors[to_advance] = np.searchsorted(self._postings, targets)
            is_active = cursors < self._run_offsets[runs + 1]
            search_ids = search_ids[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]


def _find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def _segmented_cumsum(values: np.ndarray, is_segment_start: np.ndarray) -> np.ndarray:
    """Return cumulative sums of non-negative values, resetting wherever ``is_segment_start`` is true."""
    totals = np.cumsum(values)
    return totals - np.maximum.accumulate((totals - values) * is_segment_start)
