"""Test vectorized text operations against Python strings, and connected components against known labels."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import slice_by_size, hash_ngrams, merge_intervals
from riskloom.llm.components import connected_components
from riskloom.llm.text import Texts
from riskloom.runtime import create_local_dataframe
from tests.llm.support import maximal_runs, split_words

texts = st.lists(st.none() | st.text("aAbZé \n\t\x00\x1c", max_size=40), max_size=8)


@settings(deadline=None)
@given(texts)
def test_word_ids_and_hashes_uniquely_identify_words(strings):
    words = Texts.of(pa.array(["before", *strings], pa.string())[1:]).words()
    expected = [word.encode() for string in strings for word in split_words(string)]
    word_ids, vocabulary = words.numbered()
    assert vocabulary.to_arrow().take(word_ids).to_pylist() == expected
    assert np.diff(words.offsets).tolist() == [
        len(split_words(string)) for string in strings
    ]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(texts)
def test_only_ascii_letters_are_lowercased(strings):
    lowercased = Texts.of(pa.array(strings, pa.string())).ascii_lower().to_arrow()
    assert lowercased.to_pylist() == [
        (string or "").encode().lower() for string in strings
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_ngram_hashes_uniquely_identify_ngrams(symbols, length):
    ngrams = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    hashes = hash_ngrams(np.array(symbols, np.uint8), length)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merge_intervals_returns_maximal_covered_runs(intervals):
    starts, sizes = np.array(intervals, int).reshape(-1, 2).T
    covered = [
        any(start <= pos < start + size for start, size in intervals)
        for pos in range(50)
    ]
    assert list(zip(*merge_intervals(starts, starts + sizes))) == maximal_runs(covered)


def test_slice_by_size_isolates_oversized_items():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    path = Random(1).sample(range(200), 200)
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    cyclic_and_null_edges = [
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
        (3001, 3000),
        (4000, 4000),
        (None, 4001),
    ]
    edges = create_local_dataframe(
        spark,
        [*zip(path, path[1:]), *star_edges, *cyclic_and_null_edges],
        "a bigint, b bigint",
    )
    expected = {
        node: node // 1000 * 1000
        for node in [*path, *range(1000, 2000), 3000, 3001, 3002]
    }
    assert dict(connected_components(edges).collect()) == expected
    assert connected_components(edges.limit(0)).isEmpty()
