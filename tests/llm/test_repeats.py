"""Test byte- and word-level passage deduplication against brute-force sliding-window references."""

import hashlib
import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, monotonically_increasing_id

from riskloom.llm import queries, queries_sql, repeats
from riskloom.llm.anchors import find_anchor_spans
from riskloom.llm.suffix_array import (
    ByteDedupConfig,
    remove_later_passages,
    build_suffix_array,
)
from riskloom.llm.suffix_tree import (
    Subtree,
    WordDedupConfig,
    drop_repeated_words,
    remove_repeated_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    maximal_runs,
    read_rows,
    split_words,
)
from tests.support import as_rows, assert_same_rows, run_sql

# Force many blocks, long prefixes and high-frequency anchors with only a few dozen texts.
SMALL_BLOCK_OPTIONS = {"block_bytes": 2000, "group_bits": 2}


def reference_byte_dedup(ids, texts, window):
    """Remove byte windows that occur in a document with a lower ID.

    Yield (remaining bytes, total byte count, removed byte count, removed spans) for each text.
    """
    rows = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in zip(ids, texts)
    ]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(rows):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_doc_id_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\x01" * window
        yield bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        ), len(data), sum(removal_mask), maximal_runs(removal_mask)


def reference_word_dedup(texts, window):
    """Remove every occurrence of word windows that repeat anywhere in the corpus.

    Yield (remaining words, total word count, removed word count, removed spans) for each text.
    """
    texts = [tuple(split_words(text)) for text in texts]
    counts = Counter(
        words[i : i + window] for words in texts for i in range(len(words) - window + 1)
    )
    for words in texts:
        removal_mask = bytearray(len(words))
        for start in range(len(words) - window + 1):
            if counts[words[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\x01" * window
        yield [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ], len(words), sum(removal_mask), maximal_runs(removal_mask)


def make_repetitive_corpus():
    """Return (ids, texts) with exact and near duplicates, a frequent passage, periodic texts and edge cases."""
    rng = Random(7)
    passage = generate_text(rng, 60)
    base = generate_text(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.replace(" ", " \n"),
        f"{base} {base}",
        "ab" * 400,
        "é " * 300,
        "ab" * 30,
    ]
    texts += [replace_random_words(rng, base, n_edits) for n_edits in (1, 2, 3, 5, 8)]
    texts += [
        f"{generate_text(rng, rng.randrange(40), 3)} {passage} {generate_text(rng, 9)}"
        for _ in range(25)
    ]
    texts += [
        generate_text(rng, 200, vocab_size)
        for vocab_size in (2, 2, 2, 3, 50, 10**5) * 3
    ]
    texts += [
        f"{generate_text(rng, 9, 3)} {passage[:70]} {generate_text(rng, 9, 3)}"
        for _ in range(300)
    ]
    for n_words in (34, 35, 36):
        shared = generate_text(rng, n_words)
        texts += [
            f"{generate_text(rng, 20)} {shared}",
            f"{shared} {generate_text(rng, 20)}",
        ]
    for n_bytes in (49, 50, 51):
        shared = generate_text(rng, 20)[:n_bytes]
        texts += [f"<{shared}>", f"[{shared}]", shared[:30], shared[30:]]
    ids = rng.sample(range(-50, 500), len(texts))
    duplicate_text = generate_text(rng, 50)
    return [*ids, 777, 777, None, None], [
        *texts,
        duplicate_text,
        duplicate_text,
        base,
        generate_text(rng, 40),
    ]


@pytest.mark.parametrize(
    "search",
    [
        ByteDedupConfig(),
        ByteDedupConfig(**SMALL_BLOCK_OPTIONS),
        ByteDedupConfig(window=1, group_bits=9),
    ],
)
def test_byte_dedup_removes_passages_seen_in_earlier_documents(spark, search):
    ids, texts = make_repetitive_corpus()
    result_rows = remove_later_passages(documents(spark, texts, ids), search).collect()
    actual = [(*row[:-1], [tuple(span) for span in row.removed]) for row in result_rows]
    expected = [
        (doc_id, *fields)
        for doc_id, fields in zip(ids, reference_byte_dedup(ids, texts, search.window))
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "search",
    [
        WordDedupConfig(),
        WordDedupConfig(**SMALL_BLOCK_OPTIONS),
        WordDedupConfig(window=8, group_bits=4),
        WordDedupConfig(window=1),
    ],
)
def test_word_dedup_removes_all_occurrences_of_repeated_passages(spark, search):
    ids, texts = make_repetitive_corpus()
    result_rows = remove_repeated_words(documents(spark, texts, ids), search).collect()
    actual = [
        (
            row[0],
            split_words(row.text),
            *row[2:4],
            [tuple(span) for span in row.removed],
        )
        for row in result_rows
    ]
    expected = [
        (doc_id, *fields)
        for doc_id, fields in zip(ids, reference_word_dedup(texts, search.window))
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "remove, search, brute_force",
    [
        (
            remove_later_passages,
            ByteDedupConfig(block_bytes=8000),
            lambda ids, texts: reference_byte_dedup(ids, texts, 50),
        ),
        (
            remove_repeated_words,
            WordDedupConfig(block_bytes=8000),
            lambda _, texts: reference_word_dedup(texts, 35),
        ),
    ],
)
def test_dedup_searches_only_two_rows_per_duplicate_group(
    spark, monkeypatch, remove, search, brute_force
):
    rng = Random(5)
    shared_text = generate_text(rng, 60)
    unshared_text = generate_text(rng, 60)
    duplicate_rows = [
        (5, shared_text),
        (5, unshared_text),
        (None, shared_text),
        (None, None),
        (None, ""),
        (6, "too short"),
    ]
    unique_rows = [
        (1, f"{generate_text(rng, 9)} {shared_text[:300]}"),
        (5, generate_text(rng, 60)),
        (9, f"x {shared_text}"),
    ]
    ids, texts = zip(*duplicate_rows * 40, *unique_rows)
    input_row_counts = []
    original_cut_in_blocks = repeats._cut_in_blocks

    def spy_cut_in_blocks(layout, df):
        input_row_counts.append(df.count())
        return original_cut_in_blocks(layout, df)

    monkeypatch.setattr(repeats, "_cut_in_blocks", spy_cut_in_blocks)
    docs = (
        documents(spark, texts, ids)
        .coalesce(1)
        .withColumn("identity", monotonically_increasing_id())
    )
    result_rows = (
        remove(docs, search)
        .select("identity", "doc_id", "n_removed", "removed")
        .collect()
    )
    expected = [
        (i, ids[i], *fields[2:]) for i, fields in enumerate(brute_force(ids, texts))
    ]
    assert_same_rows(
        [(*row[:-1], [tuple(span) for span in row.removed]) for row in result_rows],
        expected,
    )
    assert input_row_counts == [len(unique_rows) + 2 * len(duplicate_rows)]


def test_finds_duplicates_at_end_of_long_texts(spark):
    rng = Random(3)
    suffix = generate_text(rng, 40)
    docs = documents(
        spark, [suffix, f"{generate_text(rng, 300_000)} {suffix}", "la " * 100_000]
    )
    for deduplicate, n_removed in (remove_later_passages, [0, len(suffix), 0]), (
        remove_repeated_words,
        [40, 40, 100_000],
    ):
        assert sorted(as_rows(deduplicate(docs).select("doc_id", "n_removed"))) == list(
            enumerate(n_removed)
        )


def test_dedup_preserves_other_columns_and_remaining_whitespace(spark):
    texts = ["One\ttwo  a b c\nthree\n", "a b c", " left\r\nalone ", None]
    docs = documents(spark, texts).withColumns(
        {
            name: col("doc_id")
            for name in ("block", "row", "kept", "size", "a.b", "n_chars")
        }
    )
    deduplicated_df = drop_repeated_words(docs, WordDedupConfig(window=3), "n_chars")
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (0, "One\ttwo  three\n", *[0] * 5, 15),
        (2, texts[2], *[2] * 6),
        (3, None, *[3] * 6),
    ]
    assert_same_rows(deduplicated_df, expected)
    assert remove_later_passages(docs).columns.count("kept") == 1


@pytest.mark.parametrize("remove", [remove_later_passages, remove_repeated_words])
def test_dedup_handles_empty_input_and_null_text(spark, remove):
    assert remove(documents(spark, [])).isEmpty()
    assert as_rows(remove(documents(spark, [None])).select("n_removed")) == [(0,)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 2, 2, 3]), max_size=70), st.sampled_from([1, 10**7])
)
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def test_internal_nodes_match_suffix_branch_points():
    suffixes = np.array(
        [[1, 2, 3, -1], [4, 5, 6, -2], [1, 2, 7, -3], [1, 2, 3, -4], [4, 8, 6, -5]],
        np.int32,
    )
    tree = Subtree.build(suffixes)
    nodes = {
        depth: [
            sorted(tree.leaves[start : start + size])
            for start, size in zip(*tree.internal_nodes(depth))
        ]
        for depth in (1, 2, 3)
    }
    assert nodes == {1: [[1, 4]], 2: [[0, 2, 3]], 3: [[0, 3]]}


def test_equal_windows_have_equal_anchors_across_slices():
    symbols = np.random.default_rng(0).integers(0, 3, 40_000).astype(np.uint8)
    anchor_spans = find_anchor_spans(
        np.tile(symbols, 2), np.array([0, 40_000, 80_000]), 12, 4
    )
    anchor_offsets = [
        anchor - pos
        for anchor, start, stop in zip(*anchor_spans)
        for pos in range(start, stop - 11)
    ]
    assert (
        len(anchor_offsets) == 2 * 39_989
        and anchor_offsets[:39_989] == anchor_offsets[39_989:]
    )


def test_byte_dedup_query_matches_reference(spark, tables):
    ids, texts = zip(*[(row["doc_id"], row["text"]) for row in read_rows(tables)])
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (remaining_bytes, n_bytes, n_removed, spans) in zip(
            ids, reference_byte_dedup(ids, texts, 50)
        )
    ]
    assert_same_rows(queries.later_passages(spark, tables), expected)


def test_word_dedup_query_matches_sql(spark, tables):
    assert_same_rows(
        queries.repeated_words(spark, tables),
        run_sql(tables, queries_sql.REPEATED_WORDS),
    )
