"""Tests that WAND retrieval matches exhaustive scoring and that leaks are detected at any offset."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskloom.llm import queries
from riskloom.llm.decontamination import (
    DecontaminationConfig,
    drop_leaks,
    find_leaks,
    split_items,
)
from riskloom.llm.wand import BlockMaxIndex
from riskloom.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
)
from tests.support import as_rows, assert_same_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [1, 60, 150, 300])
@pytest.mark.parametrize("block_size", [1, 8, 64])
def test_wand_matches_exhaustive_scoring(threshold, block_size):
    rng = np.random.default_rng(threshold)
    has_term = rng.random((300, 80)) < 2 / np.arange(2, 82)
    impacts = has_term * rng.integers(1, 50, has_term.shape)
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(
        terms, entries, impacts[entries, terms], threshold, block_size
    )

    words = rng.zipf(1.3, 3000) % 100
    starts = np.arange(0, 2900, 20)
    stops = starts + rng.integers(0, 90, len(starts))
    scores = np.array(
        [
            impacts @ np.isin(np.arange(80), words[start:stop])
            for start, stop in zip(starts, stops)
        ]
    )
    expected = [
        [query, entry, scores[query, entry]]
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert expected and sorted(index.search(words, starts, stops).tolist()) == expected


def test_score_is_bm25_normalised_by_full_item_score(spark):
    texts = ["a b c d e f g h a a", "a b x y", "a z"]
    items = create_local_dataframe(
        spark,
        [(item_id, text, None) for item_id, text in enumerate(texts)],
        ITEMS_SCHEMA,
    )
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    weights = {
        word: math.log(1 + (3 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
        * term_freq
        * 2.2
        / (term_freq + 1.2 * (0.25 + 0.75 * 10 / (16 / 3)))
        for word, term_freq in Counter(texts[0].split()).items()
    }
    (leak,) = find_leaks(documents(spark, ["a b c d e f g"]), items).collect()
    assert leak.score == pytest.approx(
        1 - weights["h"] / sum(weights.values()), abs=1e-5
    )
    assert (leak.question_overlap, leak.answer_overlap, leak.leaked) == (
        0.7,
        None,
        "item",
    )


@pytest.mark.parametrize(
    "rules", [DecontaminationConfig(), DecontaminationConfig(shard_words=500)]
)
def test_find_leaks_flags_only_contaminated_documents(spark, rules):
    rng = Random(1)
    items = [
        (item_id, generate_text(rng, 30), generate_text(rng, 3))
        for item_id in range(20)
    ]
    items += [(20, generate_text(rng, 500), "yes"), (21, "漢字の問題は何ですか", None)]
    items += [(22, None, None), (23, "?!", "")]
    question, answer = items[3][1:]
    contaminated = [
        (f"{question} {answer}", 3, "item"),
        (f"“{question.upper().replace(' ', ',\n')}”? — {answer}.", 3, "item"),
        (f"{replace_random_words(rng, question, 2)} {answer}", 3, "item"),
        (question, 3, "question"),
        (f"{question} {generate_text(rng, 600)} {answer}", 3, "question"),
        (f"{items[20][1]} yes", 20, "item"),
        ("前文漢字の問題は何ですか後文", 21, "item"),
        (f"{generate_text(rng, 200_000)} {question} {answer}", 3, "item"),
        *[
            (f"{generate_text(rng, offset)} {question} {answer}", 3, "item")
            for offset in range(0, 140, 7)
        ],
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        answer,
        " ".join(sorted(question.split())),
        generate_text(rng, 5000),
    ]
    docs = documents(
        spark, [f"{text} {generate_text(rng, 70)}" for text, *_ in contaminated] + clean
    )
    leaks = find_leaks(
        docs, create_local_dataframe(spark, items + items[:5], ITEMS_SCHEMA), rules
    )
    expected = [
        (doc_id, item_id, leak_type)
        for doc_id, (_, item_id, leak_type) in enumerate(contaminated)
    ]
    assert_same_rows(leaks.select("doc_id", "item_id", "leaked"), expected)


def test_drop_leaks_preserves_clean_rows_and_extra_columns(spark):
    leak = "which river flows through the made up town"
    docs = documents(
        spark, [leak, leak, "clean", "clean", None], [1, 1, 2, 2, None]
    ).withColumn("row", lit(0))
    items = create_local_dataframe(spark, [(None, leak, None)], ITEMS_SCHEMA)
    assert_same_rows(
        drop_leaks(docs, items), [(2, "clean", 0), (2, "clean", 0), (None, None, 0)]
    )
    assert_same_rows(drop_leaks(docs, items.limit(0)), docs)
    assert drop_leaks(docs.limit(0), items).isEmpty()


def test_drop_leaks_keeps_clean_row_sharing_id_with_contaminated_row(spark):
    leak = "which river flows through the made up town"
    docs = documents(
        spark, [leak, "clean", leak, "clean", None], [1, 1, None, None, None]
    )
    clean_docs = drop_leaks(
        docs, create_local_dataframe(spark, [(0, leak, None)], ITEMS_SCHEMA)
    )
    assert_same_rows(clean_docs, [(1, "clean"), (None, "clean"), (None, None)])


def test_items_are_split_after_the_question_or_in_half(spark):
    items = create_local_dataframe(
        spark,
        enumerate(["Who? Why? Because", "a b\nc", "", None]),
        "item_id int, text string",
    )
    expected = [
        (0, "Who? Why?", " Because"),
        (1, "a b", "c"),
        (2, "", ""),
        (3, None, None),
    ]
    assert_same_rows(split_items(items), expected)


def test_query_finds_all_verbatim_items_and_no_unrelated_matches(spark, tables):
    texts = {row["doc_id"]: row["text"] or "" for row in read_rows(tables)}
    items = {row["item_id"]: row["text"] for row in read_rows(tables, "benchmark")}
    actual = set(
        as_rows(queries.benchmark_leaks(spark, tables).select("doc_id", "item_id"))
    )
    verbatim = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert verbatim and verbatim <= actual
    for doc_id, item_id in actual - verbatim:
        assert any(
            items[item_id][start : start + 40] in texts[doc_id]
            for start in range(len(items[item_id]) - 39)
        )
