"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, greatest, lit

from riskloom.llm import near_duplicates, queries, queries_sql
from riskloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskloom.llm.shingles import ShingleSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, run_sql


def brute_force_groups(texts, shingle_size):
    def build_shingles(text):
        words = tuple(word.encode().lower() for word in split_words(text))
        return {
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles, labels = [build_shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 5 * len(shingles[i] & shingles[j]) >= 4 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def borderline_corpus():
    """Build a corpus of near-threshold clusters, a chain of small edits, templated texts and edge cases."""
    rng = Random(5)
    base = generate_text(rng, 120)
    template = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        base,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A  B",
        "b a",
        "É",
        "é",
        *chain,
        *[template] * 30,
    ]
    texts += [replace_random_words(rng, base, rng.randrange(1, 11)) for _ in range(120)]
    texts += [
        f"{template} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(80)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(shingle_words=2, tile_shingles=2000),
        SimilarityConfig(shingle_words=2, n_bands=12, band_width=1),
    ],
)
def test_groups_match_brute_force(spark, similarity):
    texts = borderline_corpus()
    groups = find_near_duplicate_groups(documents(spark, texts), similarity)
    assert_same_rows(groups, brute_force_groups(texts, similarity.shingle_words))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = Random(2)
    prefix = generate_text(rng, 150_000, 10**9)
    texts = ["a b c d", "a b c d e", "p q r", "p q r s", prefix, f"{prefix} x"]
    texts.append(f"{prefix} {generate_text(rng, 50_000, 10**9)}")
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert [row.component_id for row in sorted(groups.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_templated_pages_and_close_copies_skip_tiled_comparison(spark, monkeypatch):
    rng = Random(8)
    template = generate_text(rng, 85)
    original = generate_text(rng, 400)
    texts = [f"{template} {generate_text(rng, 15, 10**9)}" for _ in range(1000)]
    texts += [replace_random_words(rng, original, 1) for _ in range(1000)]
    monkeypatch.delattr(near_duplicates, "_links_between_tiles")
    assert (
        find_near_duplicate_groups(documents(spark, texts)).filter("kept").count()
        == 1001
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    ids = [4, 4, 4, 9, None, None, 6, 7]
    texts = ["same", "same", "other", "SAME", "same", "alone", None, None]
    docs = documents(spark, texts, ids).withColumns(
        {name: lit(1) for name in ("digest", "kept", "row")}
    )
    expected = [(4, "same"), (4, "other"), (None, "alone"), (6, None), (7, None)]
    assert_same_rows(drop_near_duplicates(docs), [(*row, 1, 1, 1) for row in expected])


def test_identical_rows_are_partially_aggregated_before_shuffle(spark, capsys):
    doc_id = greatest(col("id") - 997, lit(0))
    docs = spark.range(1000).select(
        doc_id.alias("doc_id"), (doc_id % 2).cast("string").alias("text")
    )
    deduplicated = drop_near_duplicates(docs)
    deduplicated.explain()
    plan_steps = re.findall(
        r"Exchange hashpartitioning|partial_first", capsys.readouterr().out
    )
    assert plan_steps == ["Exchange hashpartitioning", "partial_first"]
    assert_same_rows(deduplicated, [(0, "0"), (1, "1")])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [1, 5, 400])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    rng, texts = Random(size), []
    for _ in range(100):
        words = generate_words(rng, 3 * size, 10**12)
        texts += [" ".join(words[:-size]), " ".join(words[size:])]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(128)
    jaccard_estimates = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert (sketches < np.iinfo(np.uint64).max).all()
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.02)
    assert jaccard_estimates.std() < 1.2 * np.sqrt(1 / 3 * 2 / 3 / 128)


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.near_duplicates(spark, tables),
        run_sql(tables, queries_sql.NEAR_DUPLICATES),
    )
