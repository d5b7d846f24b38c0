"""Tests that winnowing matches a non-rolling reference and meets its detection guarantee."""

from functools import reduce
from random import Random

import pytest
from pyspark.sql.functions import (
    array_max,
    array_remove,
    lit,
    split,
    transform,
    xxhash64,
)

from riskloom.llm.fingerprints import (
    POSITION_BITS,
    fingerprint_documents,
    fingerprint_similarity,
    find_copied_passages,
    winnow,
)
from riskloom.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import as_rows, collect_column


def reference_winnow(word_hashes, gram, window):
    def hash_ngram(start):
        value = reduce(
            lambda acc, x: ((acc << 1 | acc >> 63) ^ x) % 2**64,
            word_hashes[start : start + gram],
            0,
        )
        return (value - 2**64 * (value >= 2**63)) >> POSITION_BITS << POSITION_BITS

    hashes = [
        hash_ngram(start)
        for start in range(max(len(word_hashes) - gram + 1, bool(word_hashes)))
    ]
    windows = [
        range(len(hashes))[i : i + window]
        for i in range(max(len(hashes) - window + 1, bool(word_hashes)))
    ]
    return [
        (hashes[i], i)
        for i in sorted(
            {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
        )
    ]


@pytest.mark.parametrize("gram, window", [(3, 6), (1, 1), (5, 4), (70, 2)])
def test_winnow_matches_reference_implementation(spark, gram, window):
    rng = Random(gram)
    texts = [
        generate_text(rng, size, vocab_size)
        for size in (*range(40), 300)
        for vocab_size in (1, 2, 999)
    ]
    word_hashes = transform(
        array_remove(split("text", " "), ""), lambda word: xxhash64(word)
    )
    for hashes, fingerprint in (
        documents(spark, texts)
        .select(word_hashes, winnow("text", gram, window))
        .collect()
    ):
        assert [tuple(entry) for entry in fingerprint] == reference_winnow(
            hashes, gram, window
        )


def test_locates_every_copied_passage_of_guaranteed_length(spark):
    rng = Random(4)
    source = generate_text(rng, 200, 10**9).split()
    partial_copies = [
        " ".join(["own"] * 3 + source[start : start + 8]) for start in range(193)
    ]
    matches = (
        find_copied_passages(documents(spark, [" ".join(source), *partial_copies]))
        .filter("source_id = 0")
        .collect()
    )
    assert {row.doc_id for row in matches} == set(range(1, 194))
    assert all(row.source_position - row.position == row.doc_id - 4 for row in matches)


def test_similarity_ignores_case_and_whitespace_and_decreases_with_edits(spark):
    rng = Random(9)
    prefix, suffix, other = (generate_text(rng, 2000) for _ in range(3))
    pairs = [
        (prefix, prefix.upper().replace(" ", "\n ")),
        (None, ""),
        (prefix, other),
        (prefix, None),
    ]
    pairs.append((f"{prefix} {suffix}", f"{prefix} {other}"))
    similarity = fingerprint_similarity(winnow("one"), winnow("other")).alias("near")
    actual = collect_column(
        create_local_dataframe(spark, pairs, "one string, other string").select(
            similarity
        ),
        "near",
    )
    assert actual == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.04)]


def test_fingerprints_edge_case_and_long_texts_without_python_udfs(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(Random(1), 300_000)]
    ).withColumn("fingerprint", lit(0))
    fingerprinted = fingerprint_documents(docs.repartition(2))
    last_positions = dict(
        as_rows(fingerprinted.select("doc_id", array_max("fingerprint.position")))
    )
    assert [last_positions[doc_id] for doc_id in range(4)] == [None, None, None, 0]
    assert last_positions[len(EDGE_CASE_TEXTS)] >= 300_000 - 8
    assert (
        fingerprinted.columns == docs.columns
        and fingerprint_documents(docs.limit(0)).isEmpty()
    )
    assert "Python" not in fingerprinted._jdf.queryExecution().executedPlan().toString()
