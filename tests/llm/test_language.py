"""Tests for language profile construction and prediction accuracy on held-out documents."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from riskloom.llm import queries
from riskloom.llm.language import (
    sum_trigram_vectors,
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
    packed_letter_vectors,
)
from riskloom.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_rows
from tests.support import assert_same_rows

# Synthetic sentences.
SAMPLES = [
    ("en", "the weather is fine and the children are in the garden"),
    ("de", "das Wetter ist schön und die Kinder sind im Garten"),
    (None, "sans étiquette"),
    ("xx", "1234"),
    ("yy", None),
]


@pytest.fixture(scope="module")
def samples(spark):
    return create_local_dataframe(spark, SAMPLES, "lang string, text string")


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def encode_char(char, shift):
        return np.roll(
            1
            - 2
            * np.unpackbits(packed_letter_vectors(np.array([ord(char)]), 128)).astype(
                int
            ),
            8 * shift,
        )

    def build_profile(text):
        chars = (
            " "
            + "".join(char.lower() if char.isalpha() else " " for char in text or "")
            + " "
        )
        trigrams = [
            trigram for trigram in zip(chars, chars[1:], chars[2:]) if trigram[1] != " "
        ]
        return sum(
            (
                encode_char(a, 2) * encode_char(b, 1) * encode_char(c, 0)
                for a, b, c in trigrams
            ),
            np.zeros(128),
        )

    many_trigrams = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x4F00, 6000))
    )
    texts = [*EDGE_CASE_TEXTS, "The theme, THE end", many_trigrams]
    assert np.array_equal(
        sum_trigram_vectors(pa.array(texts), np.arange(len(texts)), 128),
        [build_profile(text) for text in texts],
    )


def test_identify_languages_uses_full_text_and_overwrites_only_output_columns(
    spark, samples
):
    profiles = fit_language_profiles(samples)
    texts = [
        None,
        "",
        "12 !",
        "the children",
        "the garden " * 20_000 + "die Kinder sind schön " * 200_000,
    ]
    docs = documents(spark, texts).withColumns(
        {"score": lit("old"), "guess": lit(1), "row": lit(2)}
    )
    predictions = sorted(identify_languages(docs, profiles).drop("text").collect())
    assert profiles.languages == ("de", "en")
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "en", "de"]
    assert all(
        (row.score > 0) == (row.lang_pred != "und") and (row.guess, row.row) == (1, 2)
        for row in predictions
    )


def test_ties_break_alphabetically_and_profiles_are_independent_of_partitioning(spark):
    tied_samples = create_local_dataframe(
        spark,
        [("b", "same words"), ("a", "same words")] * 9,
        "lang string, text string",
    )
    profiles = fit_language_profiles(tied_samples)
    assert np.array_equal(
        profiles.prototypes,
        fit_language_profiles(tied_samples.repartition(11)).prototypes,
    )
    assert set(
        identify_languages(tied_samples, profiles)
        .select("lang_pred", "score")
        .collect()
    ) == {("a", 1.0)}


def test_filter_rejects_unknown_scripts_and_texts_without_letters(spark, samples):
    docs = documents(
        spark, ["the garden is fine", "Ok.", "погода сегодня очень хорошая", "42", None]
    )
    assert_same_rows(
        filter_known_languages(docs, fit_language_profiles(samples)), docs.limit(2)
    )
    empty_profiles = fit_language_profiles(samples.limit(0))
    assert_same_rows(filter_known_languages(docs, empty_profiles), docs.limit(3))
    assert set(
        identify_languages(docs, empty_profiles).select("lang_pred", "score").collect()
    ) == {("und", 0)}
    assert identify_languages(docs.limit(0), empty_profiles).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark, tables):
    docs_by_id = {row["doc_id"]: row for row in read_rows(tables)}
    predictions = queries.predicted_languages(spark, tables).collect()
    assert len(predictions) == len(docs_by_id)
    for row in predictions:
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred == "und") == (
            not re.search(r"[^\W\d_]", docs_by_id[row.doc_id]["text"] or "")
        )
    eval_rows = [
        row
        for row in predictions
        if row.held_out and docs_by_id[row.doc_id]["lang"] and row.lang_pred != "und"
    ]
    assert (
        np.mean([row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in eval_rows])
        > 0.97
    )
