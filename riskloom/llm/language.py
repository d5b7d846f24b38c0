"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram *binds* its letters: their vectors are
rotated by position and multiplied element-wise. A text's profile *bundles* its trigrams by summing them,
and a language's prototype bundles all of its texts. The predicted language is the one whose prototype
has the highest cosine similarity to the profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, posexplode, struct

from riskloom.functions.columns import named
from riskloom.llm.arrays import mix64, numbered, sizes_to_offsets
from riskloom.llm.text import iter_chunks, make_text_udf
from riskloom.runtime import ship_package, repartition_small_scan

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_SIGNS_PER_CHUNK = 1 << 20
_TRIGRAMS_PER_CHUNK = 4096


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language of each text and its cosine similarity."""
        profiles = sum_trigram_vectors(
            texts, np.arange(len(texts)), self.prototypes.shape[1]
        )
        scores = np.zeros(len(texts))
        nearest = np.full(len(texts), len(self.languages))
        if self.languages:
            similarities = np.round(
                _normalise_rows(profiles) @ _normalise_rows(self.prototypes).T, 9
            )
            scores = similarities.max(axis=1).clip(0, 1)
            nearest = np.where(
                profiles.any(axis=1), similarities.argmax(axis=1), nearest
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(nearest)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_profiles(
    docs: DataFrame,
    label_col: str = "lang",
    dimensions: int = 2048,
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one prototype per language by summing the trigram vectors of its labelled texts.

    Rows with a null label or no letters are ignored, and duplicate rows count each time. The sums are
    integers, so they do not depend on partitioning. Each task emits one vector per language.
    More than ``max_languages`` distinct labels raise an error, as the column is unlikely to hold languages.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")
    ship_package(docs.sparkSession)
    labelled = docs.select(
        named(label_col).cast("string").alias("lang"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    ).dropna()
    sums = (
        repartition_small_scan(labelled)
        .mapInArrow(
            partial(_sum_by_language, dimensions, max_languages),
            "lang string, sums array<bigint>",
        )
        .select("lang", posexplode("sums").alias("axis", "part"))
        .groupBy("lang", "axis")
        .agg(F.sum("part").alias("total"))
        .limit(max_languages * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("axis", "ascending")])
    )
    if len(sums) > max_languages * dimensions:
        raise ValueError(f"{label_col} has more than {max_languages} values")
    languages = tuple(sums["lang"].unique().to_pylist())
    return LanguageProfiles(
        languages, sums["total"].to_numpy().reshape(-1, dimensions).astype(float)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, a cosine similarity from 0 to 1, based only on each row's full text.

    A null text or one without letters gets ``und`` with score 0, as does every text if ``profiles`` is
    empty. Ties are broken alphabetically. Existing columns with these names are replaced.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_profiles.value.guess(texts),
        "lang_pred string, score double",
    )
    rows = repartition_small_scan(docs.drop("lang_pred", "score"))
    predictions = rows.select(
        struct("*").alias("row"), predict_udf(col("text")).alias("guess")
    )
    return predictions.select("row.*", "guess.*")


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    min_letters: int = 20,
) -> DataFrame:
    """Return the rows whose text matches a known language, unchanged. Texts without letters are always dropped.

    Unrelated profiles have a cosine similarity within about ``1 / sqrt(dimensions)`` of 0, so the default
    ``min_score`` rejects matches that are barely above chance. The threshold is skipped for texts with fewer
    than ``min_letters`` letters, which are too short to score reliably, and when ``profiles`` is empty.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_short = ~col("text").rlike(rf"^(?:\P{{L}}*+\p{{L}}){{{min_letters}}}")
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text", is_short.alias("short")), profiles
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (
        (col("score") >= min_score) | col("short")
    )
    return predictions.filter(is_known).select("row.*")


def sum_trigram_vectors(
    texts: pa.Array, groups: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors for each group of texts. Trigrams are deduplicated before binding."""
    sums = np.zeros((groups.max() + 1, dimensions))
    for trigrams, trigram_groups in _extract_trigrams(texts, groups):
        trigram_ids, vocabulary = numbered(trigrams)
        for start in range(0, len(vocabulary), _TRIGRAMS_PER_CHUNK):
            vectors = _bind_trigrams(
                vocabulary[start : start + _TRIGRAMS_PER_CHUNK].to_numpy(), dimensions
            )
            in_chunk = (trigram_ids >= start) & (trigram_ids < start + len(vectors))
            flat_indices = (trigram_groups * len(vectors) + trigram_ids - start)[
                in_chunk
            ]
            counts = np.bincount(
                flat_indices, minlength=len(sums) * len(vectors)
            ).reshape(len(sums), -1)
            sums += counts.astype(np.float32) @ vectors
    return sums


def packed_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Hash code points to bit-packed random vectors, where a set bit means -1. Hashing supports any script."""
    n_words = dimensions // 64
    return mix64(code_points[:, None] * n_words + np.arange(n_words)).view(np.uint8)


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each trigram's letter vectors. On packed bits, permutation is a one-byte rotation and the product is XOR."""
    bits = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for shift in range(3):
        letters = (trigrams >> shift * _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS)
        bits ^= np.roll(packed_letter_vectors(letters, dimensions), shift, axis=1)
    return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)


def _extract_trigrams(
    texts: pa.Array, groups: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the lower-case trigram centred on each letter, with its text's group. Non-letters become spaces."""
    strings = texts.fill_null("").to_pylist()
    joined = " ".join(["", *strings, ""])
    offsets = sizes_to_offsets([len(string) + 1 for string in strings])
    for start in range(0, offsets[-1], _SIGNS_PER_CHUNK):
        code_points = np.frombuffer(
            joined[start : start + _SIGNS_PER_CHUNK + 2].encode("utf-32-le"), np.uint32
        )
        charset = np.flatnonzero(np.bincount(code_points))
        lookup = np.zeros(charset[-1] + 1, np.int64)
        lookup[charset] = [
            ord(char.lower()[0]) if char.isalpha() else _SPACE_CODE_POINT
            for char in map(chr, charset)
        ]
        letters = lookup[code_points]
        trigrams = (
            letters[:-2] << 2 * _CODE_POINT_BITS
            | letters[1:-1] << _CODE_POINT_BITS
            | letters[2:]
        )
        centres = np.flatnonzero(letters[1:-1] != _SPACE_CODE_POINT)
        yield trigrams[centres], np.repeat(
            groups, np.diff(offsets.clip(start, start + _SIGNS_PER_CHUNK))
        )[centres]


def _sum_by_language(
    dimensions: int, max_languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for chunk in iter_chunks(batches):
        groups, languages = numbered(chunk["lang"])
        for language, sums in zip(
            languages.to_pylist(),
            sum_trigram_vectors(chunk["text"], groups, dimensions),
        ):
            totals[language] += sums.astype(np.int64)
        if len(totals) > max_languages:
            raise ValueError(f"there are more than {max_languages} labels")
    for language, sums in totals.items():
        if sums.any():
            yield pa.record_batch({"lang": [language], "sums": [sums]})


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
