"""Vectorized byte and word operations for Spark tasks, avoiding a Python object per text or word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import StructType

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_size,
    mix64,
    numbered,
    sizes_to_offsets,
    ranges,
)
from riskloom.runtime import ship_package, repartition_small_scan

# Bytes of text that a task processes at a time, and the fixed per-row overhead counted toward that limit.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def id_and_text() -> list[Column]:
    """Return the ``doc_id`` and ``text`` columns, cast to the types that tasks expect."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for row_slice in slice_by_size(sizes, chunk_bytes):
            # Workers are reused across tasks, and NumPy cannot use memory retained by Arrow's pool.
            pa.default_memory_pool().release_unused()
            yield batch[row_slice]


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to all documents in chunks of bounded text size."""
    ship_package(docs.sparkSession)
    return repartition_small_scan(docs).mapInArrow(
        lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` in a scalar Arrow UDF over a text column. Other columns stay in the JVM."""
    ship_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it twice when filtering on its result.
    text_udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda text: text_udf(make_valid_utf8(text.cast("string")))


@dataclass(frozen=True)
class Texts:
    """Byte strings stored contiguously in ``data``; string i spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the strings to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Copy the given spans of ``data``, which may overlap."""
        return Texts(
            self.data[ranges(starts, stops - starts)], sizes_to_offsets(stops - starts)
        )

    def without(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Remove the given spans, which must be sorted, disjoint and each contained in a single string."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        n_removed_before = sizes_to_offsets(stops - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - n_removed_before)

    def ascii_lower(self) -> Texts:
        """Convert ASCII letters to lowercase."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper * np.uint8(ord("a") - ord("A")), self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string."""
        return _hash_spans(self.data, self.offsets[:-1], self.offsets[1:])

    def words(self) -> Words:
        """Split on ASCII whitespace: spaces and the control characters from tab through carriage return."""
        return self.split(
            (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        )

    def split(self, word_mask: np.ndarray, breaks: np.ndarray | None = None) -> Words:
        """Tokenize into runs of bytes selected by ``word_mask``, also splitting at string ends and ``breaks``."""
        prev_in_word = np.append(False, word_mask)
        next_in_word = np.append(word_mask, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        if breaks is not None:
            is_boundary[breaks] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        stops = np.flatnonzero(is_boundary & prev_in_word)
        return Words(self.data, starts, stops, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word j is ``data[starts[j]:stops[j]]``; text i has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return _hash_spans(self.data, self.starts, self.stops)

    def numbered(self) -> tuple[np.ndarray, Texts]:
        """Dictionary-encode the words, returning the word IDs and the vocabulary."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        words_and_separators = Texts(self.data, boundaries).to_arrow()
        word_ids, vocabulary = numbered(
            words_and_separators.take(np.arange(0, len(words_and_separators), 2))
        )
        return word_ids, Texts.of(vocabulary)

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Extract the given word spans, normalizing the separator after each word to a single space."""
        word_indices = ranges(starts, stops - starts)
        padded = Texts(np.append(self.data, np.uint8(0)), self.offsets)
        delimited = padded.excerpts(
            self.starts[word_indices], self.stops[word_indices] + 1
        )
        delimited.data[delimited.offsets[1:] - 1] = ord(" ")
        return Texts(
            delimited.data, delimited.offsets[sizes_to_offsets(stops - starts)]
        )


def _hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks. Most words fit in the first chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = stops - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_starts = np.repeat(starts[long_spans], n_extra_chunks) + 8 * ranges(
        1, n_extra_chunks
    )
    chunk_hashes = hash_chunks(
        chunk_starts, np.repeat(stops[long_spans], n_extra_chunks) - chunk_starts
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes
