"""Bin packing of documents into fixed-capacity training sequences, splitting only oversized documents.

At most two pieces longer than a third of the capacity fit in one sequence, so these are paired greedily:
the longest remaining piece is matched with the longest one that still fits. The smaller pieces are then
placed using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram whose size is
bounded by the capacity regardless of corpus size. The result is the same as packing pieces one by one.
Each piece is mapped to its placement by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from riskloom.functions.columns import integer_divide
from riskloom.llm.arrays import list_parent_indices, ranges
from riskloom.llm.text import id_and_text, map_chunks
from riskloom.llm.tokenizing import (
    ENCODING_CHUNK_BYTES,
    serialize_token_ids,
    load_encoder,
)
from riskloom.operators.joins import join_group_stats
from riskloom.operators.ordering import with_positions
from riskloom.runtime import create_local_dataframe, materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """Assignment of equal-length pieces to consecutive sequences, ``per_sequence`` in each from ``first_offset``."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (binary, little-endian uint32). A null or empty text yields only ``end_id``. Each row is treated
    as a separate document regardless of its id, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    process_chunk = partial(_tokenize_and_split_chunk, tokenizer_path, end_id, capacity)
    return map_chunks(
        docs.select(*id_and_text()), process_chunk, _PIECES_SCHEMA, ENCODING_CHUNK_BYTES
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, with no gaps between pieces.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Equal-length pieces are placed
    in ``doc_id``, ``piece`` order, and duplicate rows each get their own position. Existing ``sequence_id``
    and ``offset`` columns are replaced; all other columns are preserved.
    """
    rows = pieces.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id().alias("serial")
    rows = materialize(
        rows.select(row_id, "length", "doc_id", "piece", struct("*").alias("row"))
    )
    histogram = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_dataframe(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )

    # Rank only the keys, so the token ids are shuffled just once, in the final join.
    ranked = with_positions(rows.drop("row"), ["length"], ["doc_id", "piece", "serial"])
    rank = col("position") - col("first_rank")
    assignments = (
        join_group_stats(ranked, plan, ["length"])
        .filter((rank >= 0) & (rank < col("n_pieces")))
        .select(
            "serial",
            (col("first_sequence") + integer_divide(rank, col("per_sequence"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + rank % col("per_sequence") * col("length")).alias(
                "offset"
            ),
        )
    )
    return rows.join(assignments, "serial").select("row.*", "sequence_id", "offset")


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        placed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all pieces from a histogram of their lengths."""
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    packer = _Packer(histogram, capacity)
    packer.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        packer.best_fit(length)
    return packer.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


class _Packer:
    """Bin packer that fills a whole run of sequences with equal remaining capacity in one step."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._gaps: list[_SequenceRun] = []
        self._n_sequences = 0

    def match(self, lengths: list[int]) -> None:
        """Greedily pair large pieces, placing unmatched ones alone. ``lengths`` must be sorted ascending."""
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (self._left[longest] == 1)
            n_fitting = bisect_right(lengths, self._capacity - longest, hi=n_candidates)
            pair = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            run = self._open(
                min(self._left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                run = self._put(length, 1, run)
                if not self._left[length]:
                    lengths.remove(length)
            self._keep(run)

    def best_fit(self, length: int) -> None:
        """Place all pieces of the given length using best fit.

        A sequence remains the best fit until it runs out of space, so pieces can be placed in bulk.
        """
        while n_remaining := self._left[length]:
            best_index = bisect_left(self._gaps, (length,))
            if best_index < len(self._gaps):
                free_space, first_sequence, count = self._gaps.pop(best_index)
            else:
                free_space, first_sequence, count = self._open(
                    max(1, n_remaining // (self._capacity // length))
                )
            per_sequence = min(n_remaining, free_space // length)
            n_filled = min(count, n_remaining // per_sequence)
            self._keep(
                self._put(
                    length,
                    per_sequence,
                    _SequenceRun(free_space, first_sequence, n_filled),
                )
            )
            self._keep(
                _SequenceRun(free_space, first_sequence + n_filled, count - n_filled)
            )

    def _open(self, count: int) -> _SequenceRun:
        self._n_sequences += count
        return _SequenceRun(self._capacity, self._n_sequences - count, count)

    def _put(self, length: int, per_sequence: int, run: _SequenceRun) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        n_pieces = per_sequence * run.count
        offset = self._capacity - run.room
        self.placements.append(
            Placement(length, rank, n_pieces, run.first, per_sequence, offset)
        )
        self._left[length] -= n_pieces
        return run._replace(room=run.room - per_sequence * length)

    def _keep(self, run: _SequenceRun) -> None:
        if run.room and run.count:
            insort(self._gaps, run)


def _tokenize_and_split_chunk(
    tokenizer_path: str, end_id: int, capacity: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    tokens = load_encoder(tokenizer_path).encode(chunk["text"]).ended_by(end_id)
    n_pieces = -(-np.diff(tokens.offsets) // capacity)
    doc_indices = list_parent_indices(n_pieces)
    piece_indices = ranges(0, n_pieces)
    piece_offsets = np.append(
        tokens.offsets[doc_indices] + piece_indices * capacity, len(tokens.ids)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": serialize_token_ids(tokens.ids, piece_offsets),
        }
    )
