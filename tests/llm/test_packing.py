"""Test that packing matches a sequential reference implementation and preserves every token."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskloom.llm import queries
from riskloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packing,
)
from riskloom.llm.queries import WORD_TOKENIZER
from riskloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    encode,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows


def reference_sequence_lengths(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidates := [
            length
            for length in large_lengths
            if sequence_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            sequence_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if eligible_lengths := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(eligible_lengths))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def contiguous_sequence_lengths(placements):
    """Assert that (sequence_id, offset, length) placements are contiguous and return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*encode(WORD_TOKENIZER, text).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=90)
        )
    )
)
def test_plan_pairs_large_pieces_then_uses_best_fit(case):
    capacity, lengths = case
    plan = plan_packing(Counter(lengths), capacity)
    placements = [
        (
            first_sequence_id + n // per_sequence,
            offset + n % per_sequence * length,
            length,
        )
        for length, _, n_pieces, first_sequence_id, per_sequence, offset in plan
        for n in range(n_pieces)
    ]
    assert contiguous_sequence_lengths(placements) == reference_sequence_lengths(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = Random(0)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )
    with pytest.raises(ValueError):
        plan_packing({2049: 1}, 2048)


def test_packing_preserves_all_pieces_of_edge_case_and_duplicate_rows(
    spark, many_slices
):
    rng = Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 5000),
        *(generate_text(rng, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(900, "said again")] * 100]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    pieces = tokenize_and_split(
        docs.withColumn("length", lit(-1)),
        resolve_tokenizer_path(WORD_TOKENIZER),
        0,
        64,
    )
    packed_df = pack_pieces(
        pieces.withColumns({"position": lit(7), "offset": lit(-1)}), 64
    )
    actual = packed_df.collect()
    expected = list(expected_pieces(rows, 64))
    assert_same_rows([row[:6] for row in actual], [(*piece, 7) for piece in expected])
    sequence_lengths = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert sequence_lengths == reference_sequence_lengths(
        [piece[3] for piece in expected], 64
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )
    assert pack_pieces(pieces.limit(0)).isEmpty()


def test_stored_documents_are_packed_efficiently(spark, tables):
    actual = queries.packed_pieces(spark, tables).collect()
    pieces = expected_pieces(
        [(row["doc_id"], row["text"]) for row in read_rows(tables)], 2048
    )
    assert_same_rows(
        [row[:5] for row in actual],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    sequence_lengths = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert (
        sequence_lengths[-1] <= 2048
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048 + 1
    )
