"""Token counts by field or section.

Tokenizing parts separately produces different tokens from those the model will see. Instead, each document
is encoded once in full, and token character spans are joined to the spans of its parts. A token overlapping
multiple parts is assigned to one of them by an allocation rule, so the counts sum to the document total.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from riskloom.functions.columns import named
from riskloom.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    is_run_start,
    list_parent_indices,
    ranges,
)
from riskloom.llm.text import id_and_text, map_chunks
from riskloom.llm.tokenizing import ENCODING_CHUNK_BYTES, load_encoder

AllocationRule = Literal["largest", "first", "last"]

_SPANS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "stop": pa.int64()})
)
_COUNTS_SCHEMA = (
    "doc_id bigint, part int, name string, start bigint, stop bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


def count_span_tokens(
    docs: DataFrame,
    spans: str | Column,
    tokenizer_path: str,
    rule: AllocationRule = "largest",
) -> DataFrame:
    """Count tokens in ``spans``, an array of (name, start, stop) with zero-based code point offsets.

    Returns one row per span, indexed by ``part``, with ``n_tokens``, how many of those tokens also overlap
    another span (``n_crossing``) and the document total (``doc_tokens``). ``rule`` assigns a crossing
    token to the span with the ``largest`` character overlap (ties go to the earlier span), or to the
    ``first`` or ``last`` span it overlaps.

    Tokens outside all spans are counted in a row with a null ``part``; a document without spans, such
    as a null or empty one, has only that row. Characters in overlapping spans belong to the span that
    starts first. Null or reversed spans are treated as empty. Input rows are counted independently, even
    with duplicate ids, and other columns are ignored. No shuffle is required.
    """
    spans_col = (
        named(spans)
        .cast("array<struct<name: string, start: bigint, stop: bigint>>")
        .alias("spans")
    )
    return _count_tokens(
        docs.select(*id_and_text(), spans_col),
        lambda chunk: chunk["spans"],
        tokenizer_path,
        rule,
    )


def count_field_tokens(
    docs: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: AllocationRule = "largest",
) -> DataFrame:
    """Concatenate ``fields`` and count tokens per field with ``count_span_tokens``. Nulls are treated as empty."""
    values = [coalesce(named(field).cast("string"), lit("")) for field in fields]
    spans, start = [], lit(0)
    for field, value in zip(fields, values):
        stop = start + length(value)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), stop.alias("stop"))
        )
        start = stop + len(separator)
    concatenated = docs.select(
        "doc_id", concat_ws(separator, *values).alias("text"), array(*spans).alias("at")
    )
    return count_span_tokens(concatenated, "at", tokenizer_path, rule)


def count_section_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    section_end: str = r"\n",
    rule: AllocationRule = "largest",
) -> DataFrame:
    """Count tokens as in ``count_span_tokens``, splitting after each ``section_end`` match (lines by default)."""
    find_spans = partial(_find_section_spans, re.compile(section_end))
    return _count_tokens(
        docs.select(*id_and_text()), find_spans, tokenizer_path, rule
    ).drop("name")


def _find_section_spans(section_end: re.Pattern, chunk: pa.RecordBatch) -> pa.ListArray:
    def split_into_spans(text: str) -> list[tuple]:
        boundaries = dict.fromkeys(
            [0, *(match.end() for match in section_end.finditer(text)), len(text)]
        )
        return [(None, start, stop) for start, stop in pairwise(boundaries)]

    return pa.array(
        [split_into_spans(text or "") for text in chunk["text"].to_pylist()],
        _SPANS_TYPE,
    )


def _count_tokens(
    docs: DataFrame, find_spans: Callable, tokenizer_path: str, rule: AllocationRule
) -> DataFrame:
    if rule not in get_args(AllocationRule):
        raise ValueError(f"rule must be one of {get_args(AllocationRule)}")
    docs = docs.withColumn("text", make_valid_utf8("text"))
    count_chunk = partial(_count_chunk_tokens, find_spans, tokenizer_path, rule)
    return map_chunks(docs, count_chunk, _COUNTS_SCHEMA, ENCODING_CHUNK_BYTES // 2)


def _count_chunk_tokens(
    find_spans: Callable,
    tokenizer_path: str,
    rule: AllocationRule,
    chunk: pa.RecordBatch,
) -> pa.RecordBatch:
    tokens = load_encoder(tokenizer_path, with_spans=True).encode(chunk["text"])
    span_lists = find_spans(chunk)
    n_spans = pc.list_value_length(span_lists).fill_null(0).to_numpy()
    spans = pc.list_flatten(span_lists)
    doc_idx = list_parent_indices(n_spans)
    doc_tokens = np.diff(tokens.offsets)
    order, starts, stops = _to_disjoint_intervals(
        spans, doc_idx, pc.utf8_length(chunk["text"]).fill_null(0).to_numpy()
    )
    assignments, n_overlaps = allocate_tokens(tokens.spans, starts, stops, rule)

    span_counts = pa.table(
        {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "part": ranges(0, n_spans).astype(np.int32),
            **dict(zip(("name", "start", "stop"), spans.flatten())),
            "n_tokens": np.bincount(
                order[assignments[n_overlaps > 0]], minlength=len(spans)
            ),
            "n_crossing": np.bincount(
                order[assignments[n_overlaps > 1]], minlength=len(spans)
            ),
            "doc_tokens": doc_tokens[doc_idx],
        }
    )
    n_unassigned = doc_tokens - list_sums(
        span_counts["n_tokens"].to_numpy(), sizes_to_offsets(n_spans)
    )
    unassigned = pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_unassigned,
            "n_crossing": np.zeros_like(n_unassigned),
            "doc_tokens": doc_tokens,
        }
    ).filter((n_unassigned > 0) | (n_spans == 0))
    return pa.concat_batches(
        pa.concat_tables(
            [span_counts, unassigned], promote_options="default"
        ).to_batches()
    )


def _to_disjoint_intervals(
    spans: pa.StructArray, doc_idx: np.ndarray, n_chars: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans, trim overlaps and return the indices and chunk-relative bounds of the non-empty ones."""
    doc_starts = sizes_to_offsets(n_chars)[doc_idx]
    _, starts, stops = spans.flatten()
    starts = doc_starts + starts.fill_null(np.iinfo(np.int64).max).to_numpy().clip(
        0, n_chars[doc_idx]
    )
    stops = doc_starts + stops.fill_null(0).to_numpy().clip(0, n_chars[doc_idx])
    order = np.argsort(starts, kind="stable")
    prev_max_stops = np.maximum.accumulate(np.append(0, stops[order]))[:-1]
    starts = np.maximum(starts[order], prev_max_stops)
    stops = stops[order]
    is_nonempty = starts < stops
    return order[is_nonempty], starts[is_nonempty], stops[is_nonempty]


def allocate_tokens(
    token_spans: np.ndarray, starts: np.ndarray, stops: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Assign tokens to sorted, disjoint intervals. Return each token's interval index and overlap count."""
    token_starts = token_spans[:, 0]
    token_stops = np.maximum(token_spans[:, 1], token_starts + 1)
    assignments = np.searchsorted(stops, token_starts, "right")
    n_overlaps = np.searchsorted(starts, token_stops) - assignments

    crossing = np.flatnonzero(n_overlaps > 1)
    token = np.repeat(crossing, n_overlaps[crossing])
    interval = ranges(assignments[crossing], n_overlaps[crossing])
    overlap = np.minimum(token_stops[token], stops[interval]) - np.maximum(
        token_starts[token], starts[interval]
    )
    sort_key = {"largest": -overlap, "first": interval, "last": -interval}[rule]
    assignments[crossing] = interval[np.lexsort((sort_key, token))][is_run_start(token)]
    return assignments, n_overlaps
