"""Test encoding, token counts and token files against whole-text tokenization."""

import io
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm import queries
from riskloom.llm.elias_fano import EliasFano
from riskloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.token_counts import (
    count_field_tokens,
    count_section_tokens,
    count_span_tokens,
)
from riskloom.llm.token_files import TokenShard, read_token_files, write_token_files
from riskloom.llm.tokenizing import Encoder, resolve_tokenizer_path
from riskloom.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    encode,
    generate_text,
    read_rows,
)
from tests.support import as_rows, assert_same_rows

FRAGMENTS = [
    *" \n\t\r.,'sÉΣİ1!漢😀\x85\x1c\x00",
    *"\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}",
    *["  ", "the", "'ll", "<|endoftext|>"],
]


@cache
def forgetful_encoder(name):
    return Encoder(
        Tokenizer.from_file(resolve_tokenizer_path(name)), with_spans=True, memory=200
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_preserves_ids_and_offsets(name, texts):
    tokens = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    assert forgetful_encoder(name).cuts_words
    text_starts = accumulate((len(text or "") for text in texts), initial=0)
    for text, text_start, token_start, token_end in zip(
        texts, text_starts, tokens.offsets, tokens.offsets[1:]
    ):
        assert tokens.ids[token_start:token_end].tolist() == encode(name, text).ids
        assert (
            list(map(tuple, tokens.spans[token_start:token_end] - text_start))
            == encode(name, text).offsets
        )


def test_encoder_falls_back_to_whole_text_tokenization():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert (
        Encoder(tokenizer).encode(pa.array(["one, two."])).ids.tolist()
        == tokenizer.encode("one, two.").ids
    )


@pytest.mark.parametrize("rule", ["largest", "first", "last"])
def test_assigns_each_token_to_one_span_by_rule(spark, rule):
    rng, rows, expected = Random(3), [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *["Considerable international 😀 understanding. " * 3] * 30]
    ):
        n_chars = len(text or "")
        starts = [rng.randrange(-2, n_chars + 3) for _ in range(rng.randrange(25))]
        spans = [("part", start, start + rng.randrange(-1, 12)) for start in starts]
        span_by_position = {}
        for span_id, (_, start, stop) in sorted(
            enumerate(spans), key=lambda entry: max(entry[1][1], 0)
        ):
            span_by_position = (
                dict.fromkeys(range(start, stop), span_id) | span_by_position
            )
        spans += [None, (None, None, 3), ("open", 0, None)] if spans else []
        token_counts, crossing_counts, offsets = (
            Counter(),
            Counter(),
            encode(BYTE_TOKENIZER, text).offsets,
        )
        for start, stop in offsets:
            overlaps = Counter(
                span_by_position[pos]
                for pos in range(start, stop)
                if pos in span_by_position
            ) or {None: 1}
            span_ids = list(overlaps)
            span_id = {
                "largest": max(span_ids, key=overlaps.get),
                "first": span_ids[0],
                "last": span_ids[-1],
            }[rule]
            token_counts[span_id] += 1
            crossing_counts[span_id] += len(span_ids) > 1
        expected_span_ids = [
            *range(len(spans)),
            *([None] if token_counts[None] or not spans else []),
        ]
        expected += [
            (
                doc_id,
                span_id,
                token_counts[span_id],
                crossing_counts[span_id],
                len(offsets),
            )
            for span_id in expected_span_ids
        ]
        rows.append((doc_id, text, spans or None, "ignored"))
    schema = "doc_id int, text string, part array<struct<a: string, b: int, c: int>>, spans string"
    counts_df = count_span_tokens(
        spark.createDataFrame(rows, schema),
        "part",
        resolve_tokenizer_path(BYTE_TOKENIZER),
        rule,
    )
    assert any(row[3] for row in expected)
    assert_same_rows(counts_df.drop("name", "start", "stop"), expected)


def test_counts_field_tokens_in_concatenated_document(spark):
    rows = [(1, "under", "standing"), (1, "under", "standing"), (None, None, "yes")]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, name string, text string"
    )
    counts_df = count_field_tokens(
        docs, ["name", "text"], resolve_tokenizer_path(BYTE_TOKENIZER), separator="\n"
    )
    expected = [(1, "name", 1), (1, None, 1), (1, "text", 1)] * 2
    expected += [(None, "name", 0), (None, None, 1), (None, "text", 1)]
    assert_same_rows(counts_df.select("doc_id", "name", "n_tokens"), expected)


def test_section_token_counts_handle_long_text_and_empty_input(spark):
    docs = documents(spark, ["One two. " * 300_000])
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    totals = count_section_tokens(docs, tokenizer_path, r"\. ").agg(
        count("*"), F.sum("n_tokens"), F.sum("n_crossing")
    )
    assert as_rows(totals) == [(300_000, 900_001, 299_999)]
    assert count_section_tokens(docs.limit(0), tokenizer_path).isEmpty()


def test_line_token_counts_sum_to_document_totals(spark, tables):
    totals = (
        queries.line_token_counts(spark, tables)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"))
    )
    expected = [
        (row["doc_id"], len(encode(BYTE_TOKENIZER, row["text"])))
        for row in read_rows(tables)
    ]
    assert_same_rows(totals, expected)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)), st.integers(1, 300))
def test_elias_fano_round_trips(values, n_repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), n_repeats)
    encoded = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    assert np.array_equal(encoded.select(np.arange(len(values))[::-1]), values[::-1])


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert (
        8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
        < np.log2(1000) + 2.2
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_in_id_order(spark, many_slices, tmp_path, end_id):
    rng = Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, size) for size in range(150)),
    ]
    rows = sorted(
        zip(
            [-(2**63), 2**63 - 1, *rng.sample(range(-999, 10**6), len(texts) - 2)],
            texts,
        )
    )
    rows = [(None, "no id"), rows[0], *rows]
    docs = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "doc_id bigint, text string"
    )
    write_token_files(
        docs.withColumn("name", lit(0)),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id,
        2000,
    )

    # Simulate an orphaned file from a task attempt on a lost executor.
    (tmp_path / "00000000-000000-abandoned.ids").write_bytes(b"\xff" * 9)
    ids = [[*encode(BYTE_TOKENIZER, text).ids, end_id] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for row, start, token_ids in zip(rows, starts, ids)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)

    manifest = sorted(spark.read.parquet(f"{tmp_path}/manifest").collect())
    shards = [TokenShard(str(tmp_path), row.name) for row in manifest]
    assert (
        len(shards) > 8
        and [document.tolist() for shard in shards for document in shard] == ids
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), end_id
        )


def test_duplicate_rows_are_written_by_multiple_tasks(spark, many_slices, tmp_path):
    docs = spark.range(400, numPartitions=4).select(
        lit(7).alias("doc_id"), lit("same text").alias("text")
    )
    write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    assert [
        shard.n_docs for shard in spark.read.parquet(f"{tmp_path}/manifest").collect()
    ] == [100] * 4
    assert sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(0, 1200, 3))


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_stored_documents_round_trip_through_token_files(spark, tables):
    expected, start = [], 0
    for row in sorted(read_rows(tables), key=lambda row: row["doc_id"]):
        ids = np.array([*encode(BYTE_TOKENIZER, row["text"]).ids, 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, tables), expected)
