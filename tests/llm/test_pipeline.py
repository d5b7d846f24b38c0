"""Test that each corpus pipeline stage processes the output of the previous stage."""

from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from riskloom.runtime import create_local_dataframe, materialize
from tests.llm.support import replace_random_words, read_rows
from tests.support import as_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_filters_expected_documents(spark, small_tables):
    rng = Random(0)
    vocabulary = [
        "".join(rng.choices("aeinorst", k=rng.randrange(2, 8))) for _ in range(3000)
    ]
    benchmark_text = max(
        (row["text"] for row in read_rows(small_tables, "benchmark")), key=len
    )

    def generate_prose(n_words):
        """Generate text from a shared synthetic vocabulary so it resembles a single language."""
        return " ".join(rng.choices(vocabulary, k=n_words))

    original = generate_prose(300)
    passage = generate_prose(60)
    texts = {
        1: original,
        2: original,
        3: replace_random_words(rng, original, 2),
        4: None,
        5: "1234 5678",
        6: f"{generate_prose(200)} {passage}",
        7: f"{passage}\n{generate_prose(200)}",
        8: passage,
        9: f"{generate_prose(200)} {benchmark_text}",
        10: f"{generate_prose(50)}\n\n  {generate_prose(50)}",
    }
    rows = [
        (doc_id, text, None if doc_id == 10 else "xx", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    conflicting_columns = {
        name: lit(name) for name in ("score", "kept", "row", "n_removed", "length")
    }
    docs = input_df = create_local_dataframe(
        spark, [*rows, rows[0]], DOCUMENTS_SCHEMA
    ).withColumns(conflicting_columns)

    expected_ids_by_stage = [
        [1, 1, 2, 3, 6, 7, 8, 9, 10],
        [1, 6, 7, 8, 9, 10],
        [1, 6, 7, 9, 10],
        [1, 6, 7, 10],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, small_tables))
        assert (
            docs.dtypes == input_df.dtypes
            and sorted(row.doc_id for row in docs.collect()) == expected_ids
        )
    for row in docs.collect():
        assert row.text == texts[row.doc_id].replace(
            passage, ""
        ).lstrip() and row.n_chars == len(row.text)
    packed_df = corpus_pipeline.packing(spark, docs, small_tables)
    assert (
        sorted(row.doc_id for row in packed_df.collect()) == expected_ids_by_stage[-1]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_all_null_rows(spark, small_tables, name, stage):
    null_df = create_local_dataframe(spark, [(None,) * 5], DOCUMENTS_SCHEMA)
    assert stage(spark, null_df.limit(0), small_tables).isEmpty()
    assert len(as_rows(stage(spark, null_df, small_tables))) == (name != "language_id")


def test_pipeline_deduplicates_and_decontaminates_stored_corpus(spark, small_tables):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_tables)}
    retained_texts = [
        texts[row.doc_id]
        for row in corpus_pipeline.run(spark, small_tables)
        .filter("piece = 0")
        .collect()
    ]
    assert len(retained_texts) == len(set(retained_texts)) > 0.75 * len(texts)
    for benchmark_row in read_rows(small_tables, "benchmark"):
        if len(benchmark_row["text"].split()) < 35:
            assert not any(benchmark_row["text"] in text for text in retained_texts)


def test_published_sequences_contain_all_pieces(spark, small_tables, tmp_path):
    tables = corpus_pipeline.publish(spark, small_tables, str(tmp_path))
    assert list(tables) == [*dict(corpus_pipeline.STAGES), "sequences"]
    sequences = dict(as_rows(tables["sequences"].select("sequence_id", "ids")))
    pieces = tables["packing"].collect()
    assert pieces and all(
        sequences[piece.sequence_id].startswith(piece.ids, 4 * piece.offset)
        for piece in pieces
    )
