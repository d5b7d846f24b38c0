"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``benchmark`` tables.
Every stage except the last returns documents with the same columns as its input.

To run as a resumable job: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from riskloom.llm.decontamination import drop_leaks, split_items
from riskloom.llm.language import filter_known_languages, fit_language_profiles
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from riskloom.llm.queries import WORD_TOKENIZER
from riskloom.llm.staging import publish_stages
from riskloom.llm.suffix_tree import drop_repeated_words
from riskloom.llm.tokenizing import resolve_tokenizer_path
from riskloom.runtime import materialize
from riskloom.session import build_session
from riskloom.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match any language in the ``lang`` column, regardless of their own label.

    Documents with null text or no letters are dropped. If no document is labelled, all others are kept.
    """
    return filter_known_languages(docs, fit_language_profiles(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by 80% overlap of five-word shingles and keep one row per cluster, with the lowest id."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 35-word span and update ``n_chars``.

    A document is dropped if all its words are removed. Unaffected documents pass through, even empty ones.
    """
    return drop_repeated_words(docs, length_column="n_chars")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, its question or its answer."""
    return drop_leaks(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and assign each a position in a 2,048-token sequence.

    Null or empty text produces a single chunk containing only the end-of-text token.
    """
    chunks = tokenize_and_split(docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=0)
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Run all stages and write each stage's table, plus the assembled ``sequences``, to ``output_dir``.

    A rerun with the same documents and benchmark resumes after the last completed stage.
    """
    stages = {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return publish_stages(
        docs, stages | {"sequences": assemble_sequences}, output_dir, [benchmark]
    )


def main() -> None:
    """Publish all stages and print their row counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder to publish each stage's table into")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    arguments = parser.parse_args()
    for name, df in publish(
        build_session(arguments.master), arguments.tables, arguments.output
    ).items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
