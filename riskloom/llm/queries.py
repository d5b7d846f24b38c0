"""Corpus operators exposed as ``(spark, folder)`` queries, with large outputs replaced by digests.

``folder`` contains the Parquet tables ``documents``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from riskloom.llm.decontamination import find_leaks, split_items
from riskloom.llm.language import identify_languages, fit_language_profiles
from riskloom.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from riskloom.llm.packing import tokenize_and_split, pack_pieces
from riskloom.llm.suffix_array import remove_later_passages
from riskloom.llm.suffix_tree import remove_repeated_words
from riskloom.llm.token_counts import count_section_tokens
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.tokenizing import resolve_tokenizer_path
from riskloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_url_rules
from riskloom.runtime import work_folder
from riskloom.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item and the amount of overlap."""
    return find_leaks(
        read_table(spark, folder, "documents"),
        split_items(read_table(spark, folder, "benchmark")),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens attributed to each line of each document."""
    return count_section_tokens(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the two thirds of documents that are not ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's location and checksum."""
    output_dir = work_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def later_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each 50-byte passage only in the first document containing it, and return per-document removal stats."""
    return remove_later_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word sequences, and return per-document removal stats."""
    normalized_text = concat_ws(
        " ", regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    deduped = remove_repeated_words(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence id and offset."""
    pieces = tokenize_and_split(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=0,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, directly or through its aliases."""
    classified_pages = apply_url_rules(
        read_table(spark, folder, "pages"), create_url_rules(spark, URL_RULES)
    )
    return classified_pages.drop("url")
