"""Benchmark decontamination: detect test items that have leaked into training documents.

Items are indexed with BM25. Every passage of every document is run as a query, block-max WAND retrieves
all items above a score threshold, and each candidate is verified by the n-gram overlap of its question
and answer with the document. The search only scans the corpus: the index is broadcast in shards of
bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    count,
    lit,
    log1p,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.columns import integer_divide
from riskloom.llm.arrays import (
    from_list_array,
    hash_ngrams,
    is_run_start,
    list_parent_indices,
    ranges,
    to_list_array,
)
from riskloom.llm.text import Texts, id_and_text, map_chunks, make_text_udf
from riskloom.llm.wand import BlockMaxIndex
from riskloom.operators.joins import join_groups
from riskloom.operators.ordering import with_running_totals
from riskloom.runtime import checkpoint, checkpoint_with_metrics, materialize

# An entry's full score. Scores are fixed-point integers so that sums and bounds are exact.
SCORE_SCALE = 1 << 24

_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_LEAKS_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "item": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "leaked": pa.string(),
    }
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds and index settings for leak detection.

    min_score     Minimum BM25 score for a passage to retrieve an entry, as a fraction of the entry's
                  score against itself.
    min_overlap   A question or answer matches if this fraction of its words is covered by n-grams of
                  ``gram_words`` words (or its full length, if shorter) found near a retrieving passage.
    telling_words Minimum word count for a question or answer to count as a leak on its own.
    entry_words   Longer items are split into several index entries. Passages are twice as long and overlap
                  by half, so a copied entry always fits within one passage and gets the full score.
    shard_words   Maximum words per broadcast index shard, which may be exceeded by one item.
    """

    min_score: float = 0.4
    min_overlap: float = 0.6
    gram_words: int = 4
    telling_words: int = 8
    entry_words: int = 64
    k1: float = 1.2
    b: float = 0.75
    shard_words: int = 1_000_000

    def __post_init__(self):
        if not (0 < self.min_score <= 1 and 0 < self.min_overlap <= 1):
            raise ValueError("min_score and min_overlap must be above 0 and at most 1")
        if min(self.gram_words, self.entry_words, self.shard_words) < 1:
            raise ValueError("gram_words, entry_words and shard_words must be positive")


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer``.

    The question ends at the last question mark. An item without one is treated as a completion task,
    with the first half of its words as the question.
    """
    text = col("text").cast("string")
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    half = ceil(size(words) / 2).cast("int")

    def extract_part(pattern: str, start: Column) -> Column:
        completion = array_join(F.slice(words, start, half), " ")
        return when(text.contains("?"), regexp_extract(text, pattern, 1)).otherwise(
            completion
        )

    question = extract_part(r"(?s)^(.*\?)", lit(1))
    answer = extract_part(r"(?s)^.*\?(.*)", half + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document and test item (``item_id``, ``question``, ``answer``) found in it.

    ``leaked`` is ``item`` if the whole item matches, and otherwise ``question`` or ``answer``. Each row
    also has the best retrieval ``score``, the ``question_overlap`` and the ``answer_overlap``, all from
    0 to 1. Matching ignores case, whitespace and punctuation.

    Null texts are treated as empty, a question or answer without words has a null overlap, and an item
    without words never matches. Items are deduplicated. Each row of ``docs`` is searched independently,
    regardless of its id. Other columns are ignored. BM25 statistics are computed over all items, so
    sharding does not affect the result.
    """
    return _search_leaks(docs.select(*id_and_text()), items, config)


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows without leaks, unchanged. Rows with duplicate or null ids are checked by their own text."""
    rows = docs.select(*id_and_text(), struct("*").alias("row")).withColumn(
        "text_hash", xxhash64("text")
    )
    join_keys = ["doc_id", "text_hash"]
    # Materializing gives Spark accurate size statistics, so it shuffles the corpus only if there are very many leaks.
    leaked_keys = materialize(
        _search_leaks(rows.drop("row"), items, config).select(join_keys).distinct()
    )
    return join_groups(rows.drop("text"), leaked_keys, join_keys, "anti").select(
        "row.*"
    )


def _search_leaks(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Find the leaks in each row's ``text``, passing its other columns through to the result."""
    items, (n_words, n_entries, last_shard) = checkpoint_with_metrics(
        _prepare_sharded_items(items, config),
        F.sum("size"),
        F.sum("n_entries"),
        F.max("shard"),
    )
    postings = checkpoint(build_bm25_postings(items, n_words, n_entries, config))
    docs = docs.withColumn("text", make_valid_utf8("text"))
    filters = (col("shard") == shard_id for shard_id in range(last_shard + 1))
    return reduce(
        DataFrame.union,
        (
            _search_shard(docs, items.where(f), postings.where(f), config)
            for f in filters
        ),
    )


def _prepare_sharded_items(
    items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Deduplicate items, hash their words, drop empty items, and assign each a numeric id and a ``shard``."""
    terms_udf = make_text_udf(
        items.sparkSession,
        lambda texts: to_list_array(*hash_terms(texts)),
        "array<bigint>",
    )
    hashed = (
        items.select("item_id", "question", "answer")
        .distinct()
        .select(
            "item_id",
            terms_udf(col("question")).alias("question"),
            terms_udf(col("answer")).alias("answer"),
        )
    )
    non_empty = hashed.withColumn("size", size("question") + size("answer")).where(
        col("size") > 0
    )
    return with_running_totals(
        non_empty, [], [xxhash64("question", "answer")], ["size"]
    ).select(
        *non_empty.columns,
        col("running_size").alias("item"),
        ceil(col("size") / config.entry_words).alias("n_entries"),
        integer_divide(col("running_size") - col("size"), config.shard_words).alias(
            "shard"
        ),
    )


def build_bm25_postings(
    items: DataFrame, n_words: int, n_entries: int, config: DecontaminationConfig
) -> DataFrame:
    """Build one posting per ``item``, ``entry`` and ``term``, whose ``impact`` is its share of the entry's score."""
    words = items.select(
        "shard", "item", "size", "n_entries", posexplode(concat("question", "answer"))
    )
    entry = integer_divide(col("pos") * col("n_entries"), col("size")).alias("entry")
    term_freqs = words.groupBy("shard", "item", entry, col("col").alias("term")).agg(
        count("*").alias("tf")
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("df"))

    tf = col("tf")
    doc_freq = col("df")
    entry_window = Window.partitionBy("item", "entry")
    relative_length = F.sum(tf).over(entry_window) * (n_entries / max(n_words, 1))
    saturated_tf = (
        tf
        * (config.k1 + 1)
        / (tf + config.k1 * (1 - config.b + config.b * relative_length))
    )
    idf = log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    impact = ceil(
        col("weight") / F.sum("weight").over(entry_window) * SCORE_SCALE
    ).alias("impact")
    weighted = term_freqs.join(doc_freqs, "term").withColumn(
        "weight", idf * saturated_tf
    )
    return weighted.select("shard", "item", "entry", "term", impact)


def hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts into lower-case words without punctuation. Return the word hashes and per-text offsets."""
    texts = Texts.of(pc.utf8_lower(column))
    in_term = _IS_TERM_BYTE.take(texts.data)
    multibyte = np.flatnonzero(texts.data >= 0xC2)
    prefixes = texts.data[multibyte].astype(np.int64) << 8 | texts.data[multibyte + 1]
    # Classify by the first two UTF-8 bytes: Latin-1 symbols, general and CJK punctuation, kana and ideographs.
    latin_symbols = multibyte[prefixes < 0xC300]
    punctuation = multibyte[np.isin(prefixes, (0xE280, 0xE281, 0xE380))]
    cjk_chars = multibyte[(prefixes > 0xE380) & (prefixes < 0xEA00)]
    in_term[latin_symbols[:, None] + np.arange(2)] = False
    in_term[punctuation[:, None] + np.arange(3)] = False
    words = texts.split(in_term, breaks=np.concatenate([cjk_chars, cjk_chars + 3]))
    return words.hashes().view(np.int64), words.offsets


def _search_shard(
    docs: DataFrame,
    items: DataFrame,
    postings: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    shard = docs.sparkSession.sparkContext.broadcast(
        _IndexShard(items.toArrow(), postings.toArrow(), config)
    )
    schema = StructType(
        [
            *docs.drop("text").schema,
            items.schema["item_id"],
            *from_arrow_schema(_LEAKS_SCHEMA)[2:],
        ]
    )
    leaks = checkpoint(map_chunks(docs, lambda chunk: shard.value.leaks(chunk), schema))
    shard.unpersist()
    return leaks


class _IndexShard:
    """A shard of the test items, with an inverted index over their entries."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: DecontaminationConfig
    ):
        self._rules = config
        self._item_ids = items["item_id"].combine_chunks()
        self._parts = [from_list_array(items[part]) for part in ("question", "answer")]
        item_rows = (
            pc.index_in(postings["item"], items["item"].combine_chunks())
            .to_numpy()
            .astype(np.int64)
        )
        entry_keys, entry_ids = np.unique(
            item_rows << 32 | postings["entry"].to_numpy(), return_inverse=True
        )
        self._entry_items = entry_keys >> 32
        terms = postings["term"].to_numpy()
        impacts = postings["impact"].to_numpy()
        self._index = BlockMaxIndex(
            terms, entry_ids, impacts, math.ceil(config.min_score * SCORE_SCALE)
        )

    def leaks(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Query the index with every passage in a chunk of documents and return the verified matches."""
        terms, offsets = hash_terms(chunk["text"])
        stride = self._rules.entry_words
        n_passages = np.maximum((np.diff(offsets) - 1) // stride, 1)
        doc_indices = list_parent_indices(n_passages)
        starts = offsets[doc_indices] + stride * ranges(0, n_passages)
        stops = np.minimum(starts + 2 * stride, offsets[doc_indices + 1])

        hits = self._index.search(terms, starts, stops)
        pair_keys = doc_indices[hits[:, 0]] << 32 | self._entry_items[hits[:, 1]]
        order = np.lexsort((hits[:, 0], pair_keys))
        leaks = []
        for run_start, run_end in pairwise(
            [*np.flatnonzero(is_run_start(pair_keys[order])), len(order)]
        ):
            passages, _, scores = hits[order[run_start:run_end]].T
            doc, item = divmod(int(pair_keys[order[run_start]]), 1 << 32)
            result = self._verify(
                item,
                terms[offsets[doc] : offsets[doc + 1]],
                starts[passages] - offsets[doc],
            )
            if result["leaked"]:
                leaks.append(
                    {
                        "row": doc,
                        "item": item,
                        "score": min(1, scores.max() / SCORE_SCALE),
                        **result,
                    }
                )
        row_indices, item_indices, *result_columns = pa.RecordBatch.from_pylist(
            leaks, _LEAKS_SCHEMA
        ).columns
        keys = chunk.drop_columns("text").take(row_indices)
        columns = [*keys.columns, self._item_ids.take(item_indices), *result_columns]
        return pa.record_batch(
            columns, [*keys.column_names, "item_id", *_LEAKS_SCHEMA.names[2:]]
        )

    def _verify(self, item: int, terms: np.ndarray, passage_starts: np.ndarray) -> dict:
        config = self._rules
        question, answer = (
            words[offsets[item] : offsets[item + 1]] for words, offsets in self._parts
        )
        margin = len(question) + len(answer)
        context = terms[
            max(0, passage_starts[0] - margin) : passage_starts[-1]
            + 2 * config.entry_words
            + margin
        ]
        parts = {
            name: words
            for name, words in (("question", question), ("answer", answer))
            if len(words)
        }
        overlaps = {
            name: ngram_overlap(words, context, config.gram_words)
            for name, words in parts.items()
        }
        matches = [
            name for name, overlap in overlaps.items() if overlap >= config.min_overlap
        ]
        long_matches = [
            name for name in matches if len(parts[name]) >= config.telling_words
        ]
        leak_type = (
            "item"
            if len(matches) == len(parts)
            else long_matches[0] if long_matches else None
        )
        return {
            "leaked": leak_type,
            **{f"{name}_overlap": overlap for name, overlap in overlaps.items()},
        }


def ngram_overlap(terms: np.ndarray, context: np.ndarray, ngram_size: int) -> float:
    """Return the fraction of ``terms`` covered by n-grams that also occur in ``context``."""
    length = min(ngram_size, len(terms))
    context_ngrams = set(hash_ngrams(context, length).tolist())
    is_shared = [
        ngram in context_ngrams for ngram in hash_ngrams(terms, length).tolist()
    ]
    return np.count_nonzero(np.convolve(is_shared, np.ones(length))) / len(terms)
