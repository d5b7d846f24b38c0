"""Distributed search for repeated text windows, partitioned into groups that fit in memory.

Indexing every suffix would shuffle the corpus dozens of times over. Equal windows have equal anchors,
so only the text around duplicate anchors can repeat, and only matching anchors need to be compared:

1. Hash-partition the documents into *blocks*. This is the only shuffle of the full text.
2. Count the corpus-wide occurrences of each anchor prefix and send the counts back to the blocks.
3. Route the span around each duplicate anchor, an *excerpt*, to a group keyed by the shortest prefix that
   is rare enough to fit in a task. A suffix index on the actual text finds the repeats in each group.
   Excerpts overlap, so if the index supports it, a passage with few copies is sent whole to one group.
4. Salt hot anchors, which are too frequent even at full length (flagged ``crowded``), across several
   groups. A second pass compares the distinct windows of those groups, keyed by the whole window.
5. Shuffle the repeated spans back to their blocks and remove them from the text.

Hashes are used only for partitioning. A collision adds a little work but never changes the result.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.anchors import AnchorSpans, find_anchor_spans, prefix_hashes
from riskloom.llm.arrays import (
    slice_by_size,
    from_list_array,
    list_sums,
    merge_intervals,
    mix64,
    numbered,
    is_run_start,
    list_parent_indices,
    ranges,
    to_list_array,
)
from riskloom.llm.piles import row_hash, apply_via_representatives, compute_corpus_stats
from riskloom.llm.text import Texts, Words, id_and_text
from riskloom.runtime import ship_package, shuffle_partitions

_MIN_TASK_BYTES = 1 << 18
_GROUPS_PER_TASK = 16
_PILES_PER_BLOCK = 8
_KEYS_PER_BUCKET = 1 << 20
_SYMBOLS_AT_ONCE = 1 << 20
_PAGE_SYMBOLS = 1 << 12
_LAST_ID = np.iinfo(np.int64).max

# Schema of the excerpts shuffled to groups. A row with null content is a confirmed repeated span.
_EXCERPTS = pa.schema(
    {
        "group": pa.int32(),
        "block": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_id": pa.int64(),
        "lead": pa.int64(),
        "crowded": pa.bool_(),
        "content": pa.binary(),
    }
)
_QUESTIONS = (
    "block int, bucket int, tags array<int>, counts array<int>, pages array<smallint>"
)
_ANSWERS = "block int, bucket int, magnitudes array<tinyint>, homes array<int>"
_CUT_TEXTS = "size bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"


@dataclass(frozen=True, kw_only=True)
class SubstringDedupConfig(ABC):
    """Base config defining the tokenization, the occurrences to remove and the per-group suffix index.

    A block holds up to about ``block_bytes`` of text, and a group's prefix matches at most
    ``2 ** group_bits`` anchors. Both settings bound memory usage and do not affect the result.
    """

    window: int
    block_bytes: int = 6 << 20
    group_bits: int = 15

    bytes_per_symbol: ClassVar[int]
    # Indexes that do not need anchor positions receive whole passages with up to 2 ** passage_bits copies.
    passage_bits: ClassVar[int] = 0

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("window must be positive")

    @property
    @abstractmethod
    def prefix_lengths(self) -> Sequence[int]:
        """Candidate lengths of a group's prefix, in ascending order. The last is the anchor length."""

    @abstractmethod
    def read(self, texts: Texts) -> Texts | Words:
        """Tokenize the texts into sequences of symbols."""

    @abstractmethod
    def codes(self, symbols: Texts | Words) -> np.ndarray:
        """Encode each symbol as an unsigned integer that is stable across tasks."""

    @abstractmethod
    def settle_copies(
        self, content_ids: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: the excerpts to remove entirely, and those that still need to be searched."""

    @abstractmethod
    def find(self, excerpts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the spans to remove from a group as row indices and excerpt-relative starts and stops."""

    @abstractmethod
    def cut(
        self,
        texts: Texts,
        symbols: Texts | Words,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Texts:
        """Return the texts with the given symbol spans removed."""


def remove_repeated_spans(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Remove repeated spans from each document.

    Each output row has ``size`` and ``n_removed`` in symbols, the ``removed`` spans, the ``kept`` bytes
    and a ``row`` struct with all input columns except the text. Null text stays null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(*id_and_text(), struct("*").dropFields("text").alias("row"))
    n_bytes, duplicate_groups = compute_corpus_stats(
        rows, config.block_bytes // _PILES_PER_BLOCK
    )
    remove_spans = partial(
        _cut_in_blocks,
        _PartitionLayout.sized(config, n_bytes, shuffle_partitions(spark)),
    )
    return (
        remove_spans(rows)
        if duplicate_groups is None
        else apply_via_representatives(rows, duplicate_groups, remove_spans)
    )


def _cut_in_blocks(layout: _PartitionLayout, rows: DataFrame) -> DataFrame:
    config = layout.search
    excerpt_schema = from_arrow_schema(_EXCERPTS)

    def group_by_id(id_column: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(layout.n_tasks, id_column).groupBy(id_column)

    def find_repeats(excerpts: DataFrame) -> DataFrame:
        return group_by_id("group", excerpts).applyInArrow(
            lambda group: _find_repeats_in_group(layout, group), excerpt_schema
        )

    # All three consumers of the blocks share one query plan, so Spark shuffles the blocks only once.
    block_id = pmod(row_hash(), lit(layout.n_blocks)).cast("int")
    blocks = group_by_id("block", rows.withColumn("block", block_id))
    partial_counts = blocks.applyInArrow(
        lambda block: _count_block_keys(layout, block), _QUESTIONS
    )
    key_stats = group_by_id("bucket", partial_counts).applyInArrow(
        lambda bucket: _aggregate_key_counts(config, bucket), _ANSWERS
    )
    routed_excerpts = blocks.cogroup(group_by_id("block", key_stats)).applyInArrow(
        lambda block, stats: _route_excerpts(layout, block, stats), excerpt_schema
    )
    spans = find_repeats(find_repeats(routed_excerpts)).select(
        "block", "start", "length"
    )
    return blocks.cogroup(group_by_id("block", spans)).applyInArrow(
        lambda block, block_spans: _remove_block_spans(config, block, block_spans),
        StructType([rows.schema["row"], *StructType.fromDDL(_CUT_TEXTS)]),
    )


@dataclass(frozen=True)
class _PartitionLayout:
    """The number of tasks, blocks, key buckets and groups used to partition a corpus."""

    search: SubstringDedupConfig
    n_tasks: int
    group_bits: int
    n_blocks: int
    n_buckets: int
    n_groups: int

    @classmethod
    def sized(
        cls, config: SubstringDedupConfig, n_bytes: int, max_tasks: int
    ) -> _PartitionLayout:
        """Size the layout for a fully duplicated corpus, rounding counts up to a multiple of the task count."""
        n_tasks = max(1, min(max_tasks, n_bytes // _MIN_TASK_BYTES))
        n_anchors = (
            2
            * n_bytes
            // config.bytes_per_symbol
            // (config.window - config.prefix_lengths[-1] + 2)
        )
        n_keys = n_anchors * len(config.prefix_lengths)
        group_bits = min(
            config.group_bits, (n_anchors // n_tasks // _GROUPS_PER_TASK).bit_length()
        )
        counts = (
            n_bytes / config.block_bytes,
            n_keys / _KEYS_PER_BUCKET,
            n_anchors / 2**group_bits,
        )
        return cls(
            config,
            n_tasks,
            group_bits,
            *(n_tasks * max(1, math.ceil(n / n_tasks)) for n in counts),
        )

    def scan(self, block: pa.Table) -> tuple[Texts | Words, AnchorSpans, np.ndarray]:
        """Return a block's symbols, anchor spans and prefix keys. A key packs a bucket ID and a 32-bit tag."""
        config = self.search
        symbols = config.read(Texts.of(block["text"]))
        codes = config.codes(symbols)
        anchor_spans = find_anchor_spans(
            codes, symbols.offsets, config.window, config.prefix_lengths[-1]
        )
        keys = prefix_hashes(codes, anchor_spans.anchors, config.prefix_lengths) % (
            self.n_buckets << 32
        )
        return symbols, anchor_spans, keys.view(np.int64)

    def groups(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a group ID."""
        return (mix64(hashes) % self.n_groups).view(np.int64)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically. Offsets are block-relative, so all consumers need the same order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _count_block_keys(layout: _PartitionLayout, block: pa.Table) -> pa.Table:
    """Return one row per bucket with the block's distinct keys, their counts and their first pages."""
    _, anchor_spans, keys = layout.scan(_sort_block(block))
    pages = np.broadcast_to(
        anchor_spans.anchors // _PAGE_SYMBOLS if layout.search.passage_bits else 0,
        keys.shape,
    )
    keys, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    offsets = np.append(np.flatnonzero(is_run_start(keys >> 32)), len(keys))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "bucket": (keys[offsets[:-1]] >> 32).astype(np.int32),
            "tags": to_list_array(keys.astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
            "pages": to_list_array(pages.flat[first_indices].astype(np.int16), offsets),
        }
    )


def _aggregate_key_counts(config: SubstringDedupConfig, bucket: pa.Table) -> pa.Table:
    """Aggregate per-block counts into two statistics per key, preserving row and key order.

    The *magnitude* is ``ceil(log2(total count))``. The *home* identifies the first page containing the key,
    in a pseudorandom order shared by all buckets. It is 0 for unique keys and for keys with more than
    ``2 ** passage_bits`` occurrences.
    """
    (tags, offsets), (counts, _), (pages, _) = (
        from_list_array(bucket[name]) for name in ("tags", "counts", "pages")
    )
    key_ids, _ = numbered(tags)
    magnitudes = np.ceil(np.log2(np.bincount(key_ids, counts))).astype(np.int8)[key_ids]
    rare_indices = np.flatnonzero(
        (magnitudes > 0) & (magnitudes <= config.passage_bits)
    )
    pages = (
        np.repeat(bucket["block"].to_numpy().astype(np.int64) << 16, np.diff(offsets))[
            rare_indices
        ]
        + pages[rare_indices]
    )
    homes = np.zeros(len(key_ids), np.int32)
    np.minimum.at(homes, key_ids[rare_indices], ~(mix64(pages) >> 33).astype(np.int32))
    return pa.table(
        {
            "block": bucket["block"],
            "bucket": bucket["bucket"],
            "magnitudes": to_list_array(magnitudes, offsets),
            "homes": to_list_array(homes[key_ids], offsets),
        }
    )


def _route_excerpts(
    layout: _PartitionLayout, block: pa.Table, key_stats: pa.Table
) -> pa.Table:
    """Extract the excerpts around a block's duplicate anchors and assign each to a group."""
    block, key_stats, block_id = (
        _sort_block(block),
        key_stats.sort_by("bucket"),
        block["block"][0].as_py(),
    )
    symbols, anchor_spans, keys = layout.scan(block)
    key_ids = np.unique(keys, return_inverse=True)[1]
    magnitudes = from_list_array(key_stats["magnitudes"])[0][key_ids]
    homes = from_list_array(key_stats["homes"])[0][key_ids[-1]]
    use_prefix = (magnitudes[-1] > 0) & (homes == 0)
    routed = pa.concat_tables(
        [
            _partition_by_prefix(
                layout,
                block_id,
                anchor_spans.only(use_prefix),
                keys[:, use_prefix],
                magnitudes[:, use_prefix],
            ),
            _partition_by_home(
                layout, anchor_spans.only(homes != 0), homes[homes != 0]
            ),
        ]
    )

    doc_ids = block["doc_id"].fill_null(_LAST_ID).to_numpy()
    tables = [_EXCERPTS.empty_table()]
    for chunk in slice_by_size(routed["length"].to_numpy(), _SYMBOLS_AT_ONCE):
        starts, lengths = (
            routed[name][chunk].to_numpy() for name in ("start", "length")
        )
        tables += _deduplicate_excerpts(
            layout.search,
            pa.table(
                {
                    **{name: routed[name][chunk] for name in routed.column_names},
                    "block": np.full(len(starts), block_id),
                    "doc_id": doc_ids[
                        np.searchsorted(symbols.offsets, starts, "right") - 1
                    ],
                    "content": symbols.excerpts(starts, starts + lengths).to_arrow(),
                },
                _EXCERPTS,
            ),
        )
    return pa.concat_tables(tables).combine_chunks()


def _partition_by_prefix(
    layout: _PartitionLayout,
    block: int,
    anchor_spans: AnchorSpans,
    keys: np.ndarray,
    magnitudes: np.ndarray,
) -> pa.Table:
    excess_bits = np.maximum(magnitudes.astype(np.int64) - layout.group_bits, 0)
    prefix_indices = excess_bits.argmin(axis=0)
    n_salts = 1 << excess_bits.min(axis=0)
    salts = mix64(anchor_spans.starts + (block << 32)) % n_salts.view(np.uint64)
    return pa.table(
        {
            "group": layout.groups(mix64(np.choose(prefix_indices, keys)) + salts),
            "start": anchor_spans.starts,
            "length": anchor_spans.stops - anchor_spans.starts,
            "lead": anchor_spans.anchors - anchor_spans.starts,
            "crowded": n_salts > 1,
        }
    )


def _partition_by_home(
    layout: _PartitionLayout, anchor_spans: AnchorSpans, homes: np.ndarray
) -> pa.Table:
    """Group spans by home and merge overlaps. A passage's anchors share a home, so it is routed whole."""
    group_offsets = layout.groups(homes) << 32
    starts, inclusive_ends = merge_intervals(
        group_offsets + anchor_spans.starts, group_offsets + anchor_spans.stops - 1
    )
    return pa.table(
        {
            "group": starts >> 32,
            "start": starts & 0xFFFFFFFF,
            "length": inclusive_ends + 1 - starts,
            "lead": np.zeros_like(starts),
            "crowded": np.zeros(len(starts), bool),
        }
    )


def _find_repeats_in_group(layout: _PartitionLayout, rows: pa.Table) -> pa.Table:
    """Return a group's repeated spans, plus the windows that still need a cross-group comparison."""
    is_span = rows["content"].is_null()
    duplicate_spans, excerpts = _deduplicate_excerpts(
        layout.search, rows.filter(pc.invert(is_span))
    )
    row_indices, starts, stops = layout.search.find(excerpts)
    repeats = pa.table(
        {
            "block": excerpts["block"].take(row_indices),
            "start": excerpts["start"].to_numpy()[row_indices] + starts,
            "length": stops - starts,
        }
    )
    windows = _distinct_windows(layout, excerpts.filter(excerpts["crowded"]))
    return pa.concat_tables(
        [_spans(rows.filter(is_span), duplicate_spans, repeats), *windows]
    ).combine_chunks()


def _distinct_windows(
    layout: _PartitionLayout, excerpts: pa.Table
) -> Iterator[pa.Table]:
    """Explode excerpts into windows, assign them to groups by content hash and deduplicate them."""
    config = layout.search
    n_symbols = (excerpts["length"].to_numpy() - config.window + 1) * config.window
    for chunk in slice_by_size(n_symbols, _SYMBOLS_AT_ONCE):
        symbols = config.read(Texts.of(excerpts["content"][chunk]))
        n_windows = np.diff(symbols.offsets) - config.window + 1
        parents = (
            excerpts[chunk].drop_columns("content").take(list_parent_indices(n_windows))
        )
        shifts = ranges(0, n_windows)
        starts = ranges(symbols.offsets[:-1], n_windows)
        contents = symbols.excerpts(starts, starts + config.window)
        yield from _deduplicate_excerpts(
            config,
            pa.table(
                {
                    "group": layout.groups(contents.hashes()),
                    "block": parents["block"],
                    "start": pc.add(parents["start"], shifts),
                    "length": np.full(len(starts), config.window),
                    "doc_id": parents["doc_id"],
                    "lead": pc.subtract(parents["lead"], shifts),
                    "crowded": np.zeros(len(starts), bool),
                    "content": contents.to_arrow(),
                },
                _EXCERPTS,
            ),
        )


def _deduplicate_excerpts(
    config: SubstringDedupConfig, excerpts: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Deduplicate excerpts before shuffling or indexing. Return spans to remove and excerpts to search."""
    content_ids, _ = numbered(excerpts["content"].combine_chunks())
    is_duplicate, needs_search = config.settle_copies(
        content_ids, excerpts["doc_id"].to_numpy()
    )
    return _spans(
        excerpts.drop_columns("content").filter(is_duplicate)
    ), excerpts.filter(needs_search)


def _spans(*tables: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans and route them back to their source blocks."""
    spans = pa.concat_tables(
        table.select(["block", "start", "length"]) for table in tables
    )
    starts = (
        spans["block"].to_numpy().astype(np.int64) << 32 | spans["start"].to_numpy()
    )
    starts, stops = merge_intervals(starts, starts + spans["length"].to_numpy())
    columns = {
        "group": starts >> 32,
        "block": starts >> 32,
        "start": starts & 0xFFFFFFFF,
        "length": stops - starts,
    }
    return pa.table(
        {name: columns.get(name, pa.nulls(len(starts))) for name in _EXCERPTS.names},
        _EXCERPTS,
    )


def _remove_block_spans(
    config: SubstringDedupConfig, block: pa.Table, spans: pa.Table
) -> pa.Table:
    block = _sort_block(block)
    texts = Texts.of(block["text"])
    symbols = config.read(texts)
    starts, stops = merge_intervals(
        spans["start"].to_numpy(), pc.add(spans["start"], spans["length"]).to_numpy()
    )

    # Merging can join spans from consecutive documents, so split them again at document boundaries.
    boundaries = np.unique(symbols.offsets)
    split_points = boundaries[
        np.searchsorted(starts, boundaries)
        > np.searchsorted(stops, boundaries, "right")
    ]
    starts = np.union1d(starts, split_points)
    stops = np.union1d(stops, split_points)

    offsets = np.searchsorted(starts, symbols.offsets)
    text_starts = np.repeat(symbols.offsets[:-1], np.diff(offsets))
    removed_spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    remaining_text = config.cut(texts, symbols, starts, stops).to_arrow()
    return pa.table(
        {
            "row": block["row"],
            "size": np.diff(symbols.offsets),
            "n_removed": list_sums(stops - starts, offsets),
            "removed": to_list_array(removed_spans, offsets),
            "kept": pc.if_else(block["text"].is_valid(), remaining_text, None),
        }
    )
