"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

Exact duplicates are removed first. Texts whose sketches match in a band share an LSH *bucket*. Every
similar pair in a bucket counts as an edge, but components are found without enumerating all pairs:

1. Compare each member with the bucket's *pivot*. This resolves buckets of two, and buckets of nearly
   identical texts of any size, in linear time.
2. Prune texts that have too many unique shingles to reach the threshold with any member of the bucket.
   This resolves pages that only share a template, also in linear time.
3. Split buckets that still span multiple components into *tiles* of bounded size. Each task compares two
   tiles, skips pairs that are already connected, and returns only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from riskloom.functions.columns import integer_divide
from riskloom.llm.arrays import (
    slice_by_size,
    list_sums,
    sizes_to_offsets,
    is_run_start,
    list_parent_indices,
    to_list_array,
)
from riskloom.llm.components import connected_components
from riskloom.llm.shingles import ShingleSets, band_keys
from riskloom.llm.text import CHUNK_BYTES, id_and_text, map_chunks
from riskloom.operators.joins import join_group_stats, join_aggregate, join_groups
from riskloom.operators.ordering import with_running_totals
from riskloom.runtime import checkpoint, materialize

# Fixed overhead added to each text's shingle count, which bounds the number of texts per tile.
_TEXT_WEIGHT = 64
_LINKS = "one bigint, other bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The false negative rate for a pair with similarity s is about ``(1 - s ** band_width) ** n_bands``.
    With the defaults that is 1 in 2 million at the threshold, and it falls steeply above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 48
    band_width: int = 6
    tile_shingles: int = 1 << 19

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (
            min(self.shingle_words, self.n_bands, self.band_width, self.tile_shingles)
            < 1
        ):
            raise ValueError(
                "shingle_words, n_bands, band_width and tile_shingles must be positive"
            )

    def reached[Counts: (np.ndarray, Column)](
        self, n_shared: Counts, n_union: Counts
    ) -> Counts:
        """Check ``n_shared / n_union >= threshold`` in integer arithmetic, so pairs exactly at the threshold match."""
        ratio = Fraction(self.threshold).limit_denominator()
        return n_shared * ratio.denominator >= n_union * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id is
    kept. A null text or one without words has no shingles and matches nothing. Rows that share an id are
    each evaluated on their own text. A row with a null id is kept only if all ids in its group are null.
    Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows that ``find_near_duplicate_groups`` keeps, deduplicated by id and text."""
    rows = docs.select(*id_and_text(), struct("*").alias("row")).select(
        "doc_id", _text_digest(), "row"
    )
    rows = rows.select(_dedup_key(), "row")
    key_counts = (
        _assign_duplicate_groups(docs, similarity).groupBy(_dedup_key(), "kept").count()
    )
    # Materializing gives Spark size statistics, so it shuffles the corpus only if very many rows are dropped.
    duplicates = materialize(key_counts.filter(~col("kept") | (col("count") > 1)))
    deduped = rows.join(duplicates, "identity", "anti")
    repeated_keys = duplicates.filter("kept").select("identity")
    if not repeated_keys.isEmpty():
        deduped = deduped.union(
            join_group_stats(rows, repeated_keys, ["identity"]).dropDuplicates(
                ["identity"]
            )
        )
    return deduped.select("row.*")


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _dedup_key() -> Column:
    """Combine the text digest and document id into a non-null join key."""
    return concat("digest", concat_ws("", "doc_id").cast("binary")).alias("identity")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    rows = docs.select(*id_and_text()).select("*", _text_digest())
    sketches = _sketch_distinct_texts(rows, similarity)
    members = _find_bucket_members(sketches)
    texts = _fetch_node_texts(
        sketches.join(members.select("node").distinct(), "node"), rows
    )

    components = connected_components(_find_pivot_edges(members, texts, similarity))
    non_pivots = _with_component(
        members.filter(col("node") != col("pivot")), components
    )
    unresolved = _filter_multi_component_buckets(non_pivots)
    if not unresolved.isEmpty():
        unresolved = _filter_multi_component_buckets(
            _prune_by_similarity_bound(unresolved, texts, similarity)
        )
    if not unresolved.isEmpty():
        components = connected_components(
            components.union(_links_between_tiles(unresolved, texts, similarity))
        )

    labeled = _with_component(
        sketches.select("node", "digest", "doc_id", "n_shingles"), components
    )
    min_doc_ids = labeled.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    assignments = join_aggregate(labeled.drop("doc_id"), min_doc_ids, "component")
    component_id = when(col("n_shingles") > 0, col("smallest")).otherwise(col("doc_id"))
    return rows.join(assignments, "digest").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _sketch_distinct_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, its smallest ``doc_id`` and its LSH ``buckets``."""
    schema = "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>"
    sketches = (
        map_chunks(rows, partial(_sketch_chunk, similarity), schema)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            first("n_shingles").alias("n_shingles"),
            first("buckets").alias("buckets"),
        )
    )
    return materialize(sketches.withColumn("node", monotonically_increasing_id()))


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and ``pivot`` for each member of a bucket with multiple nodes."""
    members = sketches.filter(col("n_shingles") > 0).select(
        "node", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return materialize(
        join_aggregate(members, buckets.filter(col("size") > 1).drop("size"), "bucket")
    )


def _fetch_node_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Fetch each node's text from its lowest-id document, so exact duplicates do not skew the join."""
    fetched = join_groups(rows, nodes.drop("buckets"), ["doc_id", "digest"])
    return materialize(
        fetched.select("node", "n_shingles", "text").dropDuplicates(["node"])
    )


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = (
        members.filter(col("node") != col("pivot")).select("node", "pivot").distinct()
    )
    pivots = texts.select(col("node").alias("pivot"), col("text").alias("pivot_text"))
    with_texts = pairs.join(texts.select("node", "text"), "node").join(pivots, "pivot")
    return with_texts.mapInArrow(partial(_verify_candidate_pairs, similarity), _LINKS)


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, with each bucket's ``lowest`` component id."""
    members = members.select("bucket", "node", "component")
    unresolved = (
        members.groupBy("bucket")
        .agg(*_component_range())
        .filter(col("lowest") < col("highest"))
    )
    return materialize(join_aggregate(members, unresolved.drop("highest"), "bucket"))


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity is below the threshold.

    The bound assumes that the bucket's smallest text contains all of the member's non-unique shingles.
    A hash collision only makes a shingle look shared, so no edge is lost.
    """
    texts = texts.join(members.select("node").distinct(), "node", "semi")
    shingles = map_chunks(
        texts, partial(_list_shingles, similarity), "shingle bigint, owner bigint"
    )
    sole_owner = when(count("*") == 1, first("owner")).alias("node")
    unique_counts = (
        shingles.groupBy("shingle")
        .agg(sole_owner)
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    sizes = (
        texts.select("node", "n_shingles").join(unique_counts, "node", "left").fillna(0)
    )

    members = checkpoint(members.join(sizes, "node"))
    min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    n_shared = col("n_shingles") - col("n_own")
    n_union = col("n_own") + greatest("smallest", n_shared)
    return checkpoint(
        join_aggregate(members, min_sizes, "bucket").filter(
            similarity.reached(n_shared, n_union)
        )
    )


def _component_range() -> list[Column]:
    return [F.min("component").alias("lowest"), F.max("component").alias("highest")]


def _links_between_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing pairs of tiles.

    Texts are grouped by tile and component. Each group is replicated to every tile that contains a text
    from the same bucket but a different component.
    """
    tiles = _assign_tiles(members, texts, similarity.tile_shingles)
    groups = checkpoint(
        members.join(tiles, ["node", "component"])
        .select("bucket", "tile", "component")
        .distinct()
    )
    component_ranges = groups.groupBy("bucket", col("tile").alias("other_tile")).agg(
        *_component_range()
    )
    tile_pairs = (
        join_aggregate(groups, component_ranges, "bucket")
        .filter(
            (col("component") != col("lowest")) | (col("component") != col("highest"))
        )
        .select("tile", "component", "other_tile")
        .distinct()
        .withColumns(
            {
                "left": least("tile", "other_tile"),
                "right": greatest("tile", "other_tile"),
            }
        )
    )
    replicated = tiles.join(tile_pairs, ["tile", "component"]).join(
        texts.select("node", "text"), "node"
    )
    return replicated.groupBy("left", "right").applyInArrow(
        lambda table: _find_tile_edges(similarity, table), _LINKS
    )


def _assign_tiles(
    members: DataFrame, texts: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign each node a ``tile``. Any assignment is correct, but this one reduces tile comparisons.

    Nodes are partitioned by ``home``, the lowest component id in their buckets, which similar texts tend
    to share. Within a partition, a large component fills whole tiles that need no comparison with each other.
    """
    partition_keys = members.groupBy("node", "component").agg(
        F.min("lowest").alias("home")
    )
    weighted = partition_keys.join(
        texts.select("node", (col("n_shingles") + _TEXT_WEIGHT).alias("weight")), "node"
    )
    running_totals = with_running_totals(
        weighted, ["home"], ["component", "node"], ["weight"]
    )
    tile = xxhash64("home", integer_divide(col("running_weight"), tile_shingles))
    return materialize(running_totals.select("node", "component", tile.alias("tile")))


def _sketch_chunk(
    similarity: SimilarityConfig, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
    keys = band_keys(
        sets.sketches(similarity.n_bands * similarity.band_width), similarity.n_bands
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "digest": chunk["digest"],
            "n_shingles": sets.sizes,
            "buckets": to_list_array(
                keys.ravel(), np.arange(len(chunk) + 1) * similarity.n_bands
            ),
        }
    )


def _list_shingles(
    similarity: SimilarityConfig, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the chunk's distinct shingles, each with its ``owner`` node, or null if several texts contain it."""
    sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
    shingles, first_indices, counts = np.unique(
        sets.members, return_index=True, return_counts=True
    )
    owner = pa.array(
        chunk["node"].to_numpy()[list_parent_indices(sets.sizes)[first_indices]],
        mask=counts > 1,
    )
    return pa.record_batch(
        {"shingle": sets.hashes[shingles].view(np.int64), "owner": owner}
    )


def _verify_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_bytes = pc.add(
            pc.binary_length(batch["text"]), pc.binary_length(batch["pivot_text"])
        )
        for row_slice in slice_by_size(n_bytes.to_numpy(), CHUNK_BYTES):
            pairs = batch[row_slice]
            sets = ShingleSets.of(
                pa.chunked_array([pairs["text"], pairs["pivot_text"]]),
                similarity.shingle_words,
            )
            packed_keys = np.sort(
                list_parent_indices(sets.sizes) % len(pairs) << 32 | sets.members
            )
            n_shared = np.bincount(
                packed_keys[~is_run_start(packed_keys)] >> 32, minlength=len(pairs)
            )
            is_match = similarity.reached(
                n_shared, sets.sizes.reshape(2, -1).sum(axis=0) - n_shared
            )
            yield pa.record_batch(
                {"one": pairs["node"], "other": pairs["pivot"]}
            ).filter(is_match)


def _find_tile_edges(similarity: SimilarityConfig, tile_pair: pa.Table) -> pa.Table:
    """Return edges that merge components across two tiles, or within a tile paired with itself."""
    sets = ShingleSets.of(tile_pair["text"], similarity.shingle_words)
    sides = (
        np.flatnonzero(pc.equal(tile_pair["tile"], tile_pair[side]))
        for side in ("left", "right")
    )
    left, right = _prune_by_shingle_overlap(similarity, sets, *sides)
    initial_components = tile_pair["component"].to_numpy()
    sizes = sets.sizes
    components = initial_components.copy()
    shingle_mask = np.zeros(len(sets.hashes), bool)
    for text_index in left:
        right = right[right != text_index]
        candidates = right[components[right] != components[text_index]]
        shingles = sets.members[sets.offsets[text_index] : sets.offsets[text_index + 1]]
        shingle_mask[shingles] = True
        n_shared = list_sums(
            shingle_mask[sets.members_of(candidates)],
            sizes_to_offsets(sizes[candidates]),
        )
        shingle_mask[shingles] = False
        matches = candidates[
            similarity.reached(
                n_shared, sizes[text_index] + sizes[candidates] - n_shared
            )
        ]
        components[np.isin(components, components[matches])] = components[text_index]
    edges = np.unique(
        np.stack([initial_components, components])[:, initial_components != components],
        axis=1,
    )
    return pa.table({"one": edges[0], "other": edges[1]})


def _prune_by_shingle_overlap(
    similarity: SimilarityConfig, sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop texts that share too few shingles with the other side as a whole to reach the threshold."""

    def filter_candidates(texts: np.ndarray, other_texts: np.ndarray) -> np.ndarray:
        sizes = sets.sizes[texts]
        counts = np.bincount(sets.members_of(other_texts), minlength=len(sets.hashes))
        is_shared = counts[sets.members_of(texts)] > np.repeat(
            np.isin(texts, other_texts), sizes
        )
        return texts[
            similarity.reached(list_sums(is_shared, sizes_to_offsets(sizes)), sizes)
        ]

    return filter_candidates(left, right), filter_candidates(right, left)
