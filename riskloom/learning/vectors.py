"""Arrow-to-NumPy conversion and tree aggregation of per-task vectors."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.columns import integer_divide

# Must be a power of two so that each level of ``reduce_partial_sums`` sums whole binary subtrees.
MAX_FAN_IN = 32

# Up to this many partial sums are added on the driver, as another stage is not worth the overhead.
MAX_COLLECTED_PARTIALS = 4

_PARTIAL_SUMS_ARROW_SCHEMA = pa.schema(
    {"slot": pa.int32(), "part": pa.int32(), "vector": pa.binary()}
)
PARTIAL_SUMS_SCHEMA = from_arrow_schema(_PARTIAL_SUMS_ARROW_SCHEMA)


def as_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def build_partial_sums_batch(
    partition_id: int, vectors: Mapping[int, np.ndarray]
) -> pa.RecordBatch:
    """Serialize a task's partial sum for each slot as a record batch matching ``PARTIAL_SUMS_SCHEMA``."""
    columns = [
        list(vectors),
        [partition_id] * len(vectors),
        [v.tobytes() for v in vectors.values()],
    ]
    return pa.record_batch(columns, schema=_PARTIAL_SUMS_ARROW_SCHEMA)


def reduce_partial_sums(partial_sums: DataFrame, n_parts: int) -> dict[int, np.ndarray]:
    """Sum the vectors from partitions 0 to ``n_parts`` - 1 for each slot.

    The reduction tree has a fixed shape, so rounding does not depend on task completion order. Per slot, each
    task receives at most ``MAX_FAN_IN`` vectors and the driver collects at most ``MAX_COLLECTED_PARTIALS``.
    """

    def sum_siblings(siblings: pa.Table) -> pa.Table:
        parent_id = siblings["part"][0].as_py() // MAX_FAN_IN
        return pa.table(
            build_partial_sums_batch(
                parent_id, _sum_vectors_by_slot(siblings.to_pylist())
            )
        )

    while n_parts > MAX_COLLECTED_PARTIALS:
        partial_sums = (
            partial_sums.withColumn("parent", integer_divide(col("part"), MAX_FAN_IN))
            .groupBy("slot", "parent")
            .applyInArrow(sum_siblings, PARTIAL_SUMS_SCHEMA)
        )
        n_parts = -(-n_parts // MAX_FAN_IN)
    return _sum_vectors_by_slot(partial_sums.collect())


def pairwise_sum(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """Sum vectors by repeatedly adding adjacent pairs. The result matches ``reduce_partial_sums`` bit for bit."""
    while len(vectors) > 1:
        vectors = [sum(pair[1:], pair[0]) for pair in batched(vectors, 2)]
    return vectors[0]


def _sum_vectors_by_slot(rows: list) -> dict[int, np.ndarray]:
    vectors_by_slot = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["part"]):
        vectors_by_slot[row["slot"]].append(np.frombuffer(row["vector"]))
    return {slot: pairwise_sum(vectors) for slot, vectors in vectors_by_slot.items()}
