"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

A corpus folder contains shards and a Parquet ``manifest`` that lists them in order. Each shard has two files:

``NAME.ids``    the concatenated token ids of its documents, as little-endian unsigned integers: 16-bit
                if the vocabulary fits, otherwise 32-bit.
``NAME.index``  a header, followed by document boundaries and document ids as two Elias-Fano sequences.
                At a thousand tokens per document, this takes under 2 bytes each instead of 16.

Each task attempt writes uniquely named files, and only attempts accepted by Spark are recorded in the
manifest. Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from riskloom.llm.arrays import slice_by_size, sizes_to_offsets
from riskloom.llm.elias_fano import EliasFano
from riskloom.llm.text import iter_chunks, id_and_text
from riskloom.llm.tokenizing import (
    ENCODING_CHUNK_BYTES,
    Tokens,
    serialize_token_ids,
    load_encoder,
)
from riskloom.operators.ordering import with_running_totals
from riskloom.runtime import checkpoint, ship_package
from riskloom.sources import storage

# Header layout: magic bytes, bytes per token id and the shard's minimum document id.
_HEADER = struct.Struct("<6sHq")
_MAGIC_BYTES = b"EFTOK1"
_TOKENS_PER_READ = 1 << 20
_DOCS_PER_READ = 1 << 16
_DOCS_PER_SHARD = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 26,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first; rows with duplicate ids
    are all written, ordered by text hash. Other columns are ignored, and empty input produces an empty
    manifest. Shards roll over shortly after reaching ``shard_tokens``, always at a document boundary.
    ``folder`` must be accessible to all executors and must not already contain a corpus.
    """
    spark = docs.sparkSession
    folder = storage.qualified(spark, folder)
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    ship_package(spark)
    sort_keys = ["doc_id", xxhash64("text")]
    # Salt with the partition id so that a large run of duplicate rows can be split across range partitions.
    partitioned = docs.select(*id_and_text()).repartitionByRange(
        *sort_keys, spark_partition_id()
    )
    sorted_docs = partitioned.sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_shards, folder, tokenizer_path, end_id, shard_tokens
    )
    shards = checkpoint(
        sorted_docs.mapInArrow(
            write_partition, "name string, n_docs bigint, n_tokens bigint"
        )
    )
    totals = with_running_totals(
        shards.withColumn("one", lit(1)), [], ["name"], ["one", "n_tokens"]
    )
    manifest = totals.select(
        (col("running_one") - 1).cast("int").alias("shard"),
        *shards.columns,
        (col("running_n_tokens") - col("n_tokens")).alias("start"),
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a tokenized corpus as one row per document, using one task per shard.

    The columns are ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and
    ``ids``, a binary column of little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    folder = storage.qualified(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartitionById(max(1, manifest.count()), "shard").mapInArrow(
        partial(_read_shards, folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenShard:
    """Random access to a shard's documents by index. Does not require a Spark session."""

    def __init__(self, folder: str, name: str):
        self._file_system, self._path = storage.locate_in_task(f"{folder}/{name}")
        with self._file_system.open_input_stream(f"{self._path}.index") as index_file:
            magic, self._id_width, self._smallest_id = _HEADER.unpack(
                index_file.read(_HEADER.size)
            )
            if magic != _MAGIC_BYTES:
                raise ValueError(f"{name} is not a shard of token ids")
            self._boundaries = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids(*self.boundaries(index, index + 1))

    def boundaries(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents in ``[start, stop)``, plus the end offset of the last one."""
        return self._boundaries.select(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the document ids at indices ``[start, stop)``."""
        indices = np.arange(start, stop) - (len(self) - self._doc_ids.count)
        non_null_ids = (
            self._doc_ids.select(indices[indices >= 0]).view(np.int64)
            + self._smallest_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(indices) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at token offsets ``[start, stop)``."""
        with self._file_system.open_input_file(f"{self._path}.ids") as file:
            content = file.read_at(
                int(stop - start) * self._id_width, int(start) * self._id_width
            )
        return np.frombuffer(content, f"<u{self._id_width}", int(stop - start))


def _write_shards(
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(tokenizer_path)
    id_width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
    encoded_chunks = (
        (
            chunk["doc_id"].drop_null().to_numpy().copy(),
            encoder.encode(chunk["text"]).ended_by(end_id),
        )
        for chunk in iter_chunks(batches, min(shard_tokens, ENCODING_CHUNK_BYTES))
    )
    for shard_idx, first_chunk in enumerate(encoded_chunks):
        name = f"{TaskContext.get().partitionId():08d}-{shard_idx:06d}-{uuid.uuid4().hex[:12]}"
        n_docs, n_tokens = _write_shard(
            folder, name, id_width, shard_tokens, chain([first_chunk], encoded_chunks)
        )
        yield pa.record_batch(
            {"name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )


def _write_shard(
    folder: str,
    name: str,
    id_width: int,
    shard_tokens: int,
    encoded_chunks: Iterator[tuple[np.ndarray, Tokens]],
) -> tuple[int, int]:
    """Write chunks from the iterator until the shard is full. Return its document and token counts."""
    file_system, location = storage.locate_in_task(folder)
    file_system.create_dir(location)
    doc_ids, sizes, n_docs, n_tokens = [], [], 0, 0
    with file_system.open_output_stream(f"{location}/{name}.ids") as file:
        for non_null_ids, tokens in encoded_chunks:
            file.write(tokens.ids.astype(f"<u{id_width}"))
            doc_ids.append(non_null_ids)
            sizes.append(np.diff(tokens.offsets))
            n_docs, n_tokens = n_docs + len(sizes[-1]), n_tokens + len(tokens.ids)
            if n_tokens >= shard_tokens or n_docs >= _DOCS_PER_SHARD:
                break
    doc_ids = np.concatenate(doc_ids)
    min_doc_id = doc_ids[0] if len(doc_ids) else 0
    with file_system.open_output_stream(f"{location}/{name}.index") as file:
        file.write(_HEADER.pack(_MAGIC_BYTES, id_width, min_doc_id))
        file.write(EliasFano.encode(sizes_to_offsets(np.concatenate(sizes))).to_bytes())
        file.write(EliasFano.encode(doc_ids - min_doc_id).to_bytes())
    return n_docs, n_tokens


def _read_shards(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        shard = TokenShard(folder, entry["name"])
        for start in range(0, len(shard), _DOCS_PER_READ):
            stop = min(start + _DOCS_PER_READ, len(shard))
            doc_ids = shard.doc_ids(start, stop)
            boundaries = shard.boundaries(start, stop)
            for doc_slice in slice_by_size(np.diff(boundaries), _TOKENS_PER_READ):
                offsets = boundaries[doc_slice.start : doc_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": serialize_token_ids(
                            shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
