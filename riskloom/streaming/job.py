"""Shared streaming infrastructure: job folder layout, on-disk state store and idempotent writes.

No job sets a watermark. Forms, diagnoses and redelivered duplicates can arrive arbitrarily late, and
each record must still count exactly once. State is therefore retained indefinitely, in RocksDB
rather than on the heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources.keyed_table import KeyedTable

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


@contextmanager
def _default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query can copy them at startup."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamingJob:
    """Base class for jobs that store their checkpoint and tables in ``folder`` and resume from it.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without
    one, it processes all available data and terminates.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _default_settings(self.spark, _STATE_STORE_SETTINGS):
            return writer.trigger(**self._trigger).start()

    def _for_each_batch(
        self, changes: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        return self._start(
            changes.writeStream.outputMode("update").foreachBatch(process_batch)
        )


def store_changes(table: KeyedTable, changes: DataFrame, batch: int) -> DataFrame:
    """Upsert the output of a stateful operator and return the stored rows.

    A batch that is replayed after a restart is not written again. It is still computed, because
    Spark commits an operator's state only after its output has been fully consumed.
    """
    if table.has_batch(batch):
        changes.write.format("noop").mode("append").save()
    return table.upsert(changes, batch)
