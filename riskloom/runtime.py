"""Spark runtime utilities: shared scratch space, checkpointing and package distribution."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from importlib import resources

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.sources import storage

_setup_lock = threading.RLock()
_applied_setting = weakref.WeakKeyDictionary()
_shipped_to = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if configured_dir and _applied_setting.get(sc) != configured_dir:
            sc.setCheckpointDir(configured_dir)
            _applied_setting[sc] = configured_dir
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="riskloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, preserving its partitioning."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[int]]:
    """Checkpoint the DataFrame and observe aggregate counts in the same pass. Null metrics become 0."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(aggregates))]
    checkpointed_df = checkpoint(
        df.observe(
            observation, *[agg.alias(name) for agg, name in zip(aggregates, names)]
        )
    )
    metrics = observation.get
    return checkpointed_df, [metrics.get(name) or 0 for name in names]


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize the DataFrame as a shared Parquet table so readers can prune columns and partitions."""
    path = work_folder(df.sparkSession, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive work. Large scans are unchanged.

    Spark splits a few small files into one partition per core, but those without a row group are empty.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    is_small = n_partitions < n_cores or (
        n_partitions == n_cores and 0 < len(df.inputFiles()) < n_cores
    )
    return df.repartition(n_cores) if is_small else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted statistics, via Arrow to avoid starting Python workers."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write each table as Parquet to ``<output_dir>/<name>``."""
    writes = [
        partial(df.write.parquet, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    run_concurrently(spark, *writes)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so Python tasks can import it."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _shipped_to:
            return
        path = work_folder(spark, __package__) + ".zip"
        storage.write_bytes(spark, path, _zip_package())
        sc.addPyFile(path)
        _shipped_to.add(sc)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    pending = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
