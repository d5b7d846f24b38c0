"""Checkpoint the output of each pipeline stage so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from riskloom.sources.versions import VersionedFolder, replace_table


def publish_stages(
    docs: DataFrame,
    stages: Mapping[str, Callable[[DataFrame], DataFrame]],
    output_path: str,
    other_inputs: Sequence[DataFrame] = (),
) -> dict[str, DataFrame]:
    """Run the stages in order, publish each result under ``output_path`` and return the tables by name.

    A stage is skipped if it was already published with the same upstream stages and the same data in
    ``docs`` and ``other_inputs`` (any additional tables the stages read). Stages are identified by name
    only, so rename a stage when its configuration changes. Partially written tables are never read.
    """
    spark, tables = docs.sparkSession, {}
    lineage = [_table_checksum(df) for df in (docs, *other_inputs)]
    for name, stage in stages.items():
        lineage.append(name)
        folder = VersionedFolder(
            spark,
            f"{output_path}/{name}/{hashlib.sha256(repr(lineage).encode()).hexdigest()[:16]}",
        )
        if not folder.versions():
            replace_table(stage(docs), folder.root)
        docs = tables[name] = spark.read.parquet(folder.latest())
    return tables


def _table_checksum(df: DataFrame) -> tuple:
    """Compute a checksum of the schema and rows that is independent of row order and partitioning."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20)")
    return df.schema.simpleString(), *df.agg(count("*"), F.sum(row_hash)).first()
