"""Streaming job that catalogues the shape of each dataset as its file arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.parsing import contains_any
from riskloom.operators.dataset_reports import shapes
from riskloom.runtime import checkpoint
from riskloom.sources.catalog import data_files
from riskloom.sources.datasets import load_datasets
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.job import StreamingJob


class DatasetCatalogue(StreamingJob):
    """Maintains one row per ingested data file, with its shape or read error."""

    @property
    def table(self) -> KeyedTable:
        """The catalogue table, keyed by file path."""
        schema = (
            "path string, matched boolean, readable boolean, n_rows bigint, n_columns int, "
            "n_missing bigint, error string"
        )
        return self._table("catalogue", schema, "path")

    def start(
        self, files: DataFrame, roots: Sequence[str] | None, keywords: Sequence[str]
    ) -> StreamingQuery:
        """Consume a stream of ``path`` and ``content``, such as Spark's ``binaryFile`` source."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            matches_keyword = contains_any(substring_index("path", "/", -1), keywords)
            datasets = load_datasets(batch_df, keep=checkpoint)
            self.table.upsert(
                shapes(datasets).withColumn("matched", matches_keyword), batch_id
            )

        return self._for_each_batch(data_files(files, roots), upsert_batch)
