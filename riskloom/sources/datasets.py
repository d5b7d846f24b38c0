"""Load CSV, workbook and Parquet files with heterogeneous schemas into a common set of DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.parsing import (
    inferred_type,
    parse_boolean,
    without_missing_tokens,
)
from riskloom.operators.joins import join_group_stats, side_by_side
from riskloom.runtime import (
    checkpoint,
    materialize,
    ship_package,
    repartition_small_scan,
)
from riskloom.sources import decoding
from riskloom.sources.csv_pieces import align_to_row_boundaries

PIECE_BYTES = 64 * 1024 * 1024

# Splitting adds two stages, which is not worth the overhead for files below this size.
MIN_PIECE_BYTES = 16 * 1024 * 1024

Materializer = Callable[[DataFrame], DataFrame]

_PIECE_KEY = ["path", "start"]
_HEADER_FIELDS = ("column_names", "unique_names", "declared_types")
_log = logging.getLogger(__name__)


def is_numeric(column_type: Column) -> Column:
    """Return whether a dataset column type is numeric."""
    return column_type.isin("long", "double")


def number_value(cell: Column, column_type: Column) -> Column:
    """Cast a cell to double if its column is numeric; otherwise return null."""
    return when(is_numeric(column_type), cell.try_cast("double"))


def text_value(cell: Column, column_type: Column) -> Column:
    """Return string cells unchanged, boolean cells as "true" or "false", and null for other types."""
    boolean_text = parse_boolean(cell).cast("string")
    return when(column_type == "string", cell).when(
        column_type == "boolean", boolean_text
    )


@dataclass(frozen=True)
class Datasets:
    """Metadata and decoded rows for a set of files.

    ``files`` has one row per file: ``path``, ``readable``, ``error``, ``n_rows``, the original
    ``column_names``, their ``unique_names``, ``declared_types``, and ``n_stray_cells``, the number of
    workbook cells with no header. ``decoded_rows`` has ``path``, a 1-based ``row_no`` and ``cells``, an
    array of strings with nulls for missing values. It may include rows from a file that failed partway
    through decoding, so join it with the readable ``files``, as ``rows_of`` does.
    """

    files: DataFrame
    decoded_rows: DataFrame

    @property
    def errors(self) -> DataFrame:
        """The path and error message of each unreadable file."""
        return self.files.where(~col("readable")).select("path", "error")

    @cached_property
    def columns(self) -> DataFrame:
        """One row per column of each readable file, with its type and missing value count."""
        headers = self.files.select(
            "*", posexplode("column_names").alias("pos", "column_name")
        )
        headers = headers.select(
            "path",
            "pos",
            "column_name",
            "n_rows",
            get("declared_types", "pos").alias("declared"),
        )
        cell = col("col")
        column_stats = (
            self.decoded_rows.select("path", posexplode("cells"))
            .groupBy("path", "pos")
            .agg(
                inferred_type(cell).alias("inferred"),
                count_if(cell.isNull()).alias("n_missing"),
            )
        )
        readable_columns = side_by_side(headers, column_stats, ["path", "pos"]).dropna(
            subset="n_rows"
        )
        return checkpoint(
            readable_columns.select(
                "path",
                (col("pos") + 1).alias("column_no"),
                "column_name",
                coalesce("declared", "inferred", lit("string")).alias("column_type"),
                "n_rows",
                coalesce("n_missing", lit(0)).alias("n_missing"),
            )
        )

    @property
    def schemas(self) -> DataFrame:
        """One row per readable file: ``column_names`` and ``column_types``."""
        header = sort_array(
            collect_list(struct("column_no", "column_name", "column_type"))
        )
        return self.columns.groupBy("path").agg(
            header["column_name"].alias("column_names"),
            header["column_type"].alias("column_types"),
        )

    def rows_of(self, selected_files: DataFrame) -> DataFrame:
        """Join the decoded rows to ``selected_files``, which has readable ``path`` values and columns to add."""
        return join_group_stats(self.decoded_rows, selected_files, ["path"])

    @cached_property
    def cells(self) -> DataFrame:
        """One row per cell, with at most one of ``number_value`` and ``text_value`` set."""
        cell = col("col")
        column_type = get("column_types", "pos")
        return (
            self.rows_of(self.schemas)
            .select("*", posexplode("cells"))
            .select(
                "path",
                "row_no",
                (col("pos") + 1).alias("column_no"),
                get("column_names", "pos").alias("column_name"),
                column_type.alias("column_type"),
                number_value(cell, column_type).alias("number_value"),
                text_value(cell, column_type).alias("text_value"),
            )
        )

    @property
    def losses(self) -> DataFrame:
        """The files that were not fully read, each with its ``error`` or ``n_stray_cells``."""
        is_incomplete = ~col("readable") | (col("n_stray_cells") > 0)
        return self.files.where(is_incomplete).select("path", "error", "n_stray_cells")

    def report_losses(self, path: str) -> None:
        """Write ``losses`` to ``path`` and log a warning if there are any."""
        observation = Observation()
        self.losses.observe(observation, F.count("*").alias("files")).write.parquet(
            path
        )
        if count := observation.get.get("files"):
            _log.warning(
                "%d files are unreadable or have cells under no header; see %s",
                count,
                path,
            )


def load_datasets(
    files: DataFrame, piece_bytes: int = PIECE_BYTES, keep: Materializer = materialize
) -> Datasets:
    """Decode catalogued files once into the shared folder. A corrupt file does not affect the others.

    Files are read from the ``content`` column if present, and otherwise from their paths.
    Large files are split into pieces and decoded in parallel. ``keep`` materializes the decoded
    rows; Spark can clean up a ``checkpoint`` automatically, but not a table.
    """
    ship_package(files.sparkSession)
    total_bytes, max_bytes = (
        size or 0 for size in files.agg(F.sum("n_bytes"), F.max("n_bytes")).collect()[0]
    )
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, total_bytes // piece_bytes
    )
    piece_bytes = min(piece_bytes, max(total_bytes // n_tasks, MIN_PIECE_BYTES))
    if max_bytes > piece_bytes:
        summaries, rows = _decode_in_pieces(files, piece_bytes, n_tasks, keep)
    else:
        ranges = files.withColumns({"start": lit(0), "end": col("n_bytes")})
        repartitioned = (
            repartition_small_scan(ranges)
            if "content" in files.columns
            else ranges.repartition(n_tasks)
        )
        summaries, rows = _decode(repartitioned, keep)
    readable = col("error").isNull()
    metadata_columns = [
        when(readable, col(n)).alias(n)
        for n in ("n_rows", *_HEADER_FIELDS, "n_stray_cells")
    ]
    return Datasets(
        summaries.select(
            "path", readable.alias("readable"), "error", *metadata_columns
        ),
        rows.select("path", "row_no", "cells"),
    )


def _decode(pieces: DataFrame, keep: Materializer) -> tuple[DataFrame, DataFrame]:
    """Decode pieces and return their summaries and rows, numbered from 1 within each piece."""
    records = _select_piece_columns(pieces).mapInArrow(
        decoding.decode_pieces, from_arrow_schema(decoding.RECORD_SCHEMA)
    )
    cells = when(col("path").endswith(".parquet"), col("cells")).otherwise(
        transform("cells", without_missing_tokens)
    )
    records = keep(records.withColumn("cells", cells))
    is_row = col("row_no").isNotNull()
    return (
        records.where(~is_row).drop("row_no", "cells"),
        records.where(is_row).select(*_PIECE_KEY, "row_no", "cells"),
    )


def _select_piece_columns(ranges: DataFrame) -> DataFrame:
    return ranges.select(
        [name for name in decoding.Piece._fields if name in ranges.columns]
    )


def _repartition_ranges(ranges: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition byte ranges, slicing any inline ``content`` first so each shuffles only its own bytes."""
    if "content" in ranges.columns:
        start = col("start").cast("int")
        end = col("end").cast("int")
        ranges = ranges.withColumn(
            "content", substring("content", start + 1, end - start)
        )
    return _select_piece_columns(ranges).repartition(n_tasks)


def _split_into_byte_ranges(files: DataFrame, step: Column) -> DataFrame:
    """Explode each file into one row per range of up to ``step`` bytes."""
    size = col("n_bytes")
    starts = sequence(lit(0), greatest(size - 1, lit(0)), step)
    return files.withColumn("start", explode(starts)).withColumn(
        "end", least(col("start") + step, size)
    )


def _plan_pieces(files: DataFrame, piece_bytes: int, n_tasks: int) -> DataFrame:
    """Split CSV files at row boundaries, and Parquet files read from storage at row group boundaries.

    Workbooks (at most a million rows) and Parquet files that fit in the ``content`` column are not split.
    """
    size = col("n_bytes")
    file_format = col("file_format")
    is_large_csv = (file_format == "csv") & (size > piece_bytes)
    large_csv = files.where(is_large_csv)
    aligned = align_to_row_boundaries(
        _repartition_ranges(
            _split_into_byte_ranges(large_csv, lit(piece_bytes)), n_tasks
        )
    )
    by_row_group = (file_format == "parquet") & lit("content" not in files.columns)
    other_ranges = _split_into_byte_ranges(
        files.where(~is_large_csv), when(by_row_group, piece_bytes).otherwise(size + 1)
    )
    pieces = join_group_stats(large_csv, aligned, ["path"]).unionByName(
        other_ranges, allowMissingColumns=True
    )
    return _repartition_ranges(pieces, n_tasks)


def _decode_in_pieces(
    files: DataFrame, piece_bytes: int, n_tasks: int, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each file's summary and its rows, numbered across pieces and padded to the header width."""
    summaries, rows = _decode(_plan_pieces(files, piece_bytes, n_tasks), keep)
    cumulative_window = Window.partitionBy("path").orderBy("start")
    piece_offsets = summaries.select(
        *_PIECE_KEY,
        (F.sum("n_rows").over(cumulative_window) - col("n_rows")).alias("offset"),
        F.max(array_size("column_names")).over(cumulative_window).alias("width"),
    )
    padding = array_repeat(lit(None).cast("string"), col("width") - F.size("cells"))
    rows = join_group_stats(rows, piece_offsets, _PIECE_KEY).withColumns(
        {"row_no": col("row_no") + col("offset"), "cells": concat("cells", padding)}
    )
    row_width_error = when(
        F.max("widest_row") > F.max(array_size("column_names")),
        f"ValueError: {decoding.ROW_TOO_LONG}",
    )
    file_summaries = summaries.groupBy("path").agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_stray_cells")],
        *[F.min(name).alias(name) for name in _HEADER_FIELDS],
        coalesce(F.min("error"), row_width_error).alias("error"),
    )
    return file_summaries, rows
