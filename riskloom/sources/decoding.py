"""Decode file bytes into rows of string cells. This is the only ingestion step that runs in Python.

Spark's built-in readers cannot read thousands of files with different schemas in one scan, and a job
per file would leave the cluster idle. Instead, each task tokenises *pieces* (byte ranges of a single
file), and Spark handles missing values, type inference and statistics.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskloom.sources.catalog import StorageError, open_file
from riskloom.sources.workbook import first_sheet_rows

CELLS_PER_BATCH = 250_000
ROW_TOO_LONG = "a row has more cells than the header"
OPEN_QUOTE = "a quoted cell is never closed"

_STRING_LIST = pa.list_(pa.string())

# A record is either a data row or a piece's trailing summary, which has a null row number.
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "row_no": pa.int64(),
        "cells": _STRING_LIST,
        "n_rows": pa.int64(),
        "widest_row": pa.int64(),
        "n_stray_cells": pa.int64(),
        "column_names": _STRING_LIST,
        "unique_names": _STRING_LIST,
        "declared_types": _STRING_LIST,
        "error": pa.string(),
    }
)


class Piece(NamedTuple):
    """A byte range of a file. Its bytes come from ``content`` if set, and otherwise from ``path``."""

    path: str
    file_format: str
    start: int
    end: int
    content: bytes | None = None
    never_closes: bool | None = None


def iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    """Yield the pieces in a task's input batches one at a time."""
    for batch in batches:
        yield from (
            Piece(**batch.slice(index, 1).to_pylist()[0])
            for index in range(batch.num_rows)
        )


def piece_bytes(piece: Piece) -> bytes:
    """Read the bytes of a piece."""
    if piece.content is not None:
        return piece.content
    with open_file(piece.path) as stream:
        stream.seek(piece.start)
        return stream.read(piece.end - piece.start)


def unique_names(header: Sequence[str]) -> list[str]:
    """Deduplicate column names like pandas: ``Unnamed: 0`` for a blank first name, ``a.1`` for a second ``a``.

    Spark column names are case-insensitive, so ``A`` is also a duplicate of ``a``.
    """
    original = {name.lower() for name in header}
    assigned = {}
    for position, name in enumerate(header):
        if not name or name.lower() in assigned:
            base_name = name or f"Unnamed: {position}"
            candidates = chain(
                [base_name], (f"{base_name}.{suffix}" for suffix in count(1))
            )
            name = next(
                c
                for c in candidates
                if c.lower() not in original and c.lower() not in assigned
            )
        assigned[name.lower()] = name
    return list(assigned.values())


def decode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode pieces into record batches. CSV pieces must be aligned to row boundaries."""
    pending, n_bytes = [], 0
    for records in chain.from_iterable(map(_decode_piece, iter_pieces(batches))):
        pending.append(records)
        n_bytes += records.nbytes
        if n_bytes >= 1 << 20:
            yield pa.concat_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _decode_piece(piece: Piece) -> Iterator[pa.RecordBatch]:
    piece_key = {"path": piece.path, "start": piece.start}
    summary = piece_key | {"n_rows": 0, "widest_row": 0, "n_stray_cells": 0}
    try:
        for cells in _DECODERS[piece.file_format](piece, summary):
            columns = {
                field.name: pa.nulls(len(cells), field.type) for field in RECORD_SCHEMA
            }
            columns |= {
                name: pa.repeat(value, len(cells)) for name, value in piece_key.items()
            }
            columns |= {
                "row_no": np.arange(len(cells)) + summary["n_rows"] + 1,
                "cells": cells,
            }
            summary["n_rows"] += len(cells)
            summary["widest_row"] = max(
                summary["widest_row"], pc.max(cells.value_lengths()).as_py() or 0
            )
            yield pa.record_batch(columns, schema=RECORD_SCHEMA)
    except (StorageError, MemoryError):
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception type, depending on where the corruption is.
        summary["error"] = f"{type(error).__name__}: {error}"
    if "column_names" in summary:
        summary["unique_names"] = unique_names(summary["column_names"])
    yield pa.RecordBatch.from_pylist([summary], RECORD_SCHEMA)


def _open_source_file(piece: Piece) -> BinaryIO:
    return open_file(piece.path) if piece.content is None else io.BytesIO(piece.content)


def _read_header(rows: Iterator[list], summary: dict) -> int:
    header = next(rows, None)
    if header is None:
        raise ValueError("the file is empty")
    summary["column_names"] = [name or "" for name in header]
    return len(header)


def _pad_row(row: list, width: int) -> list:
    if len(row) > width:
        raise ValueError(ROW_TOO_LONG)
    return row + [None] * (width - len(row))


def _batch_rows(rows: Iterable[list]) -> Iterator[pa.ListArray]:
    batch, n_cells = [], 0
    for row in rows:
        batch.append(row)
        n_cells += len(row)
        if n_cells >= CELLS_PER_BATCH:
            yield pa.array(batch, _STRING_LIST)
            batch, n_cells = [], 0
    if batch:
        yield pa.array(batch, _STRING_LIST)


def parse_csv_rows(lines: Iterable[str]) -> Iterator[list[str]]:
    """Yield the cells of each CSV row, skipping blank lines."""
    csv.field_size_limit(sys.maxsize)
    row = []
    # The sentinel blank line parses as an empty row unless it falls inside an unterminated quote.
    for row in csv.reader(chain(lines, ["\n"])):
        if row:
            yield row
    if row:
        raise ValueError(OPEN_QUOTE)


def _decode_csv(piece: Piece, summary: dict) -> Iterator[pa.ListArray]:
    """Decode a CSV piece. Only a file's first piece has the header, so rows in later pieces are not padded."""
    if piece.never_closes:
        raise ValueError(OPEN_QUOTE)
    encoding = "utf-8" if piece.start else "utf-8-sig"
    rows = parse_csv_rows(
        io.TextIOWrapper(io.BytesIO(piece_bytes(piece)), encoding, newline="")
    )
    try:
        if not piece.start:
            width = _read_header(rows, summary)
            rows = (_pad_row(row, width) for row in rows)
        yield from _batch_rows(rows)
    except UnicodeDecodeError:
        raise ValueError("the text is not valid UTF-8") from None


def _decode_workbook(piece: Piece, summary: dict) -> Iterator[pa.ListArray]:
    """Decode a workbook's first sheet, dropping and counting cells beyond the last header column."""

    def fit_to_header(row: list) -> list:
        summary["n_stray_cells"] += sum(cell is not None for cell in row[width:])
        return _pad_row(row[:width], width)

    with _open_source_file(piece) as stream:
        rows = first_sheet_rows(stream)
        width = _read_header(rows, summary)
        yield from _batch_rows(map(fit_to_header, rows))


def _declared_type(kind: pa.DataType) -> str:
    if pa.types.is_dictionary(kind):
        return _declared_type(kind.value_type)
    if pa.types.is_integer(kind):
        return "long"
    if pa.types.is_floating(kind) or pa.types.is_decimal(kind):
        return "double"
    return "boolean" if pa.types.is_boolean(kind) else "string"


def _cast_to_string(column: pa.Array) -> pa.Array:
    """Cast a column to strings so that numbers round-trip exactly. NaN becomes null."""
    if pa.types.is_floating(column.type):
        column = column.cast(pa.float64())
        column = pc.if_else(pc.is_nan(column), None, column)
    try:
        return column.cast(pa.string())
    except (pa.ArrowNotImplementedError, pa.ArrowInvalid):
        return pa.array(
            [None if v is None else str(v) for v in column.to_pylist()], pa.string()
        )


def _to_row_arrays(batch: pa.RecordBatch) -> pa.ListArray:
    column_major = pa.concat_arrays(
        [_cast_to_string(column) for column in batch.columns]
    )
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(batch.num_columns, -1).T.ravel()
    )
    return pa.FixedSizeListArray.from_arrays(row_major, batch.num_columns).cast(
        _STRING_LIST
    )


def _decode_parquet(piece: Piece, summary: dict) -> Iterator[pa.ListArray]:
    with _open_source_file(piece) as stream:
        size = stream.seek(0, io.SEEK_END)
        file = pq.ParquetFile(stream)
        schema = file.schema_arrow
        n_groups = file.num_row_groups
        summary |= {
            "column_names": schema.names,
            "declared_types": list(map(_declared_type, schema.types)),
        }
        if row_groups := [
            group
            for group in range(n_groups)
            if piece.start <= group * size // n_groups < piece.end
        ]:
            batch_size = CELLS_PER_BATCH // max(len(schema), 1) + 1
            yield from map(
                _to_row_arrays,
                file.iter_batches(batch_size, row_groups, use_threads=False),
            )


_DECODERS = {"csv": _decode_csv, "xlsx": _decode_workbook, "parquet": _decode_parquet}
