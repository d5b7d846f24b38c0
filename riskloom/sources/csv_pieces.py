"""Split large CSV files at row boundaries, allowing for line breaks inside quoted cells.

Whether a line break is quoted depends on all preceding bytes. Each byte range is therefore scanned once,
in parallel, for every possible initial parser state. Chaining the resulting state transitions in file
order gives the offset of the first row in each range.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.sources.decoding import piece_bytes, iter_pieces

# Parser states, and the shortest prefix that puts the parser in each one.
_QUOTE_WOULD_OPEN, _IN_PLAIN_CELL, _IN_QUOTES = range(3)
_STATE_PREFIXES = (b",", b"x", b'"')

_QUOTE = rb'(?:(?<![^,\r\n])("(?:[^"]++|"")*+")|(?<=[^,\r\n])")'
_UP_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTE)
_FIRST_ROW = re.compile(rb'(?:[^"\r\n]++|%b)*+[\r\n]' % _QUOTE)

_SCAN_SCHEMA = "path string, start bigint, end bigint, is_blank boolean, closings array<bigint>, row_ends array<bigint>"


def align_to_row_boundaries(ranges: DataFrame) -> DataFrame:
    """Align the ``start`` and ``end`` of each file's consecutive byte ranges to row boundaries.

    The first range of a file contains its header. ``never_closes`` flags a range that ends inside quotes.
    """
    return (
        ranges.mapInArrow(_scan_ranges, _SCAN_SCHEMA)
        .groupBy("path")
        .applyInArrow(
            _resolve_row_boundaries,
            "path string, start bigint, end bigint, never_closes boolean",
        )
    )


def scan(content: bytes, state: int) -> tuple[int, int]:
    """Return the parser state after ``content`` and the offset of its first row boundary (0 if none)."""
    text = _STATE_PREFIXES[state] + content
    balanced_match = _UP_TO_OPEN_QUOTE.match(text)
    row_match = _FIRST_ROW.match(text)
    if balanced_match.end() < len(text):
        end_state = _IN_QUOTES
    else:
        # A quote right after a closing quote forms an escaped quote, which resumes the quoted cell.
        would_open = text[-1] in b",\r\n" or balanced_match.end(1) == len(text)
        end_state = _QUOTE_WOULD_OPEN if would_open else _IN_PLAIN_CELL
    return end_state, row_match.end() - 1 if row_match else 0


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in iter_pieces(batches):
        try:
            content = piece_bytes(piece).removeprefix(b"" if piece.start else BOM_UTF8)
        except (FileNotFoundError, PermissionError):
            # The decoder hits the same error and reports it for this file only.
            content = b""
        end_states, row_ends = zip(
            *(scan(content, state) for state in range(len(_STATE_PREFIXES)))
        )
        result = {
            "is_blank": not content.strip(b"\r\n"),
            "closings": end_states,
            "row_ends": row_ends,
        }
        yield pa.RecordBatch.from_pylist(
            [{"path": piece.path, "start": piece.start, "end": piece.end, **result}]
        )


def _resolve_row_boundaries(file: pa.Table) -> pa.Table:
    ranges = file.sort_by("start").to_pylist()
    boundaries, state, seen_content = [0], _QUOTE_WOULD_OPEN, False
    for byte_range in ranges:
        if seen_content and (row_end := byte_range["row_ends"][state]):
            boundaries.append(byte_range["start"] + row_end)
        state, seen_content = (
            byte_range["closings"][state],
            seen_content or not byte_range["is_blank"],
        )
    return pa.table(
        {
            "path": file["path"][: len(boundaries)],
            "start": boundaries,
            "end": [*boundaries[1:], ranges[-1]["end"]],
            "never_closes": [
                boundary == boundaries[-1] and state == _IN_QUOTES
                for boundary in boundaries
            ],
        }
    )
