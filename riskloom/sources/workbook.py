"""Read raw cell values from a workbook's first sheet as strings. Dates are left as serial numbers."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def first_sheet_rows(stream: BinaryIO) -> Iterator[list[str | None]]:
    """Yield rows starting at the first non-empty one. Missing cells become None, and missing rows empty lists."""
    with ZipFile(stream) as archive:
        sheet_part, string_parts = _locate_parts(archive)
        shared_strings = [
            _extract_text(item)
            for part in string_parts
            for item in _iter_elements(archive, part, "si")
        ]
        row_no, started = 0, False
        for row in _iter_elements(archive, sheet_part, "row"):
            prev_row_no, row_no = row_no, int(row.get("r", row_no + 1))
            cells = _parse_row_cells(row, shared_strings)
            if started:
                yield from ([] for _ in range(prev_row_no + 1, row_no))
            if started := started or bool(cells):
                yield cells


def _locate_parts(archive: ZipFile) -> tuple[str, list[str]]:
    """Return the archive paths of the first sheet in tab order and of any shared string tables."""
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    relationship_id = next(
        value for name, value in first_sheet.items() if name.endswith("}id")
    )
    parts, string_parts = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
        parts[relationship.get("Id")] = part
        if relationship.get("Type").endswith("/sharedStrings"):
            string_parts.append(part)
    return parts[relationship_id], string_parts


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _namespace(element: Element) -> str:
    """Return the ``{namespace}`` prefix of an element's tag. Searching with it is faster than a wildcard."""
    return element.tag[: element.tag.find("}") + 1]


def _extract_text(item: Element) -> str:
    ns = _namespace(item)
    text = "".join(
        run.findtext(f"{ns}t", "") for run in [item, *item.findall(f"{ns}r")]
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


@cache
def _column_number(letters: str) -> int:
    if len(letters) > 3:
        raise ValueError(f"no sheet has a column {letters}")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(letters[::-1])
    )


def _parse_row_cells(row: Element, shared_strings: list[str]) -> list[str | None]:
    ns, values, column = _namespace(row), {}, 0
    for cell in row.findall(f"{ns}c"):
        column = _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
        inline_string = cell.find(f"{ns}is")
        raw_value = cell.findtext(f"{ns}v")
        cell_type = cell.get("t")
        if inline_string is not None:
            values[column] = _extract_text(inline_string)
        elif raw_value and cell_type == "s":
            values[column] = shared_strings[int(raw_value)]
        elif raw_value and cell_type == "b":
            values[column] = "true" if raw_value in ("1", "true") else "false"
        elif raw_value:
            values[column] = raw_value
    return [values.get(column) for column in range(1, max(values, default=0) + 1)]
