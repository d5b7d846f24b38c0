"""Sample file builders and an in-memory reference reader for validating the Spark reader."""

import csv
import io
import math
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.functions.parsing import MISSING_TOKENS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def parquet_bytes(table, **options):
    buffer = io.BytesIO()
    pq.write_table(pa.table(table), buffer, **options)
    return buffer.getvalue()


def sheet_rows_xml(rows):
    """Serialize rows of Python values as worksheet XML, omitting cells whose value is None."""

    def serialize_cell(cell_ref, value):
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        cell_type = "b" if isinstance(value, bool) else "n"
        return (
            ""
            if value is None
            else f'<c r="{cell_ref}" t="{cell_type}"><v>{value + 0}</v></c>'
        )

    return "".join(
        f'<row r="{row_number}">{"".join(serialize_cell(f"{chr(65 + i)}{row_number}", v) for i, v in enumerate(row))}</row>'
        for row_number, row in enumerate(rows, start=1)
    )


def workbook_bytes(rows_xml, shared_xml=""):
    """Build an XLSX workbook whose first worksheet is stored second in the archive, as sheet2.xml."""
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets><sheet name="rows" sheetId="2" r:id="b"/>'
            '<sheet name="about" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_xml}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)


def as_number(cell):
    """Return a float or numeric string as a finite float, or None for any other value."""
    if isinstance(cell, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII
    ):
        cell = float(cell)
    return cell if isinstance(cell, float) and math.isfinite(cell) else None


def read_reference_columns(path, content):
    """Return (name, type, values) for each column, with numbers as floats, or None if the file is unreadable."""
    try:
        if path.endswith(".parquet"):
            table = pq.ParquetFile(io.BytesIO(content)).read()
            return [
                _convert_typed_column(*pair)
                for pair in zip(table.column_names, table.columns)
            ]
        header, *rows = (
            _parse_sheet(content) if path.endswith(".xlsx") else _parse_csv(content)
        )
    except (ValueError, zipfile.BadZipFile):
        return None
    if any(len(row) > len(header) for row in rows):
        return None
    return [
        _infer_column(name, [row.get(column_key, "") for row in rows])
        for column_key, name in header.items()
    ]


def _parse_csv(content):
    lines = io.StringIO(content.decode("utf-8-sig"), newline="")
    return [dict(enumerate(row)) for row in csv.reader(lines) if row]


def _parse_sheet(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        part_exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def extract_text(node):
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(extract_text, node.childNodes))
        )

    shared_strings = [
        extract_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    lookups = {"s": shared_strings, "b": ["false", "true"]}

    def parse_cell(cell):
        lookup = lookups.get(cell.getAttribute("t"))
        return lookup[int(extract_text(cell))] if lookup else extract_text(cell)

    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    sheet_part = relationships[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    return [
        {
            cell.getAttribute("r").rstrip("0123456789"): parse_cell(cell)
            for cell in row.childNodes
        }
        for row in find_elements(sheet_part, "row")
    ]


def _infer_column(name, raw_values):
    cells = [None if text in MISSING_TOKENS else text for text in raw_values]
    non_null_cells = [cell for cell in cells if cell is not None]
    if cells and all(as_number(cell) is not None for cell in non_null_cells):
        is_long = all(
            cell and not set(cell) & set(".eE") and abs(int(cell)) < 2**63
            for cell in cells
        )
        return (
            name,
            "long" if is_long else "double",
            [as_number(cell) for cell in cells],
        )
    if cells and all(cell.lower() in ("true", "false") for cell in non_null_cells):
        return name, "boolean", [cell and cell.lower() for cell in cells]
    return name, "string", cells


def _convert_typed_column(name, values):
    type_mapping = {
        "int": "long",
        "double": "double",
        "float": "double",
        "bool": "boolean",
    }
    data_type = type_mapping.get(str(values.type).rstrip("0123456789"), "string")
    convert = {"string": str, "boolean": lambda value: str(value).lower()}.get(
        data_type, float
    )
    return (
        name,
        data_type,
        [None if v is None or v != v else convert(v) for v in values.to_pylist()],
    )
