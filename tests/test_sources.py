"""Tests for file discovery and decoding in real directories. All corrupt content is synthetic test data."""

import io
import math
import os
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.plans.exploration import explore
from riskloom.screening import DATASET_KEYWORDS
from riskloom.sources import catalog, csv_pieces, storage
from riskloom.sources.catalog import data_files, find_datasets, list_files
from riskloom.sources.datasets import _plan_pieces, load_datasets
from riskloom.sources.decoding import parse_csv_rows, decode_pieces
from tests.sample_files import (
    parquet_bytes,
    sheet_rows_xml,
    workbook_bytes,
    write_files,
)
from tests.support import assert_same_rows, collect_column


def file_table(spark, files):
    return data_files(
        spark.createDataFrame(files.items(), "path string, content binary")
    )


def decode(spark, files):
    return load_datasets(file_table(spark, files))


def collect_file_columns(datasets):
    """Return each readable file's columns as (name, type, values) tuples, keyed by path."""
    columns_by_path = {}
    for cell in sorted(datasets.cells.collect(), key=lambda cell: cell[:3]):
        value = cell.text_value if cell.number_value is None else cell.number_value
        columns_by_path.setdefault(cell.path, {}).setdefault(cell[2:5], []).append(
            value
        )
    return {
        path: [(*key[1:], values) for key, values in columns.items()]
        for path, columns in columns_by_path.items()
    }


@pytest.fixture
def roots(tmp_path):
    write_files(
        tmp_path,
        {
            "a/DIAB_2020.csv": b"age,Outcome\n" + b"30,1\n50,0\n" * 3,
            "a/nested/deep/glucose.parquet": parquet_bytes({"mg_dl": [90.0, 110.0]}),
            "a/diab_broken.parquet": b"junk",
            "a/_diab empty ä.csv": b"",
            "a/diab.CSV": b"x\n1\n",
            "a/diab.txt": b"x\n1\n",
            "b/.pima.xlsx": workbook_bytes(sheet_rows_xml([["diet"], ["mixed"]])),
            "b/diab/other.csv": b"x\n1\n2\n3\n4\n",
            "b_old/diab.csv": b"x\n1\n",
        },
    )
    (tmp_path / "a/loop").symlink_to(tmp_path / "a")
    return [
        os.path.relpath(tmp_path / "a") + "/",
        f"file://{tmp_path}/b",
        f"{tmp_path}/absent",
    ]


def test_find_datasets_matches_file_names_recursively(spark, roots):
    catalog_df = find_datasets(spark, roots, DATASET_KEYWORDS)
    assert_same_rows(
        catalog_df.select("file_name", "file_format", "matched", "selected"),
        [
            ("DIAB_2020.csv", "csv", True, True),
            ("glucose.parquet", "parquet", True, True),
            ("diab_broken.parquet", "parquet", True, True),
            ("_diab empty ä.csv", "csv", True, True),
            (".pima.xlsx", "xlsx", True, True),
            ("other.csv", "csv", False, False),
        ],
    )


def test_flat_directory_is_listed_in_batches(tmp_path, monkeypatch):
    write_files(tmp_path, {f"{size}.csv": b"a" * size for size in range(10)})
    monkeypatch.setattr(catalog, "_ENTRIES_AT_ONCE", 4)
    batches = list(
        catalog._list_folders(
            [pa.record_batch({"path": [str(tmp_path), f"{tmp_path}/gone"]})]
        )
    )
    assert [len(batch) for batch in batches] == [4, 4, 2]
    assert_same_rows(
        pa.Table.from_batches(batches),
        [(f"{tmp_path}/{size}.csv", size, False) for size in range(10)],
    )


def test_explore_reports_unreadable_files_and_continues(spark, roots, tmp_path):
    reports = explore(spark, roots, f"{tmp_path}/out")
    errors = {
        row.path.rpartition("/")[2]: row.error for row in reports["errors"].collect()
    }
    assert errors.keys() == {"diab_broken.parquet", "_diab empty ä.csv"} and all(
        errors.values()
    )
    means_df = reports["profiles"].filter("readable").select("column_name", "mean")
    assert_same_rows(
        means_df, [("age", 40.0), ("Outcome", 0.5), ("mg_dl", 100.0), ("diet", None)]
    )
    assert collect_column(reports["texts"], "top_value") == ["mixed"]
    assert collect_column(reports["classes"], "n_rows") == [3, 3]
    assert sorted(collect_column(reports["correlations"], "r")) == pytest.approx(
        [-1, -1, 1, 1]
    )
    assert (
        max(
            len(rows or [])
            for rows in collect_column(reports["previews"], "first_rows")
        )
        == 5
    )


def test_explore_previews_all_files_when_no_keyword_matches(spark, roots, tmp_path):
    reports = explore(spark, roots, f"{tmp_path}/out", keywords=["insulin"])
    assert reports.keys() == {"files", "columns", "errors", "previews"}
    assert reports["files"].count() == reports["previews"].count() == 6
    preview = reports["previews"].filter("path LIKE '%other.csv'").first()
    assert (preview.n_rows, preview.first_rows) == (4, [["1"], ["2"], ["3"]])


def test_explore_returns_empty_reports_when_all_roots_are_missing(spark, tmp_path):
    assert (
        explore(spark, [f"{tmp_path}/absent"], f"{tmp_path}/out")["previews"].count()
        == 0
    )


def test_csv_parsing_edge_cases(spark):
    lines = [
        "﻿",
        'n,"a, b",n,ok',
        '1,"two',
        "",
        'lines, ""quoted""",NA,TRUE',
        "",
        " 2 ,5'10\"",
        '3,"NA",.5,false',
    ]
    text = "\r\n".join(lines)
    assert collect_file_columns(decode(spark, {"x.csv": text.encode()})) == {
        "x.csv": [
            ("n", "long", [1, 2, 3]),
            ("a, b", "string", ['two\r\n\r\nlines, "quoted"', "5'10\"", None]),
            ("n", "double", [None, None, 0.5]),
            ("ok", "boolean", ["true", None, "false"]),
        ]
    }


def test_any_parse_error_marks_entire_file_unreadable(spark):
    valid_csv = b"a,b\n" + b"1,2\n" * 130_000
    corrupt_files = {
        "long row.csv": valid_csv + b"1,2,\n",
        "latin.csv": valid_csv + b"\xe9,2\n",
        "open quote.csv": b'a\n"never closed\n',
        "blank.csv": b"\n\n",
        "text.xlsx": b"a,b\n",
        "no cells.xlsx": workbook_bytes(""),
        "cut.parquet": parquet_bytes({"a": [1]})[:-9],
    }
    datasets = decode(
        spark,
        corrupt_files | {"header.csv": b"a,b\n", "good.csv": b"a\n" + b"x" * 200_000},
    )
    assert sorted(collect_column(datasets.errors, "path")) == sorted(corrupt_files)
    assert collect_file_columns(datasets) == {
        "good.csv": [("a", "string", ["x" * 200_000])]
    }
    assert collect_column(
        datasets.columns.filter("path = 'header.csv'"), "column_type"
    ) == ["string", "string"]


def test_xlsx_parsing_edge_cases(spark):
    rows_xml = sheet_rows_xml(
        [["n", "flag", "text"], [None, True, 1.50], [2, None, "NA"]]
    )
    rows_xml += '<row r="5"><c><v>3</v></c><c s="1"/><c t="s"><v>0</v></c><c r="AA5"><v>9</v></c></row>'
    shared_strings = (
        "<si><r><t>rich </t></r><r><t>text_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    assert collect_file_columns(
        decode(spark, {"x.xlsx": workbook_bytes(rows_xml, shared_strings)})
    ) == {
        "x.xlsx": [
            ("n", "double", [None, 2, None, 3]),
            ("flag", "boolean", ["true", None, None, None]),
            ("text", "string", ["1.5", None, None, "rich text\r"]),
        ]
    }


def test_parquet_column_types_follow_file_schema(spark):
    content = parquet_bytes(
        {
            "small": pa.array([1, None], pa.int8()),
            "single": pa.array([0.1, math.nan], pa.float32()),
            "far": [-math.inf, 1e-300],
            "price": [Decimal("1.25"), None],
            "text": pa.array(["NA", "7"]).dictionary_encode(),
            "day": [date(2025, 1, 2), None],
            "nested": [[1, 2], None],
        }
    )
    assert collect_file_columns(decode(spark, {"x.parquet": content})) == {
        "x.parquet": [
            ("small", "long", [1, None]),
            ("single", "double", [0.10000000149011612, None]),
            ("far", "double", [-math.inf, 1e-300]),
            ("price", "double", [1.25, None]),
            ("text", "string", ["NA", "7"]),
            ("day", "string", ["2025-01-02", None]),
            ("nested", "string", ["[1, 2]", None]),
        ]
    }


@pytest.mark.parametrize(
    ("source", "piece_bytes"), [("folder", 64), ("folder", 1000), ("table", 64)]
)
def test_chunked_reads_match_whole_file_reads(spark, tmp_path, source, piece_bytes):
    notes = [
        "plain",
        '"a,b,c,d\n\nsecond ""line"""',
        "5'10\"",
        "é体",
        '"' + "long\n" * 30 + '"',
    ]
    text = "no,note\n" + "".join(f"{i},{notes[i % 7 % 5]}\n" for i in range(60))
    files = {
        "notes.csv": text.encode(),
        "late fault.csv": text.encode() + b"1,2,3\n",
        "late bad byte.csv": text.encode() + b"\xe9\n",
        "open quote.csv": b'no,note\n1,"' + b"never closed\n" * 100,
        "late header.csv": b"\xef\xbb\xbf"
        + b"\r\n" * 100
        + b'"long\n'
        + b"name" * 50
        + b'",b\r'
        + b"1\r" * 600,
        "groups.parquet": parquet_bytes({"no": range(100)}, row_group_size=7),
        "sheet.xlsx": workbook_bytes(sheet_rows_xml([["no"], [1], [2]])),
    }
    write_files(tmp_path, files)
    files_df = file_table(
        spark, {f"{tmp_path}/{name}": content for name, content in files.items()}
    )
    source_df = (
        files_df
        if source == "table"
        else data_files(list_files(spark, [str(tmp_path)]))
    )
    whole = load_datasets(files_df)
    chunked = load_datasets(source_df, piece_bytes)
    assert_same_rows(chunked.files, whole.files)
    assert (
        collect_file_columns(chunked) == collect_file_columns(whole)
        and len(collect_file_columns(whole)) == 4
    )


@given(st.text('a,"\r\n', max_size=16), st.integers(0, 16))
def test_resumed_scan_finds_same_row_boundary_as_parser(text, offset):
    def is_row_boundary(length):
        try:
            list(parse_csv_rows(io.StringIO(text[:length], newline="")))
        except ValueError:
            return False
        return text[length - 1] in "\r\n"

    state, _ = csv_pieces.scan(text[:offset].encode(), 0)
    expected = next(
        (
            end - offset
            for end in range(offset + 1, len(text) + 1)
            if is_row_boundary(end)
        ),
        0,
    )
    assert csv_pieces.scan(text[offset:].encode(), state)[1] == expected


def test_multiline_csv_is_split_into_balanced_non_overlapping_chunks(spark):
    content = b"no,note\n" + b"".join(
        b'%d,"%b"\n' % (i, b"line\n" * 40) for i in range(400)
    )
    chunk_size = len(content) // 16 + 1
    chunks_df = _plan_pieces(
        file_table(spark, {"x.csv": content}), chunk_size, 16
    ).orderBy("start")
    chunks = collect_column(chunks_df, "content")
    assert (
        len(chunks) == 16
        and max(map(len, chunks)) < 1.1 * chunk_size
        and b"".join(chunks) == content
    )


def test_roots_without_scheme_resolve_to_default_file_system(
    spark, tmp_path, monkeypatch, caplog
):
    write_files(tmp_path, {"data/x.csv": b"a\n"})
    monkeypatch.setattr(
        storage, "qualified", lambda spark, path: f"file:{tmp_path}{path}"
    )
    assert collect_column(list_files(spark, ["/data", "/gone"]), "path") == [
        f"{tmp_path}/data/x.csv"
    ]
    assert "/gone, which does not exist" in caplog.text


@pytest.mark.parametrize("file_format", catalog.FORMATS)
def test_storage_error_fails_task_instead_of_marking_file_unreadable(
    monkeypatch, file_format
):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    file_system = SimpleNamespace(
        open_input_file=lambda path: FailingStream(bytes(100))
    )
    monkeypatch.setattr(storage, "locate_in_task", lambda path: (file_system, path))
    chunk = {"path": "x", "file_format": file_format, "start": 0, "end": 100}
    with pytest.raises(catalog.StorageError):
        list(decode_pieces([pa.RecordBatch.from_pylist([chunk])]))
