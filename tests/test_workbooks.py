"""Tests for workbook ingestion. All files built here, valid or corrupt, are synthetic."""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter
from datetime import timedelta
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    RECEIVED_AT,
    parse_timestamp,
    create_df,
    make_line,
    make_workbook,
    make_workbook_from_xml,
)
from tillhouse.plans import stages
from tillhouse.queries import layers, quality
from tillhouse.sources import schemas, workbooks, xlsx

TEXTS = st.text(
    st.characters(
        min_codepoint=32, exclude_categories=["Cs", "Cn"], exclude_characters="_"
    ),
    min_size=1,
)
CELLS = st.none() | st.floats(allow_nan=False, allow_infinity=False) | TEXTS


def decode_workbooks(spark, *contents: bytes) -> list[tuple]:
    """Decode the workbooks and return each row's sheet row number and eight column values."""
    landing_df = create_df(
        spark,
        [(str(i), RECEIVED_AT, content) for i, content in enumerate(contents)],
        schemas.WORKBOOKS,
    )
    return collect_rows(
        workbooks.extract_bronze_rows(workbooks.decode(landing_df))
        .orderBy("file_name", "sheet_row")
        .drop("file_name")
    )


def truncate_part(content: bytes, part_name: str, keep_bytes: int) -> bytes:
    """Return a copy of the workbook with one ZIP entry truncated to `keep_bytes`."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for part in source.namelist():
            target.writestr(
                part, source.read(part)[: keep_bytes if part == part_name else None]
            )
    return buffer.getvalue()


@given(rows=st.lists(st.tuples(CELLS, CELLS, CELLS), max_size=12), shared=st.booleans())
def test_arbitrary_cell_values_round_trip(rows, shared):
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(rows, 2)
        if row != (None, None, None)
    ]
    status, _, actual = xlsx.read_first_sheet(make_workbook(rows, "abc", shared), "abc")
    assert (status, actual) == (xlsx.OK if expected else xlsx.EMPTY, expected)


def test_sheet_spanning_multiple_reads_and_batches_is_fully_decoded(spark):
    lines = [
        make_line(str(i), time=parse_timestamp("2024-01-01") + timedelta(seconds=i))
        for i in range(12_000)
    ]
    assert decode_workbooks(spark, make_workbook(lines)) == [
        (row_number, *line) for row_number, line in enumerate(lines, 2)
    ]


@pytest.mark.parametrize("numbered", [True, False])
@pytest.mark.parametrize("bytes_per_read", [7, 300, 2_000])
def test_sheet_splits_cover_each_row_exactly_once(
    monkeypatch, numbered, bytes_per_read
):
    monkeypatch.setattr(xlsx, "ROWS_PER_TURN", 90)
    monkeypatch.setattr(xlsx, "BYTES_PER_READ", bytes_per_read)
    rows_xml = '<row r="1"><c t="str"><v>a</v></c></row>'
    rows_xml += "".join(
        f'<row r="{row_number}"><c><v>{row_number}</v></c></row>'
        for row_number in range(2, 1_000)
    )
    content = make_workbook_from_xml(
        rows_xml if numbered else re.sub(r' r="\d+"', "", rows_xml)
    )
    splits = [
        xlsx.read_first_sheet(content, "a", split_index, 3)[2]
        for split_index in range(3)
    ]
    assert sorted(sum(splits, [])) == [
        (row_number, row_number) for row_number in range(2, 1_000)
    ]
    assert max(map(len, splits)) < 400


def test_file_split_across_tasks_has_single_status(spark, monkeypatch):
    lines = [make_line(str(i)) for i in range(5_000)]
    # Write the text "Ellipsis" into a numeric cell, far enough down the sheet that only one task reads it.
    corrupt = make_workbook(
        [*lines[:3_000], make_line(quantity=Ellipsis), *lines[3_000:]]
    )
    contents = [
        make_workbook(lines),
        corrupt,
        make_workbook(lines, header="abcdefgh"),
        make_workbook([make_line()]),
        make_workbook([]),
        b"",
    ]
    landing_df = create_df(
        spark,
        [(str(i), RECEIVED_AT, content) for i, content in enumerate(contents)],
        schemas.WORKBOOKS,
    )
    unsplit_result = workbooks.decode(landing_df).toArrow()
    monkeypatch.setattr(workbooks, "SMALLEST_SHARE", 1)
    monkeypatch.setattr(workbooks, "BYTES_PER_TASK", len(corrupt) // 4)
    assert Counter(unsplit_result["status"].to_pylist()) == {
        "ok": 5_001,
        "unreadable": 2,
        "missing_columns": 1,
        "empty": 1,
    }
    assert_same_rows(workbooks.decode(landing_df), unsplit_result)


def test_cells_are_cast_to_column_types(spark):
    timestamp = parse_timestamp("2024-02-29 23:59:59")
    rows = [
        [
            536365,
            "007",
            " mug ",
            3.0,
            timestamp + timedelta(milliseconds=600),
            1.005,
            17850,
            "UK",
        ],
        [1e20, 12.5, 42, 1.5, "n/a", "n/a", "17850", 0],
        [None] * 8,
        [None, None, None, "6", 1e9, None, None, None],
    ]
    assert decode_workbooks(spark, make_workbook(rows, shared=False)) == [
        (
            2,
            "536365",
            "007",
            " mug ",
            3,
            parse_timestamp("2024-03-01"),
            1.005,
            17850.0,
            "UK",
        ),
        (3, "100000000000000000000", "12.5", "42", None, None, None, None, "0"),
        (5, *[None] * 8),
    ]


def test_columns_are_matched_by_header_and_extras_are_ignored(spark):
    rows = [["checked", *reversed(make_line())], ["only a note"]]
    assert decode_workbooks(
        spark, make_workbook(rows, ["Note", *reversed(schemas.HEADERS)])
    ) == [(2, *make_line())]


def test_parses_rich_text_escapes_and_cells_without_references():
    strings_xml = "<si><r><t>red </t></r><r><t>mug_x000D_</t></r><rPh><t>reading aid</t></rPh></si>"
    header_xml = "".join(
        f'<c t="inlineStr"><is><t>{header}</t></is></c>' for header in "ab"
    )
    rows_xml = f'<row>{header_xml}</row><row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>a</v></c></row>'
    content = make_workbook_from_xml(
        rows_xml, strings_xml, '<workbookPr date1904="1"/>'
    )
    assert xlsx.read_first_sheet(content, "ab") == (
        xlsx.OK,
        True,
        [(2, "red mug\r", "a")],
    )


def test_supports_1904_date_system(spark):
    header_xml = "".join(
        f'<c t="inlineStr"><is><t>{header}</t></is></c>' for header in schemas.HEADERS
    )
    rows_xml = f'<row>{header_xml}</row><row><c r="E2"><v>1.5</v></c></row>'
    content = make_workbook_from_xml(rows_xml, "", '<workbookPr date1904="1"/>')
    assert decode_workbooks(spark, content)[0][5] == parse_timestamp("1904-01-02 12:00")


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"InvoiceNo,StockCode",
        make_workbook([make_line()])[:-30],
        truncate_part(make_workbook([make_line()] * 500), "xl/sheet2.xml", 50_000),
        truncate_part(make_workbook([make_line()]), "xl/strings.xml", 0),
        make_workbook_from_xml('<row><c t="s"><v>7</v></c></row>'),
    ],
    ids=[
        "no bytes",
        "text",
        "cut off",
        "sheet cut off",
        "no strings",
        "unknown string",
    ],
)
def test_corrupt_file_returns_no_rows(content):
    assert xlsx.read_first_sheet(content, schemas.HEADERS) == (
        xlsx.UNREADABLE,
        False,
        [],
    )


def test_audit_reports_file_status_and_original_of_each_duplicate(spark):
    valid_workbook = make_workbook(
        [
            make_line(time="2024-03-01"),
            make_line(time=None),
            make_line(time="2024-01-01"),
        ]
    )
    files = [
        ("a", RECEIVED_AT + timedelta(days=1), valid_workbook),
        ("c", RECEIVED_AT, valid_workbook),
        ("b", RECEIVED_AT, valid_workbook),
        ("d", RECEIVED_AT, make_workbook([])),
        ("e", RECEIVED_AT, make_workbook([make_line()], schemas.HEADERS[:-1])),
        ("f", RECEIVED_AT, b"?"),
        ("g", RECEIVED_AT, b"?"),
    ]
    audit_df = workbooks.build_landing_audit(create_df(spark, files, schemas.WORKBOOKS))
    ok_result = ("ok", 3, parse_timestamp("2024-01-01"), parse_timestamp("2024-03-01"))
    empty_stats = (0, None, None)
    expected_by_file = {
        "a": (*ok_result, "b"),
        "b": (*ok_result, None),
        "c": (*ok_result, "b"),
        "d": ("empty", *empty_stats, None),
        "e": ("missing_columns", *empty_stats, None),
        "f": ("unreadable", *empty_stats, None),
        "g": ("unreadable", *empty_stats, "f"),
    }
    assert_same_rows(
        audit_df,
        [
            (file_name, len(content), *expected_by_file[file_name])
            for file_name, _, content in files
        ],
    )


def test_directory_ingest_overwrites_bronze_and_records_rejected_files(
    spark, house, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "sound.xlsx").write_bytes(make_workbook([make_line(), make_line()]))
    (landing_dir / "broken.xlsx").write_bytes(b"?")
    (landing_dir / "readme.txt").write_text("not a workbook")
    for _ in range(2):
        counts = stages.ingest_workbooks(
            house, workbooks.read_workbook_files(spark, str(landing_dir))
        )
        assert counts == {"lines": 2, "rejected_files": 1}
    ((file_name, status),) = collect_rows(house.layer("bronze").read("rejected_files"))
    assert file_name.endswith("/broken.xlsx") and status == xlsx.UNREADABLE


def read_workbook_reference(content: bytes) -> list[tuple]:
    """Parse a workbook independently of the production reader. Only the generated workbooks' layout is supported."""

    def find_elements(part: str, tag: str):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node) -> str:
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        return (
            shared_strings[int(get_text(cell))]
            if cell_type == "s"
            else get_text(cell) if cell_type else float(get_text(cell))
        )

    def cast_value(header: str, value):
        if header in ("InvoiceNo", "StockCode", "Description", "Country"):
            return f"{value:.0f}" if isinstance(value, float) else value
        if not isinstance(value, float):
            return None
        if header == "InvoiceDate":
            return parse_timestamp("1899-12-30") + timedelta(
                seconds=round(value * 86_400)
            )
        return (
            (int(value) if value.is_integer() else None)
            if header == "Quantity"
            else value
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return []
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item) for item in find_elements("sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )
    rel_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    (sheet_rel,) = (
        rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
        if rel.getAttribute("Id") == rel_id
    )
    cells_by_row = {
        int(row.getAttribute("r")): {
            cell.getAttribute("r")[0]: parse_cell(cell) for cell in row.childNodes
        }
        for row in find_elements(
            sheet_rel.getAttribute("Target").removeprefix("/xl/"), "row"
        )
    }
    column_letters = {
        header: letter
        for letter, header in cells_by_row.pop(1).items()
        if header in schemas.HEADERS
    }
    return [
        (
            row_number,
            *(
                cast_value(header, cells.get(column_letters[header]))
                for header in schemas.HEADERS
            ),
        )
        for row_number, cells in cells_by_row.items()
        if len(column_letters) == len(schemas.HEADERS)
        and cells.keys() & column_letters.values()
    ]


def test_generated_workbooks_match_reference_reader(spark, medium_dir):
    landing_files = pq.read_table(f"{medium_dir}/invoice_workbooks.parquet").to_pylist()
    expected = [
        (file["file_name"], *row)
        for file in landing_files
        for row in read_workbook_reference(file["file_bytes"])
    ]
    assert len(expected) > 1000
    assert_same_rows(layers.bronze_ingest_workbooks(spark, medium_dir), expected)

    audit_df = quality.workbook_landing_audit(spark, medium_dir).filter("status = 'ok'")
    assert dict(collect_rows(audit_df.select("file_name", "row_count"))) == Counter(
        row[0] for row in expected
    )
