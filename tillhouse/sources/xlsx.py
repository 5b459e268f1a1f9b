"""Extract cell values from xlsx files, the only step of workbook ingestion that Spark cannot do natively.

An xlsx file is a zip archive of XML parts (ECMA-376). This module is serialized to the executors with each task, so
it must not import the rest of the package.
"""

from __future__ import annotations

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

OK = "ok"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
UNREADABLE = "unreadable"
ROWS_PER_BATCH = 10_000
BYTES_PER_READ = 16 * 1024
# When a sheet is split across tasks, rows are assigned round-robin in blocks of this size.
ROWS_PER_TURN = 2_000
# Errors raised by corrupt, encrypted or non-xlsx files. Anything else, such as running out of memory, fails the task.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)
# Control characters and the underscore are escaped as _xHHHH_.
_ESCAPE = re.compile("_x(00[01][0-9A-F]|005F)_")
_ROW_START = re.compile(rb'<(?:\w+:)?row r="(\d+)"')

Cell = str | float | None


def decode_batches(
    batches: Iterator[pa.RecordBatch], headers: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode (file ID, bytes, split index, split count) rows into one row per non-empty sheet row.

    A split with no data yields a single status row. The output columns are the file ID, status, 1904 date system flag
    and row number, followed by a text column and a numeric column per header.
    """

    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*records))
        values = [
            [cell if type(cell) is cell_type else None for cell in cells]
            for cells in columns[4:]
            for cell_type in (str, float)
        ]
        return pa.record_batch(columns[:4] + values, schema=schema)

    placeholder_rows = [(None,) * (1 + len(headers))]
    buffer = []
    for batch in batches:
        for split in zip(*batch.columns):
            file_id, content, split_index, num_splits = (
                value.as_py() for value in split
            )
            status, dates_from_1904, rows = read_first_sheet(
                content, headers, split_index, num_splits
            )
            for row in rows or placeholder_rows:
                buffer.append((file_id, status, dates_from_1904, *row))
                if len(buffer) == ROWS_PER_BATCH:
                    yield to_record_batch(buffer)
                    buffer = []
    if buffer:
        yield to_record_batch(buffer)


def read_first_sheet(
    content: bytes, headers: Sequence[str], split_index: int = 0, num_splits: int = 1
) -> tuple[str, bool, list[tuple]]:
    """Return the file's status, its 1904 date system flag and the non-empty rows of its first sheet.

    Each row holds its row number followed by the values for `headers`. Only rows assigned to `split_index` are
    returned. Rows are buffered until the whole sheet has been read, so a partially corrupt file returns none. The
    format limits a sheet to 1,048,576 rows.
    """

    def is_in_split(row_no: int) -> bool:
        return row_no // ROWS_PER_TURN % num_splits == split_index

    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook_part = _read_relationships(archive, "")["officeDocument"]
            workbook = ElementTree.fromstring(archive.read(workbook_part))
            parts = _read_relationships(archive, workbook_part)
            sheet_attrs = {
                key.rpartition("}")[2]: value
                for key, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
            }
            shared_strings = (
                _iter_children(_pieces(archive, parts["sharedStrings"]), "*")
                if "sharedStrings" in parts
                else ()
            )
            sheet_chunks = _skip_rows(
                _pieces(archive, parts[sheet_attrs["id"]]), is_in_split
            )
            required_columns, rows = [None], []
            for row_no, cells in _iter_sheet_rows(
                sheet_chunks, [_text(item) for item in shared_strings]
            ):
                if row_no == 1:
                    columns_by_header = {
                        title: column_no for column_no, title in reversed(cells.items())
                    }
                    required_columns = [
                        columns_by_header.get(header) for header in headers
                    ]
                elif is_in_split(row_no) and not cells.keys().isdisjoint(
                    required_columns
                ):
                    rows.append((row_no, *map(cells.get, required_columns)))
    except _CORRUPT_FILE_ERRORS:
        return UNREADABLE, False, []
    if None in required_columns:
        return MISSING_COLUMNS, False, []
    dates_from_1904 = any(
        options.get("date1904") in ("1", "true")
        for options in workbook.findall("{*}workbookPr")
    )
    return OK if rows else EMPTY, dates_from_1904, rows


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return parts


def _pieces(archive: zipfile.ZipFile, part: str) -> Iterator[bytes]:
    with archive.open(part) as stream:
        while chunk := stream.read(BYTES_PER_READ):
            yield chunk


def _skip_rows(
    sheet_chunks: Iterable[bytes], is_in_split: Callable[[int], bool]
) -> Iterator[bytes]:
    """Skip most rows of other splits without parsing them. Skipped ranges run between start tags of numbered rows."""
    buffer, first_row = b"", 0
    for chunk in sheet_chunks:
        match = _ROW_START.search(chunk)
        offset, next_row = (match.start(), int(match[1])) if match else (len(chunk), 0)
        is_same_block = (
            1 < first_row < next_row
            and first_row // ROWS_PER_TURN == next_row // ROWS_PER_TURN
        )
        if is_in_split(first_row) or not is_same_block:
            yield buffer + chunk[:offset]
        buffer, first_row = chunk[offset:], next_row
    yield buffer


def _iter_sheet_rows(
    sheet_chunks: Iterable[bytes], shared_strings: list[str | None]
) -> Iterator[tuple[int, dict]]:
    """Yield each row's number and its non-empty cells, keyed by column number.

    A row or cell without an explicit reference takes the position after the previous one.
    """
    column_number = lru_cache(maxsize=None)(_column_number)
    row_no = 0
    for row in _iter_children(sheet_chunks, "*/{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        cells = {}
        value_tag = row.tag.removesuffix("row") + "v"
        for cell in row:
            column_no = (
                column_number(cell.get("r", "").rstrip(string.digits)) or column_no + 1
            )
            value = _parse_cell_value(cell, cell.findtext(value_tag), shared_strings)
            if value is not None:
                cells[column_no] = value
        yield row_no, cells


def _parse_cell_value(
    cell: Element, raw_value: str | None, shared_strings: list[str | None]
) -> Cell:
    if not raw_value:
        return next((_text(child) for child in cell if child.tag.endswith("is")), None)
    cell_type = cell.get("t", "n")
    if cell_type == "n":
        return float(raw_value)
    return shared_strings[int(raw_value)] if cell_type == "s" else raw_value


def _text(item: Element) -> str | None:
    """Return a string item's text, joining rich text runs and excluding phonetic hints, or None if it is empty."""
    text_tag = item.tag[:-2] + "t"
    text = "".join(
        [
            run.text or ""
            for part in item
            if not part.tag.endswith("rPh")
            for run in part.iter(text_tag)
        ]
    )
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    ) or None


def _iter_children(xml_chunks: Iterable[bytes], parent_path: str) -> Iterator[Element]:
    """Stream the children of the element at `parent_path`, discarding each so the full tree is never in memory."""
    builder = ElementTree.TreeBuilder()
    # A wrapper root element gives access to the document while it is still being parsed.
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    for chunk in xml_chunks:
        parser.feed(chunk)
        for parent in document.findall(parent_path):
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )
