"""Builders for small test inputs. All rows, names and corrupt files are synthetic."""

from __future__ import annotations

import io
import math
import random
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.model.silver import clean
from tillhouse.sources import schemas

parse_timestamp = datetime.fromisoformat
RECEIVED_AT = parse_timestamp("2025-01-01")
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def make_line(
    invoice="1",
    code="A",
    name="mug",
    quantity=1,
    time="2024-01-01",
    price=1.0,
    customer=1.0,
    country="UK",
) -> tuple:
    """Build a raw invoice line."""
    return (
        invoice,
        code,
        name,
        quantity,
        parse_timestamp(time) if isinstance(time, str) else time,
        price,
        customer,
        country,
    )


def to_feed_rows(
    lines: Iterable[tuple], first_id: int = 1, received: datetime = RECEIVED_AT
) -> list[tuple]:
    """Convert raw invoice lines to feed rows with consecutive IDs."""
    return [(line_id, received, *line) for line_id, line in enumerate(lines, first_id)]


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: StructType | str = schemas.BRONZE,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_silver_df(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    return clean(create_df(spark, lines))


def write_tables(
    output_dir: Path, lines=(), feed=(), corrections=(), workbooks=(), csv_lines=()
) -> str:
    """Write the five raw tables as Parquet and return the output directory."""
    output_dir.mkdir(exist_ok=True)
    for name, rows, schema in [
        ("lines", lines, schemas.BRONZE),
        ("feed", feed, schemas.FEED),
        ("corrections", corrections, schemas.CORRECTIONS),
        ("workbooks", workbooks, schemas.WORKBOOKS),
        ("csv_lines", csv_lines, schemas.TEXT_LINES),
    ]:
        pq.write_table(
            create_arrow_table(rows, schema), output_dir / f"invoice_{name}.parquet"
        )
    return str(output_dir)


def make_workbook(
    rows: Sequence[Sequence],
    header: Sequence[str] = schemas.HEADERS,
    shared: bool = True,
) -> bytes:
    """Build an xlsx file from a header and rows. Datetimes become Excel serial dates and None cells are omitted."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if isinstance(value, datetime):
            value = (value - parse_timestamp("1899-12-30")) / timedelta(days=1)
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'
        if shared:
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells_xml = "".join(
            render_cell(f"{chr(ord('A') + index)}{row_number}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    rows_xml = "".join(
        render_row(row_number, values)
        for row_number, values in enumerate([header, *rows], 1)
    )
    return make_workbook_from_xml(
        rows_xml, "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    )


def make_workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", properties_xml: str = ""
) -> bytes:
    """Build an xlsx file whose first worksheet is stored as sheet2.xml and whose second worksheet is empty."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = '<sheets><sheet name="Invoices" r:id="r1"/><sheet name="Draft" r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties_xml}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData/></worksheet>',
        "xl/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def generate_edge_case_lines(
    count: int, seed: int, customers: int = 40, codes: int = 14
) -> list[tuple]:
    """Generate invoice lines with nulls, duplicates, ties and boundary timestamps.

    The keys are skewed: one customer and one stock code each appear in about a third of the lines.
    """
    rng = random.Random(seed)
    # Cover year ends, a leap day and both DST transitions, with empty months in between.
    base_times = [
        "2022-12-31 23:00",
        "2023-01-31 23:30",
        "2023-03-12 01:30",
        "2023-04-02 09:00",
        "2023-11-05 00:30",
    ]
    base_times += [
        "2023-12-31 23:00",
        "2024-02-29 12:00",
        "2024-03-10 02:00",
        "2024-06-30 23:00",
        "2024-07-20 10:00",
    ]
    descriptions = [
        "mug",
        " Mug ",
        "\N{NO-BREAK SPACE}MUG\N{IDEOGRAPHIC SPACE}",
        "\tmug",
        "maß",
        "",
        " ",
    ]
    descriptions += [
        "茶碗",
        "\N{TEACUP WITHOUT HANDLE}",
        "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    ]

    def sample_value(default, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.12 else default

    lines = []
    while len(lines) < count:
        invoice = rng.choice(["", "", "", "", "", "C", "c", " C"]) + str(
            rng.randrange(count // 3)
        )
        customer = 1.0 if rng.random() < 0.33 else float(rng.randrange(customers))
        timestamp = parse_timestamp(rng.choice(base_times)) + timedelta(
            minutes=rng.choice([0, 29, 30, 59, 60, 61, 90, 121])
        )
        country = rng.choice(["UK", "UK", " UK ", "uk", "Île"])
        for _ in range(rng.choice([1, 2, 5, 9])):
            product_id = 0 if rng.random() < 0.33 else rng.randrange(codes)
            line = make_line(
                sample_value(invoice, ""),
                sample_value(f"P{product_id}", "p1", " P1", ""),
                sample_value(
                    f"item {product_id}",
                    *descriptions[product_id % 9 : product_id % 9 + 2],
                ),
                sample_value(rng.choice([1, 1, 2, 3, 12]), 0, -1, -2, 50_000),
                sample_value(timestamp, timestamp + timedelta(seconds=1)),
                sample_value(
                    rng.choice([1.005, 2.5, 2.675, 0.125]),
                    0.0,
                    -1.0,
                    0.001,
                    99.99,
                    math.nan,
                    math.inf,
                ),
                sample_value(customer, 2.5, 3.5, -7.0, 1e12, math.nan, -math.inf),
                sample_value(country, "", "\tUK"),
            )
            lines += [line] * rng.choice([1, 1, 1, 1, 2])
    return lines + [
        make_line(customer=1001.0, time=None, country=None),
        make_line(customer=1002.0, invoice="C1", code="returned only"),
        make_line(customer=1003.0, quantity=None, code="never counted", name=None),
        make_line(customer=1004.0, invoice=None),
    ]


def generate_edge_case_feed(seed: int) -> list[tuple]:
    """Generate shuffled edge-case feed rows with about 10% duplicates and delays around the one-day lateness threshold."""
    rng = random.Random(seed)
    delays = [
        timedelta(minutes=minutes)
        for minutes in (-5, 1, 24 * 60, 24 * 60 + 1, 400 * 24 * 60)
    ]
    feed = [
        (line_id, (line[4] or RECEIVED_AT) + rng.choice(delays), *line)
        for line_id, line in enumerate(
            generate_edge_case_lines(300, seed, customers=50, codes=17)
        )
    ]
    feed += rng.sample(feed, 30)
    rng.shuffle(feed)
    return feed


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all five raw tables with edge-case rows and return the output directory."""
    rng = random.Random(seed)
    lines = generate_edge_case_lines(900, seed)
    target_lines = rng.choices(rng.sample(lines, 40), k=80)
    operations = ["upsert", "upsert", "delete", "Upsert", None]
    corrections = [
        (
            correction_id,
            RECEIVED_AT + timedelta(days=rng.randrange(2)),
            rng.choice(operations),
            *target[:2],
            *rng.choice(lines)[2:],
        )
        for correction_id, target in enumerate(target_lines)
    ]
    valid_workbook = make_workbook(
        [make_line(), make_line(customer=None), make_line(invoice="C2", quantity=-1)]
    )
    workbook_contents = [valid_workbook, valid_workbook, valid_workbook[:99], b""]
    workbooks = [
        (f"{index}.xlsx", RECEIVED_AT, content)
        for index, content in enumerate(workbook_contents)
    ]
    csv_texts = (
        ",".join("" if value is None else str(value) for value in line)
        for line in lines
    )
    csv_lines = [
        ("a.csv", line_number, text)
        for line_number, text in enumerate(
            [",".join(schemas.HEADERS), "", '"', *csv_texts], 1
        )
    ]
    return write_tables(
        output_dir,
        lines,
        generate_edge_case_feed(seed + 1),
        corrections,
        workbooks,
        csv_lines,
    )
