"""Tests for CSV export ingestion. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.samples import parse_timestamp, create_df
from tillhouse.plans import stages
from tillhouse.sources import csv_exports, schemas

HEADER = ",".join(schemas.HEADERS)
VALID_LINE = "1,007,mug,2,2024-03-14 09:40:00,1.5,17850.0,UK"
TEXTS = st.none() | st.text('ab ,"\t茶', min_size=1, max_size=6)
NUMBERS = st.none() | st.integers(-(10**7), 10**7).map(lambda number: number / 100)
RECORDS = st.tuples(
    TEXTS,
    TEXTS,
    TEXTS,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none()
    | st.datetimes(parse_timestamp("1900-01-01"), parse_timestamp("2100-01-01")).map(
        lambda ts: ts.replace(microsecond=0, fold=0)
    ),
    NUMBERS,
    NUMBERS,
    TEXTS,
)


def create_text_lines_df(spark, lines: list[str]):
    return create_df(
        spark,
        [("a.csv", line_number, text) for line_number, text in enumerate(lines, 1)],
        schemas.TEXT_LINES,
    )


def parse_lines(spark, lines: list[str]) -> list[tuple]:
    return collect_rows(
        csv_exports.parse(create_text_lines_df(spark, lines)).select(
            *schemas.BRONZE.names, "is_malformed"
        )
    )


@settings(max_examples=8, deadline=None)
@given(
    records=st.lists(RECORDS, min_size=10, max_size=40),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert parse_lines(spark, buffer.getvalue().splitlines()) == [
        (*record, False) for record in records
    ]


def test_skips_headers_and_empty_lines_at_any_position(spark):
    lines = [csv_exports.BYTE_ORDER_MARK + HEADER, VALID_LINE, "", HEADER, VALID_LINE]
    assert (
        parse_lines(spark, lines)
        == [
            (
                "1",
                "007",
                "mug",
                2,
                parse_timestamp("2024-03-14 09:40"),
                1.5,
                17850.0,
                "UK",
                False,
            )
        ]
        * 2
    )


def test_quote_in_unquoted_field_is_literal(spark):
    assert (
        parse_lines(spark, [VALID_LINE.replace("mug", 'platter 14"')])[0][2]
        == 'platter 14"'
    )


def test_flags_malformed_lines(spark):
    replacements = [
        (",UK", ""),
        (",UK", ",UK,"),
        ("mug", '"mug'),
        ("mug", '"mug"s'),
        (",UK", ',"UK'),
        *(
            (",2,", f",{quantity},")
            for quantity in [
                "2.0",
                "+2",
                " 2",
                "two",
                str(2**63),
                "\N{ARABIC-INDIC DIGIT TWO}",
            ]
        ),
        *(("1.5", price) for price in ["1e3", "NaN", "1.5.0", "-", '"1,5"']),
        *(("2024-03-14", date) for date in ["2023-02-29", "2024-3-14", "14/03/2024"]),
        *((" 09:40:00", time) for time in ["", " 24:00:00", "T09:40:00", " 09:40:00Z"]),
    ]
    lines = [" ", *(VALID_LINE.replace(old, new) for old, new in replacements)]
    assert parse_lines(spark, lines) == [(*[None] * 8, True)] * len(lines)


def test_malformed_lines_are_stored_verbatim(spark, house):
    counts = stages.ingest_exports(
        house, create_text_lines_df(spark, [HEADER, VALID_LINE, 'torn,"'])
    )
    assert counts == {"lines": 1, "malformed_lines": 1}
    assert collect_rows(house.layer("bronze").read("malformed_lines")) == [
        ("a.csv", 3, 'torn,"')
    ]


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    for stem in "ab":
        (tmp_path / f"{stem}.csv").write_text(
            "".join(f"{stem}{line_number}\n" for line_number in range(1, 400))
        )
    lines = collect_rows(csv_exports.read_export_files(session, str(tmp_path)))
    assert len(lines) == 798
    assert all(
        text == f"{file_name[-5]}{line_number}"
        for file_name, line_number, text in lines
    )
