"""Tests for the built-in corpus queries on the generated tables."""

from __future__ import annotations

import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpora import encode_reference
from tillhouse.llm import queries
from tillhouse.llm.tokens import BYTE_VOCABULARY, WORD_VOCABULARY


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return dict(
        sorted(
            collect_rows(
                pq.read_table(
                    f"{small_dir}/documents.parquet", columns=["doc_id", "text"]
                )
            )
        )
    )


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if a query serializes a Python function for the executors."""
    monkeypatch.setattr(
        "pyspark.serializers.CloudPickleSerializer.dumps",
        lambda *_: pytest.fail("Python is used"),
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_token_file_digests(spark, small_dir, texts):
    ids = [encode_reference(WORD_VOCABULARY, text) + [2] for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_same_rows(queries.token_file_digests(spark, small_dir), list(expected))


def test_packed_pieces(spark, small_dir, texts):
    ids_by_doc = {
        doc_id: encode_reference(BYTE_VOCABULARY, text) + [0]
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            checksum(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 1024)
    ]
    chunks = queries.packed_pieces(spark, small_dir).toArrow()
    assert_same_rows(chunks.drop_columns(["sequence_id", "offset"]), expected)
    assert sum(map(len, ids_by_doc.values())) > 0.97 * 1024 * len(
        chunks["sequence_id"].unique()
    )


def test_near_duplicate_components_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            queries.NEAR_DUPLICATE_COMPONENTS_SQL
        ).to_arrow_table()
    assert_same_rows(queries.near_duplicate_components(spark, small_dir), expected)


@pytest.mark.usefixtures("without_python")
def test_flags_only_documents_containing_benchmark_items(spark, small_dir, texts):
    benchmark_items = pq.read_table(f"{small_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, small_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


@pytest.mark.usefixtures("without_python")
def test_detects_license_only_in_documents_with_notice(spark, small_dir, texts):
    notice_pattern = re.compile("(?:icensed|Released) under |All rights reserved")
    actual_df = queries.license_matches(spark, small_dir).selectExpr(
        "doc_id", "license IS NOT NULL"
    )
    assert_same_rows(
        actual_df,
        [(doc_id, bool(notice_pattern.search(text))) for doc_id, text in texts.items()],
    )


@pytest.mark.usefixtures("without_python")
def test_pseudonymizes_all_emails_phone_numbers_and_ip_addresses(
    spark, small_dir, texts
):
    pii_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    pii_before = pii_pattern.findall("\n".join(texts.values()))
    pseudonymized_rows = collect_records(
        queries.texts_with_surrogates(spark, small_dir)
    )
    pii_after = pii_pattern.findall(
        "\n".join(row["text"] for row in pseudonymized_rows)
    )
    assert pii_before and not set(pii_before) & set(pii_after)
    assert (len(pii_after), len(set(pii_after))) == (
        len(pii_before),
        len(set(pii_before)),
    )


@pytest.mark.usefixtures("without_python")
def test_boilerplate_removal_leaves_each_line_in_at_most_two_distinct_texts(
    spark, small_dir, texts
):
    texts_by_line: dict[str, set] = {}
    for row in collect_records(queries.texts_without_boilerplate(spark, small_dir)):
        for line in filter(None, row["text"].split("\n")):
            texts_by_line.setdefault(line, set()).add(texts[row["doc_id"]])
    assert max(map(len, texts_by_line.values())) == 2
