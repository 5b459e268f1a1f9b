"""Test every operator on empty tables, nulls, duplicates, very long text and conflicting column names."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.compare import collect_records
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.parallel import run_in_parallel, get_selected_params
from tests.samples import create_df
from tillhouse.llm import (
    decontamination,
    language,
    licenses,
    line_templates,
    minhash,
    packing,
    quality,
    surrogates,
)
from tillhouse.llm.runtime import create_working_folder
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import BYTE_VOCABULARY, vocabulary_path

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text(0, 50_000)),
    (21, "x" * 100_000),
    (None, generate_text(1, 40)),
    (None, None),
]
ROWS += [(22, generate_text(2, 40))] * 2 + [
    (23, generate_text(3, 40)),
    (23, generate_text(4, 40)),
]
ALL_ROW_COUNTS = Counter(doc_id for doc_id, _ in ROWS)
DISTINCT_ID_COUNTS = Counter(set(ALL_ROW_COUNTS) - {None})


def fit_model(docs: DataFrame):
    return quality.fit_quality_model(docs, docs.withColumn("quality", lit(1)))


def create_benchmark_df(docs: DataFrame) -> DataFrame:
    items = [(1, generate_text(3, 40), 5), (None, None, None)]
    return create_df(docs.sparkSession, items, "item_id long, text string, doc_id long")


def round_trip(docs: DataFrame) -> DataFrame:
    output_dir = create_working_folder(docs.sparkSession)
    write_token_files(docs, output_dir, vocabulary_path(BYTE_VOCABULARY), 0)
    return read_token_files(docs.sparkSession, output_dir)


def first_pieces(docs: DataFrame) -> DataFrame:
    return packing.pack_pieces(
        packing.split_documents(docs, vocabulary_path(BYTE_VOCABULARY), 0)
    ).filter("start = 0")


def languages(docs: DataFrame) -> DataFrame:
    return language.identify_languages(
        docs, language.fit_dictionaries(docs.withColumn("lang", col("doc_id") % 2))
    )


# Each entry pairs an operator with its expected output row count per doc_id.
REPORTS = {
    "token_files": (round_trip, ALL_ROW_COUNTS),
    "score_quality": (
        lambda docs: quality.score_quality(docs, fit_model(docs)),
        ALL_ROW_COUNTS,
    ),
    "near_duplicates": (minhash.near_duplicates, DISTINCT_ID_COUNTS),
    "deduplicate_lines": (line_templates.deduplicate_lines, ALL_ROW_COUNTS),
    "replace_entities": (
        lambda docs: surrogates.replace_entities(docs, b"key"),
        ALL_ROW_COUNTS,
    ),
    "packing": (first_pieces, ALL_ROW_COUNTS),
    "identify_languages": (languages, ALL_ROW_COUNTS),
    "flag_contamination": (
        lambda docs: decontamination.flag_contamination(
            docs, create_benchmark_df(docs)
        ),
        ALL_ROW_COUNTS,
    ),
    "scan_licenses": (licenses.scan_licenses, ALL_ROW_COUNTS),
}
FILTERS = {
    "keep_good": (
        lambda docs: quality.filter_by_quality(docs, fit_model(docs)),
        Counter([20, None, 22, 22, 23, 23]),
    ),
    "drop_recurring_lines": (line_templates.drop_recurring_lines, ALL_ROW_COUNTS),
    "drop_near_duplicates": (
        minhash.drop_near_duplicates,
        DISTINCT_ID_COUNTS + Counter([None, None]),
    ),
    "drop_contaminated": (
        lambda docs: decontamination.drop_contaminated(docs, create_benchmark_df(docs)),
        ALL_ROW_COUNTS - Counter([23]),
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    def check_operator(case: tuple[str, str]) -> None:
        operator_name, dataset = case
        operator, expected_counts = (REPORTS | FILTERS)[operator_name]
        docs = with_conflicting_columns(
            create_documents_df(spark, ROWS if dataset == "odd" else [])
        )
        result_df = operator(docs)
        rows = collect_records(result_df)
        assert Counter(row["doc_id"] for row in rows) == (
            expected_counts if dataset == "odd" else {}
        )
        if operator_name in FILTERS:
            assert result_df.dtypes == docs.dtypes
            assert all((row["doc_id"], row["text"]) in ROWS for row in rows)
            assert all(
                row[column] == column for row in rows for column in CONFLICTING_COLUMNS
            )

    return run_in_parallel(check_operator, get_selected_params(request, "case"))


@pytest.mark.parametrize(
    "case", list(product(REPORTS | FILTERS, ("odd", "empty"))), ids="-".join
)
def test_operator_handles_edge_case_and_empty_input(outcomes, case):
    outcomes[case].result()
