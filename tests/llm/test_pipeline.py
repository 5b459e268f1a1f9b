"""End-to-end test of the corpus pipeline on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpora import (
    generate_text,
    replace_words,
    encode_reference,
    unpack_token_ids,
)
from tests.samples import create_df
from tillhouse.llm.tokens import BYTE_VOCABULARY

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nSubscribe to our newsletter"
ITEM = generate_text(500, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(30)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 120).replace(" ", "### ") for doc_id in range(30, 45)
}
DUPLICATE_DOCS = {50: CLEAN_DOCS[10], 51: replace_words(CLEAN_DOCS[11], [60])}
CONTAMINATED_DOCS = {60: f"{generate_text(60, 90)} {replace_words(ITEM, [7, 19])}"}


def test_pipeline_filters_at_each_stage_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    texts = (
        CLEAN_DOCS
        | {doc_id: CLEAN_DOCS[doc_id] + FOOTER for doc_id in range(5)}
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | {70: None}
    )
    tables = {
        "documents": create_df(
            spark,
            [(doc_id, text, None, "web", 0) for doc_id, text in texts.items()],
            DOCUMENTS_SCHEMA,
        ),
        "labels": create_df(
            spark,
            [(doc_id, int(doc_id < 30)) for doc_id in range(40)],
            "doc_id long, quality int",
        ),
        "benchmark": create_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    stages_dir = f"{tmp_path}/stages"

    failing_stage = (
        "decontamination",
        lambda spark, docs_df, _: docs_df.filter("raise_error('power cut') IS NULL"),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(
            corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:3], failing_stage]
        )
        corpus_pipeline.run(spark, str(tmp_path), stages_dir)
    chunks = collect_records(corpus_pipeline.run(spark, str(tmp_path), stages_dir))

    def read_stage_output(stage: str):
        (success_marker,) = (tmp_path / "stages" / stage).glob("*/_SUCCESS")
        output_df = spark.read.parquet(str(success_marker.parent))
        assert output_df.dtypes == tables["documents"].dtypes
        return output_df

    expected = CLEAN_DOCS | {0: CLEAN_DOCS[0] + FOOTER}
    assert (
        dict(
            collect_rows(read_stage_output("quality_rules").select("doc_id", "text"))
        ).keys()
        == (CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).keys()
    )
    assert (
        dict(collect_rows(read_stage_output("line_dedup").select("doc_id", "text")))
        == expected | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    assert (
        dict(collect_rows(read_stage_output("near_dedup").select("doc_id", "text")))
        == expected | CONTAMINATED_DOCS
    )
    assert_same_rows(
        read_stage_output("decontamination"),
        [(*row, None, "web", len(row[1])) for row in expected.items()],
    )
    assert {chunk["doc_id"]: unpack_token_ids(chunk["ids"]) for chunk in chunks} == {
        doc_id: encode_reference(BYTE_VOCABULARY, text) + [0]
        for doc_id, text in expected.items()
    }
