"""Pipeline from raw documents to training sequences: quality filtering, deduplication, decontamination and packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
Every stage except the last preserves its input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import decontamination, line_templates, minhash, packing, quality
from tillhouse.llm.queries import read_table
from tillhouse.llm.runtime import create_working_folder
from tillhouse.llm.tokens import BYTE_VOCABULARY, vocabulary_path
from tillhouse.sources import files


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the tree model trained on `labels`, e.g. null or empty text."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line template only in its first document, dropping documents that lose all their words."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Rows with a null ID or no words are kept."""
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop only the rows that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and sequence position. Null text is treated as empty."""
    return packing.pack_pieces(
        packing.split_documents(docs, vocabulary_path(BYTE_VOCABULARY), end_id=0)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet under `folder` for the next stage to read.

    Reusing the folder of an interrupted run resumes after the last completed stage. If no folder is given, the
    checkpoints last only for the lifetime of the Spark application.
    """
    folder = folder or create_working_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = [
            f"{folder}/{name}/{attempt}"
            for attempt in files.list_names(spark, f"{folder}/{name}")
        ]
        path = next(
            (
                attempt
                for attempt in attempts
                if files.exists(spark, f"{attempt}/_SUCCESS")
            ),
            None,
        )
        if path is None:
            path = f"{folder}/{name}/attempt-{len(attempts)}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
