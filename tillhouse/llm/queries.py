"""Predefined corpus queries: functions of `(spark, data_dir)` that apply one operator to a whole table.

`data_dir` contains `documents.parquet` and, where needed, `labels.parquet`, `benchmark.parquet` or
`conversations.parquet`. Vocabulary files are loaded from the directory set by `TOKENIZER_DIR`.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm import (
    chat_digests,
    chat_trees,
    decontamination,
    language,
    licenses,
    line_templates,
    minhash,
    packing,
    quality,
    surrogates,
    token_files,
)
from tillhouse.llm.runtime import create_working_folder
from tillhouse.llm.tokens import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path

log = logging.getLogger(__name__)

SURROGATE_SECRET_SETTING = "spark.tillhouse.surrogates.secret"
DEMO_SECRET = "public, and so only for trials"

# Independent DuckDB reference query that finds near-duplicate connected components from all-pairs shingle overlap.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS here, other.doc_id AS there
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY here, there, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON member = here
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(member) AS component_id, doc_id = min(member) AS kept
FROM reached GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet file or directory from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_file_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the corpus through rANS token files and return each document's offset, token count and checksum."""
    output_dir = output_dir or create_working_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, vocabulary_path(WORD_VOCABULARY), end_id=2
    )
    decoded = token_files.read_token_files(spark, output_dir)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels and return each document's statistics, score and filter decision."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.8 over four-word shingles."""
    return minhash.near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.MinHash(shingle_words=4)
    )


def chat_tree_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees and return digests of their turns and the text included in the loss."""
    vocabulary = vocabulary_path(BYTE_VOCABULARY)
    trees = chat_trees.build_prefix_trees(turns, vocabulary)
    return chat_digests.digest_conversations(
        chat_trees.read_conversations(trees, vocabulary)
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return line_templates.deduplicate_lines(read_table(spark, data_dir, "documents"))


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the secret configured in `SURROGATE_SECRET_SETTING`."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, DEMO_SECRET)
    if secret == DEMO_SECRET:
        log.warning(
            "%s is not set, so anyone can test guesses about the replaced values",
            SURROGATE_SECRET_SETTING,
        )
    return surrogates.replace_entities(
        read_table(spark, data_dir, "documents"), secret.encode()
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its checksum, sequence id and offset."""
    pieces = packing.split_documents(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(BYTE_VOCABULARY),
        end_id=0,
    )
    digests = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(digests)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language after training on a 75% split. `rejected` flags low-margin predictions."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_dictionaries(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("margin").alias("score"),
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
