"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    split,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.key_filter import KEY_CAPACITY, BloomFilter

# Distinguishes rows even when ids are null or duplicated. Unlike a text-only key, it avoids skew from duplicate texts.
ROW_KEY = ["row_id", "text_hash"]
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def row_key() -> list[Column]:
    """Return the expressions for the `ROW_KEY` columns."""
    return [
        coalesce(doc_id(), lit(2**63 - 1)).alias("row_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add `ROW_KEY` and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def join_sparse_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join materialized results for a small subset of documents on `ROW_KEY`.

    If the result keys fit in a Bloom filter, rows that the filter rules out skip the shuffle.
    """
    if results.count() > KEY_CAPACITY:
        return rows.join(results, ROW_KEY, "left")
    bloom_filter = BloomFilter(results.select(*ROW_KEY))
    joined = bloom_filter.candidates(rows).join(results, ROW_KEY, "left")
    return joined.unionByName(bloom_filter.others(rows), allowMissingColumns=True)


def unpack_with_text(keyed_rows: DataFrame, text: Column) -> DataFrame:
    """Unpack the `row` struct, replacing `text` and recomputing `n_chars` if present."""
    rows = keyed_rows.select("row", text.alias("text"))
    replacements = {
        "text": col("text"),
        "n_chars": length("text").cast("long").alias("n_chars"),
    }
    field_names = keyed_rows.schema["row"].dataType.names
    return rows.select(
        *(replacements.get(name, col("row")[name].alias(name)) for name in field_names)
    )


def extract_words(text: Column) -> Column:
    """Split the text into lowercase alphanumeric words."""
    return array_remove(split(lower(text), NON_WORD_PATTERN), "")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element in a nested lambda."""
    return transform(array(value), lambda x: func(x))[0]
