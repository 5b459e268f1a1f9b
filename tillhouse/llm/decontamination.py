"""Detect benchmark contamination in training documents with spaced seeds, using only Spark SQL functions.

A spaced seed hashes selected words in a short window and ignores the rest, so it tolerates word substitutions (Ma,
Tromp and Li, "PatternHunter", 2002). Document seeds are joined with benchmark seeds, and each hit is verified word by
word along its alignment. The masks are lossless for the threshold in `required_matches`: every overlap that meets it
contains a seed hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    ROW_KEY,
    bind,
    doc_id,
    to_keyed_rows,
    extract_words,
    row_key,
    text_or_empty,
    join_sparse_results,
)
from tillhouse.llm.runtime import materialize
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.operators.key_filter import BloomFilter

SEED_MASKS = ("1110111", "11100010101", "11010001101", "1101001000011")
WINDOW_WORDS = 17
MIN_MATCHES = 13
MIN_ITEM_WORDS = 8
# Each seed row holds three numbers, so this is about 130 MB.
MAX_BROADCAST_SEEDS = 4_000_000


def required_matches(item_length: Column) -> Column:
    """Return how many of `WINDOW_WORDS` aligned words must match.

    This is 80% of the item's words, at least ten and at most `MIN_MATCHES`. Items of up to ten words must match in full.
    """
    return least(
        lit(MIN_MATCHES),
        greatest(ceil(item_length * 4 / 5), least(item_length, lit(10))),
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per verified alignment between a document and a `benchmark` item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, `first_word` (zero-based index of the document's first matching word),
    `matched_words` over the whole alignment, and `item_words`. Words are alphanumeric runs, compared in lowercase. Null
    and empty texts never match, and items under `MIN_ITEM_WORDS` words are skipped as too generic. Duplicate rows on
    either side count once, and null ids pass through. Long texts are searched in full, other columns are ignored, and
    empty input on either side produces no rows.

    Benchmark seeds are broadcast if their count is within `max_broadcast_seeds`. Otherwise document seeds go through a
    size-bounded Bloom filter and then a salted join, with the same result.
    """
    return _find_keyed_overlaps(docs, benchmark, max_broadcast_seeds).drop(*ROW_KEY)


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, the `item_ids` from `find_overlaps` and the maximum `matched_words` per row."""
    overlaps = _find_keyed_overlaps(docs, benchmark).groupBy(*ROW_KEY)
    overlaps = overlaps.agg(
        array_sort(collect_set("item_id")).alias("items"),
        F.max("matched_words").alias("words"),
    )
    return (
        docs.select(doc_id(), *row_key())
        .join(materialize(overlaps), ROW_KEY, "left")
        .select(
            "doc_id",
            col("words").isNotNull().alias("contaminated"),
            coalesce("items", array()).alias("item_ids"),
            coalesce("words", lit(0)).alias("matched_words"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows matched by `find_overlaps`, preserving all columns."""
    overlaps = materialize(
        _find_keyed_overlaps(docs, benchmark).groupBy(*ROW_KEY).count()
    )
    return (
        join_sparse_results(to_keyed_rows(docs), overlaps)
        .filter(isnull("count"))
        .select("row.*")
    )


def _find_keyed_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    items = benchmark.select(
        "item_id", _hash_words(text_or_empty()).alias("words")
    ).distinct()
    items = materialize(
        items.filter(size("words") >= MIN_ITEM_WORDS).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    item_seeds = (
        _generate_seeds(items, ["item"])
        .withColumnRenamed("place", "item_place")
        .dropna()
    )
    doc_seeds = _generate_seeds(
        docs.select(*row_key(), _hash_words(text_or_empty()).alias("words")), ROW_KEY
    )
    can_broadcast = (items.agg(F.sum(size("words"))).first()[0] or 0) * len(
        SEED_MASKS
    ) <= max_broadcast_seeds
    if can_broadcast:
        hits = doc_seeds.join(broadcast(item_seeds), "seed")
    else:
        hits = lookup_join(
            materialize(BloomFilter(item_seeds.select("seed")).candidates(doc_seeds)),
            item_seeds,
            ["seed"],
        )
    alignments = materialize(
        hits.select(
            *ROW_KEY, "item", (col("place") - col("item_place")).alias("shift")
        ).distinct()
    )

    texts = BloomFilter(alignments.select(*ROW_KEY)).candidates(
        docs.select(doc_id(), *row_key(), text_or_empty())
    )
    candidate_docs = texts.join(alignments, ROW_KEY, "left_semi").withColumn(
        "doc_words", _hash_words(col("text"))
    )
    if can_broadcast:
        aligned = candidate_docs.join(alignments, ROW_KEY).join(
            broadcast(items), "item"
        )
    else:
        # Join items to alignments first so each document is shuffled once. Salting avoids skew on frequently matched items.
        aligned = candidate_docs.join(
            salted_join(alignments, items, ["item"]).hint("merge"), ROW_KEY
        )
    verified = inline(_verify_alignment(col("doc_words"), col("words"), col("shift")))
    return aligned.select("doc_id", *ROW_KEY, "item_id", verified).distinct()


def _hash_words(text: Column) -> Column:
    return transform(extract_words(text), lambda word: xxhash64(word))


def _generate_seeds(df: DataFrame, keys: list[str]) -> DataFrame:
    """Generate a `seed` for each mask at every position (`place`) where it fits. Rows stream through Spark codegen."""
    exploded = df.select(
        *keys, "words", posexplode_outer("words").alias("place", "word")
    )

    def build_seed(mask: str) -> Column:
        words = (
            get("words", col("place") + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return when(
            col("place") + len(mask) <= size("words"),
            xxhash64(lit(int(mask, 2)), *words),
        )

    return exploded.select(
        *keys,
        "place",
        stack(lit(len(SEED_MASKS)), *map(build_seed, SEED_MASKS)).alias("seed"),
    )


def _verify_alignment(doc_words: Column, item_words: Column, shift: Column) -> Column:
    """Return a single-element array of overlap metrics if any window has enough matching words, otherwise null."""

    def compute_metrics(match_positions: Column) -> Column:
        min_matches = required_matches(size(item_words)).cast("int")
        window_starts = F.filter(
            match_positions,
            lambda pos, i: get(match_positions, i + min_matches - 1) - pos
            < WINDOW_WORDS,
        )
        overlap = struct(
            (get(match_positions, 0) + shift).cast("long").alias("first_word"),
            size(match_positions).cast("long").alias("matched_words"),
            size(item_words).cast("long").alias("item_words"),
        )
        return when(size(window_starts) > 0, array(overlap))

    positions = sequence(lit(0), size(item_words) - 1)
    return bind(
        F.filter(
            positions, lambda pos: get(item_words, pos) == get(doc_words, pos + shift)
        ),
        compute_metrics,
    )
