"""Detect licence texts and notices in documents, using only Spark SQL functions and no shuffle.

Texts and templates are tokenised into lowercase words and compared by the Dice coefficient of their word bigram
sets, 2 |intersection(A, B)| / (|A| + |B|). To reach a threshold t, a passage must contain at least t / (2 - t) of a
template's bigrams and can have at most (2 - t) / t times as many. The lower bound prunes nearly all templates at the
document level. For the rest, both bounds select the candidate passages: spans of whole lines or sentences.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_prepend,
    array_remove,
    coalesce,
    col,
    exists,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import bind, doc_id, extract_words, text_or_empty
from tillhouse.llm.license_texts import TEMPLATES, Template

MIN_DICE = 0.8
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?])\s"
# Sentinel for the end of a line or sentence. Normalised words are lowercase, so it cannot collide with one.
_BREAK_TOKEN = "BREAK"
_PREPARED_TEMPLATES_SCHEMA = "array<struct<license: string, category: string, bigrams: array<long>, fewest: int, most: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's `doc_id`, the `license`, `category` and `dice` of its best match, and all its `matches`.

    Matches are sorted best first and include the passage's `first_word` and `end_word`. Among overlapping passages,
    the one with the highest shared bigram count weighted by Dice coefficient is kept; ties are broken by licence name.
    Only the best passage is reported for each template. If nothing matches, as with null or empty text, `license` and
    `category` are null and `dice` is 0. Null and duplicate ids pass through. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    prepared_templates = _prepare_templates(docs.sparkSession, templates, min_dice)
    template_bigrams = {
        bigram for template in prepared_templates for bigram in template["bigrams"]
    }
    shared_bigrams = expr(
        f"filter(bigrams, bigram -> bigram IN ({', '.join(f'{bigram}L' for bigram in template_bigrams) or 'NULL'}))"
    )

    def find_candidate_templates(doc_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            has_min_overlap = (
                size(array_intersect(template["bigrams"], doc_bigrams))
                >= template["fewest"]
            )
            return (size(doc_bigrams) >= template["fewest"]) & has_min_overlap

        return F.filter(
            from_json(lit(json.dumps(prepared_templates)), _PREPARED_TEMPLATES_SCHEMA),
            is_candidate,
        )

    def match_candidates(candidates: Column) -> Column:
        return when(
            size(candidates) > 0, _find_matches(col("text"), candidates, min_dice)
        ).otherwise(array())

    texts_df = docs.select(doc_id(), text_or_empty()).withColumn(
        "bigrams", bind(_extract_normalised_words(col("text")), _hash_bigrams)
    )
    candidates = bind(array_distinct(shared_bigrams), find_candidate_templates)
    matches_df = texts_df.select(
        "doc_id", bind(candidates, match_candidates).alias("matches")
    )
    best_match = get("matches", 0)
    return matches_df.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["category"].alias("category"),
        coalesce(best_match["dice"], lit(0.0)).alias("dice"),
        "matches",
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template], min_dice: float
) -> list[dict]:
    """Hash each template's bigrams with the same expressions as the documents, and compute its passage size bounds."""
    texts = from_json(
        lit(json.dumps([template.text for template in templates])), "array<string>"
    )
    bigram_hashes = (
        spark.range(1)
        .select(
            transform(
                texts, lambda text: bind(_extract_normalised_words(text), _hash_bigrams)
            )
        )
        .first()[0]
    )
    min_overlap_ratio = min_dice / (2 - min_dice)
    return [
        {
            "license": template.license,
            "category": template.category,
            "bigrams": sorted(set(bigrams)),
            "fewest": math.ceil(len(set(bigrams)) * min_overlap_ratio - 1e-9),
            "most": math.floor(len(bigrams) / min_overlap_ratio + 1e-9),
        }
        for template, bigrams in zip(templates, bigram_hashes)
        if bigrams
    ]


def _extract_normalised_words(text: Column) -> Column:
    return extract_words(
        replace(
            replace(text, lit("icence"), lit("icense")), lit("ICENCE"), lit("ICENSE")
        )
    )


def _hash_bigrams(words: Column) -> Column:
    leading_words = F.slice(words, 1, greatest(size(words) - 1, lit(0)))
    return transform(
        leading_words, lambda word, index: xxhash64(word, get(words, index + 1))
    )


def _find_matches(text: Column, candidates: Column, min_dice: float) -> Column:
    segments = transform(
        split(text, _SENTENCE_END_PATTERN),
        lambda segment: array_append(_extract_normalised_words(segment), _BREAK_TOKEN),
    )

    def match_tokens(tokens: Column) -> Column:
        break_indices = array_compact(
            transform(tokens, lambda token, index: when(token == _BREAK_TOKEN, index))
        )
        boundaries = array_distinct(
            array_prepend(
                transform(
                    break_indices, lambda index, n_prior_breaks: index - n_prior_breaks
                ),
                0,
            )
        )
        document = struct(
            boundaries.alias("cuts"),
            bind(array_remove(tokens, _BREAK_TOKEN), _hash_bigrams).alias("bigrams"),
        )
        best_passages = bind(
            document,
            lambda doc: transform(
                candidates, lambda template: _find_best_passage(doc, template)
            ),
        )
        return bind(
            sort_array(
                F.filter(best_passages, lambda match: match["dice"] >= min_dice)
            ),
            _drop_overlapping_matches,
        )

    return bind(flatten(segments), match_tokens)


def _find_best_passage(document: Column, template: Column) -> Column:
    """Return the passage most similar to the template, within the template's size bounds.

    Passages start and end at line or sentence boundaries. Ties go to the earliest passage.
    """

    def score_passage(start: Column, end: Column) -> Column:
        def score_bigrams(passage_bigrams: Column) -> Column:
            n_shared = size(array_intersect(passage_bigrams, template["bigrams"]))
            negated_dice = (
                -2 * n_shared / (size(passage_bigrams) + size(template["bigrams"]))
            )
            return struct(
                negated_dice.alias("order"),
                start.alias("first"),
                end.alias("end"),
                n_shared.alias("shared"),
            )

        return bind(
            array_distinct(F.slice(document["bigrams"], start + 1, end - start - 1)),
            score_bigrams,
        )

    def find_best_starting_at(start: Column, index: Column) -> Column:
        next_boundaries = F.slice(document["cuts"], index + 2, template["most"] + 1)
        valid_ends = F.filter(
            next_boundaries,
            lambda end: (end - start - 1).between(template["fewest"], template["most"]),
        )
        return array_min(transform(valid_ends, lambda end: score_passage(start, end)))

    def build_match(passage: Column) -> Column:
        return struct(
            (passage["order"] * passage["shared"]).alias("order"),
            template["license"].alias("license"),
            template["category"].alias("category"),
            (-passage["order"]).alias("dice"),
            passage["first"].alias("first_word"),
            passage["end"].alias("end_word"),
        )

    return bind(
        array_min(transform(document["cuts"], find_best_starting_at)), build_match
    )


def _drop_overlapping_matches(ranked: Column) -> Column:
    def is_non_overlapping(match: Column, n_higher_ranked: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["first_word"] < match["end_word"]) & (
                match["first_word"] < other["end_word"]
            )

        return ~exists(F.slice(ranked, 1, n_higher_ranked), overlaps)

    return transform(
        F.filter(ranked, is_non_overlapping), lambda match: match.dropFields("order")
    )
