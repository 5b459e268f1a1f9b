"""Tests for document statistics against a brute-force reference, and for the boosted trees on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.samples import create_df
from tillhouse.llm import quality
from tillhouse.llm.boosting import fit_forest
from tillhouse.llm.queries import read_table

WORD_PATTERN = re.compile(r"[^ \t-\r]+")
FRAGMENTS = st.sampled_from(["a ", "a a a a ", "é\n", "#", "\n", "\x0b", "\xa0"])
LABELS_SCHEMA = "doc_id long, quality int"


def compute_reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
@example([text or "" for text in EDGE_CASE_TEXTS] + [generate_text(1, 8)] * 2)
def test_text_statistics_match_brute_force(texts):
    statistics = quality.text_statistics(pa.array(texts))
    assert list(zip(*(statistics[name] for name in quality.COUNT_COLUMNS))) == [
        compute_reference_counts(text) for text in texts
    ]


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((1_500, 3))
    labels = (
        np.sin(9 * features[:, 0]) + 2 * features[:, 0] - np.cos(9 * features[:, 1])
        > 2 * features[:, 2]
    ) * 1.0

    def compute_score_deltas(constraints: list[int], feature_index: int) -> np.ndarray:
        grid = np.repeat(rng.random((40, 1, 3)), 50, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 50)
        return np.diff(
            fit_forest(features, labels, constraints)
            .probability(grid.reshape(-1, 3))
            .reshape(40, 50)
        )

    assert (
        compute_score_deltas([1, -1, 0], 0).min()
        >= 0
        < compute_score_deltas([1, -1, 0], 0).max()
    )
    assert compute_score_deltas([1, -1, 0], 1).max() <= 0
    assert compute_score_deltas([0, 0, 0], 0).min() < -0.1


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3_000, 2))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:2_000], labels[:2_000] * 1.0, [0, 0])
    assert (
        (forest.probability(features[2_000:]) > 0.5) == labels[2_000:]
    ).mean() > 0.97


def test_model_predicts_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scores_df = quality.score_quality(
        docs_df, quality.fit_quality_model(docs_df, labels_df.filter(~is_held_out))
    )
    held_out_df = scores_df.join(labels_df.filter(is_held_out), "doc_id").filter(
        "NOT base_failed"
    )
    predictions = collect_rows(held_out_df.select("kept", "quality"))
    assert sum(predicted == label for predicted, label in predictions) >= 0.97 * len(
        predictions
    )
    assert predictions.count((False, 0)) > 3 * predictions.count((True, 0))


def test_falls_back_to_rule_thresholds_without_usable_labels(spark):
    def make_text_with_repeats(unique_word_count: int) -> str:
        return f"{generate_text(1, 15)} {generate_text(2, unique_word_count)} {generate_text(1, 15)}"

    docs_df = create_documents_df(
        spark,
        enumerate(
            [
                None,
                generate_text(0, 19),
                generate_text(0, 20),
                make_text_with_repeats(70),
                make_text_with_repeats(69),
            ]
        ),
    )
    model = quality.fit_quality_model(
        docs_df,
        create_df(
            spark, [(2, 0), (2, 1), (3, None), (None, 1), (99, 1)], LABELS_SCHEMA
        ),
    )
    assert_same_rows(
        quality.score_quality(docs_df, model).select(
            "doc_id", "n_words", "n_repeat_words", "base_failed", "kept"
        ),
        [
            (0, 0, 0, True, False),
            (1, 19, 0, True, False),
            (2, 20, 0, False, True),
            (3, 100, 30, False, True),
        ]
        + [(4, 99, 30, True, False)],
    )
    assert_same_rows(
        quality.filter_by_quality(docs_df, model).select("doc_id"), [(2,), (3,)]
    )
