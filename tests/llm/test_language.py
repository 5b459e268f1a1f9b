"""Test language identification on held-out documents and two synthetic languages."""

from __future__ import annotations

import pytest

from tests.compare import collect_records, collect_rows
from tests.llm.corpora import create_documents_df, generate_text
from tests.samples import create_df
from tillhouse.llm import language, queries

SYLLABLES = {
    "soft": "la le li lo ma me mi mo na ne",
    "hard": "крак тук пок гриш дорт баз",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def samples() -> list[tuple]:
    rows = [
        (lang, generate_text(seed, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    return (
        rows
        + [(None, "no label"), ("digits", "1 2 3"), ("nothing", None)]
        + rows[:1] * 200
    )


def predict_languages(spark, texts: list, dictionaries: dict) -> list[dict]:
    return collect_records(
        language.identify_languages(
            create_documents_df(spark, enumerate(texts)), dictionaries
        ).orderBy("doc_id")
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions_df = queries.language_predictions(spark, medium_dir).filter("held_out")
    joined_df = predictions_df.join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    results = collect_rows(
        joined_df.selectExpr("lang_pred = lang", "rejected", "score")
    )
    accepted = [is_correct for is_correct, rejected, _ in results if not rejected]
    assert sum(is_correct for is_correct, _, _ in results) >= 0.97 * len(results)
    assert sum(accepted) >= 0.98 * len(accepted) >= 0.9 * len(results)
    assert all(0 <= score <= 1 for _, _, score in results)


def test_dictionaries_are_bounded_and_ignore_row_order_and_duplicates(
    spark, strained, samples
):
    dictionaries = language.fit_dictionaries(
        create_df(spark, samples, LABELLED_SCHEMA), samples=10, sample_chars=100
    )
    assert dictionaries == language.fit_dictionaries(
        create_df(strained, set(samples), LABELLED_SCHEMA), samples=10, sample_chars=100
    )
    assert sorted(dictionaries) == ["hard", "soft"]
    assert all(len(content.decode()) <= 10 * 102 for content in dictionaries.values())


def test_prediction_uses_full_text_and_rejects_low_margins(spark, samples):
    soft_text, hard_text = (
        generate_text(99, 20_000, syllables) for syllables in SYLLABLES.values()
    )
    texts = [
        soft_text[:300].upper(),
        f"{hard_text[:5_000]} {soft_text}",
        "茶碗 と 湯呑み",
        None,
        "",
        "12 + 34!",
    ]
    predictions = predict_languages(
        spark,
        texts,
        language.fit_dictionaries(create_df(spark, samples, LABELLED_SCHEMA)),
    )
    assert [(row["language"], row["rejected"]) for row in predictions] == [
        ("soft", False)
    ] * 2 + [("und", True)] * 4
    assert predictions[2]["best_language"] in SYLLABLES
    assert [(row["best_language"], row["margin"]) for row in predictions[3:]] == [
        ("und", 0.0)
    ] * 3


def test_handles_ties_single_language_and_no_languages(spark):
    def predict_best_language(dictionaries: dict) -> tuple:
        (row,) = predict_languages(spark, ["some words"], dictionaries)
        return row["best_language"], row["margin"]

    assert predict_best_language({"z": b"the same text", "a": b"the same text"}) == (
        "z",
        0.0,
    )
    assert predict_best_language(
        language.fit_dictionaries(create_df(spark, [("en", "a")], LABELLED_SCHEMA))
    ) == ("en", 1.0)
    assert predict_best_language(
        language.fit_dictionaries(create_df(spark, [], LABELLED_SCHEMA))
    ) == ("und", 0.0)
