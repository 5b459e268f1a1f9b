"""Test license scanning on handwritten documents and against brute-force passage scoring without pruning."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import combinations

import pytest

from tests.compare import collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    replace_words,
)
from tillhouse.llm.license_texts import TEMPLATES, TEXTS, Template
from tillhouse.llm.licenses import scan_licenses


def run_license_scan(spark, texts: list, **options) -> list[dict]:
    return collect_records(
        scan_licenses(create_documents_df(spark, enumerate(texts)), **options).orderBy(
            "doc_id"
        )
    )


def test_distinguishes_each_template_from_similar_licenses(spark):
    results = run_license_scan(
        spark,
        [
            f"{generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}"
            for template in TEMPLATES
        ],
    )
    assert [(row["license"], row["category"], row["dice"]) for row in results] == [
        (*template[:2], 1.0) for template in TEMPLATES
    ]
    assert {len(row["matches"]) for row in results} == {1}


def test_detects_rewrapped_edited_and_embedded_licenses(spark):
    # The source file and notices are synthetic.
    edited_license = TEXTS["MIT"].replace("THE AUTHORS OR", "EXAMPLE LTD OR")
    header = textwrap.indent(
        "Copyright 2020 Example Ltd. All rights reserved.\n"
        + textwrap.fill(edited_license, 50),
        " * ",
    )
    texts = [
        f"/*\n{header}\n */\nint main() {{}}",
        f"{generate_text(0, 30_000)}. RELEASED UNDER THE MIT LICENCE! And so on.",
    ]
    source_result, notice_result = run_license_scan(spark, texts)
    assert [match["license"] for match in source_result["matches"]] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]
    assert 0.95 < source_result["dice"] < 1
    assert notice_result["matches"] == [
        {
            "license": "MIT",
            "category": "permissive",
            "dice": 1.0,
            "first_word": 30_000,
            "end_word": 30_005,
        }
    ]


def test_texts_without_license_have_no_matches(spark):
    fragmented_notice = f"released under {generate_text(1, 9)} under the {generate_text(2, 9)} the MIT license is short"
    results = run_license_scan(
        spark, [*EDGE_CASE_TEXTS, fragmented_notice, TEXTS["MIT"][:400]]
    )
    assert all(list(row.values())[1:] == [None, None, 0.0, []] for row in results)
    assert run_license_scan(spark, [TEXTS["MIT"]], templates=[])[0]["matches"] == []


def extract_bigrams(text: str) -> set:
    words = re.findall(r"\w+", text)
    return set(zip(words, words[1:]))


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    templates = [
        Template(f"L{length}", "test", generate_text(length, length))
        for length in (4, 9, 20, 60)
    ]
    texts = []
    for seed in range(100, 250):
        template_text = rng.choice(templates).text
        doc_text = f"{generate_text(seed, 6)} {replace_words(template_text, rng.sample(range(4), rng.randint(0, 2)))} {generate_text(-seed, 4)}"
        texts.append("".join(word + rng.choice("  \n") for word in doc_text.split()))

    def compute_best_dice(text: str) -> float:
        lines = text.split("\n")
        passage_bigrams = [
            extract_bigrams(" ".join(lines[start:end]))
            for start, end in combinations(range(len(lines) + 1), 2)
        ]
        template_bigrams = [extract_bigrams(template.text) for template in templates]
        best_score = max(
            2 * len(a & b) / (len(a) + len(b))
            for a in passage_bigrams
            for b in template_bigrams
        )
        return best_score if best_score >= 0.8 else 0.0

    expected = [compute_best_dice(text) for text in texts]
    assert 10 < expected.count(0.0) < 100
    assert [
        row["dice"] for row in run_license_scan(spark, texts, templates=templates)
    ] == pytest.approx(expected)
