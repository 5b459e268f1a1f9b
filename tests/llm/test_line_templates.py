"""Test line template parsing on hand-checked cases and against a pure Python reference. All lines are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text
from tillhouse.llm import line_templates
from tillhouse.llm.line_templates import TemplateTreeConfig


def make_page_lines(page_num: int, author: str) -> list[str]:
    return [
        f"Last edited by {author} on 2024-01-0{page_num} at 10:0{page_num}",
        generate_text(page_num, 30),
        "",
        f" Page\t{page_num}  of 9\r",
        f"{page_num} {2 * page_num} {3 * page_num}",
        f"Last edited {generate_text(page_num + 50, 6)}",
    ]


PAGES = {
    doc_id: make_page_lines(doc_id, author)
    for doc_id, author in enumerate(["ada", "ada", "ada", "bo", "cy", "di", "ed"], 1)
}


def test_variable_fields_become_wildcards_but_prose_in_same_leaf_does_not(any_session):
    docs = create_documents_df(
        any_session, [(doc_id, "\n".join(lines)) for doc_id, lines in PAGES.items()]
    )
    expected = [("Last edited by <*> on <*> at <*>", 7), ("Page <*> of <*>", 7)]
    assert_same_rows(line_templates.find_recurring_templates(docs), expected)


def test_recurring_lines_are_kept_only_in_first_document_and_its_exact_duplicates(
    spark,
):
    texts = {doc_id: "\n".join(lines) for doc_id, lines in PAGES.items()}
    texts |= {
        8: texts[1],
        9: None,
        10: "",
        11: "Page 8 of 8",
        12: "twice\ntwice\ntwice",
        13: "twice",
    }
    texts |= dict.fromkeys([14, 15, 16], "only exact copies have this")
    expected = {
        doc_id: (text, len(text.split("\n")), 0)
        for doc_id, text in texts.items()
        if text is not None
    }
    expected |= {
        doc_id: ("\n".join(PAGES[doc_id][1:3] + PAGES[doc_id][4:]), 6, 2)
        for doc_id in range(2, 8)
    }
    expected |= {9: (None, 0, 0), 11: ("", 1, 1)}

    docs = create_documents_df(spark, texts.items())
    assert_same_rows(
        line_templates.deduplicate_lines(docs),
        [(doc_id, *row) for doc_id, row in expected.items()],
    )
    del expected[11]
    assert_same_rows(
        line_templates.drop_recurring_lines(docs.selectExpr("*", "-1L AS n_chars")),
        [
            (doc_id, text, None if text is None else len(text))
            for doc_id, (text, *_) in expected.items()
        ],
    )


def remove_boilerplate_reference(
    texts: list[str], config: TemplateTreeConfig
) -> list[str]:
    docs_by_line = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            docs_by_line[tuple(line.split())].add(text)
    support = Counter()
    for tokens, line_docs in docs_by_line.items():
        support.update(
            {
                (len(tokens), tokens[: config.leading_tokens], indexed_token): len(
                    line_docs
                )
                for indexed_token in enumerate(tokens)
            }
        )

    def extract_template(tokens: tuple) -> tuple:
        counts = [
            support[len(tokens), tokens[: config.leading_tokens], indexed_token]
            for indexed_token in enumerate(tokens)
        ]
        required_constants = max(
            config.min_constants, math.ceil(len(tokens) * config.similarity)
        )
        frequent_counts = sorted(
            (count for count in counts if count >= config.min_documents), reverse=True
        )
        if len(frequent_counts) < required_constants:
            return tokens
        min_support = max(
            config.min_documents, frequent_counts[required_constants - 1] // 2 + 1
        )
        return tuple(
            token if count >= min_support else None
            for token, count in zip(tokens, counts)
        )

    docs_by_template = defaultdict(set)
    for tokens, line_docs in docs_by_line.items():
        docs_by_template[extract_template(tokens)] |= line_docs
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if len(docs_by_template[extract_template(tuple(line.split()))])
            < config.min_documents
        )
        for text in texts
    ]


def test_deduplication_of_random_lines_matches_reference(strained):
    rng = random.Random(0)

    def generate_line() -> str:
        return " ".join(
            rng.choices("abcdefghij", [30, 9, 3, *[1] * 7], k=rng.randint(1, 8))
        )

    texts = ["\n".join(generate_line() for _ in range(4)) for _ in range(120)] * 2
    # With this limit, some leaves fit in one part and others are split into several.
    config = TemplateTreeConfig(part_lines=20)
    result_df = line_templates.deduplicate_lines(
        create_documents_df(strained, enumerate(texts)), config, keep_first=False
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        list(enumerate(remove_boilerplate_reference(texts, config))),
    )
