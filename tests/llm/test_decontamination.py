"""Test that the spaced-seed masks are lossless and that detected overlaps match brute-force alignment."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.samples import create_df
from tillhouse.llm import decontamination

BENCHMARK_SCHEMA = "item_id long, text string"


def needed(length: int) -> int:
    return min(13, max(math.ceil(length * 4 / 5), min(length, 10)))


@pytest.mark.parametrize(
    "length", range(decontamination.MIN_ITEM_WORDS, decontamination.WINDOW_WORDS + 1)
)
def test_seed_masks_cover_every_allowed_substitution_pattern(length):
    seeds = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in decontamination.SEED_MASKS
        for start in range(length - len(mask) + 1)
    ]
    for matched_positions in map(set, combinations(range(length), needed(length))):
        assert any(seed <= matched_positions for seed in seeds)


def find_overlaps_brute_force(texts: list[str | None], items: list[str]) -> list[tuple]:
    overlaps = set()
    for doc_id, text in enumerate(texts):
        words = dict(enumerate(re.findall(r"[^\W_]+", (text or "").lower())))
        for item_id, item in enumerate(map(str.split, items)):
            for shift in range(-len(item), len(words)):
                matched_positions = [
                    pos
                    for pos, word in enumerate(item)
                    if words.get(pos + shift) == word
                ]
                spans = zip(
                    matched_positions, matched_positions[needed(len(item)) - 1 :]
                )
                if len(item) >= 8 and any(last - first < 17 for first, last in spans):
                    overlaps.add(
                        (
                            doc_id,
                            item_id,
                            matched_positions[0] + shift,
                            len(matched_positions),
                            len(item),
                        )
                    )
    return list(overlaps)


@pytest.mark.parametrize("max_broadcast_seeds", [0, 10_000])
def test_overlaps_match_brute_force(strained, max_broadcast_seeds):
    rng = random.Random(0)
    items = [
        generate_text(seed, length)
        for seed, length in enumerate([7, 8, 11, 14, 16, 20, 45])
    ] + ["la " * 15]
    texts = [*EDGE_CASE_TEXTS, *items, "la " * 40]
    for seed in range(100, 250):
        item = rng.choice(items)
        length = len(item.split())
        words = replace_words(
            item, rng.sample(range(length), rng.randint(0, length * 2 // 5)), seed
        ).split()
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.choice([0, 9])),
                    *words[rng.choice([0, 0, 3]) :],
                    generate_text(-seed, 2),
                ]
            )
        )
    docs = create_documents_df(strained, enumerate(texts))
    benchmark_df = create_df(strained, enumerate(items), BENCHMARK_SCHEMA)
    expected = find_overlaps_brute_force(texts, items)
    assert 30 < len({row[0] for row in expected}) < 120
    assert_same_rows(
        decontamination.find_overlaps(docs, benchmark_df, max_broadcast_seeds), expected
    )


def test_edited_passage_at_end_of_long_document_is_flagged_and_dropped(spark):
    item = generate_text(1, 40)
    leaked_passage = replace_words(item, range(2, 40, 5)).upper().replace(" ", ",\n")
    docs = create_documents_df(
        spark,
        [
            (1, f"{generate_text(2, 30_000)} {leaked_passage}"),
            (2, generate_text(1, 12)),
            (3, None),
            (None, item),
        ],
    )
    benchmark_df = create_df(
        spark,
        [(5, item), (5, item), (4, item), (None, item), (6, None), (7, "")],
        BENCHMARK_SCHEMA,
    )
    assert_same_rows(
        decontamination.flag_contamination(docs, benchmark_df),
        [
            (1, True, [4, 5], 32),
            (2, False, [], 0),
            (3, False, [], 0),
            (None, True, [4, 5], 40),
        ],
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs, benchmark_df),
        [(2, generate_text(1, 12)), (3, None)],
    )
    assert decontamination.drop_contaminated(docs, benchmark_df.limit(0)).count() == 4


def test_hot_item_in_large_benchmark_uses_salted_join(strained, capsys):
    item = generate_text(1, 20)
    docs = create_documents_df(
        strained,
        [(doc_id, f"{generate_text(doc_id, 3)} {item}") for doc_id in range(2, 302)],
    )
    overlaps_df = decontamination.find_overlaps(
        docs, create_df(strained, [(7, item)], BENCHMARK_SCHEMA), max_broadcast_seeds=0
    )
    overlaps_df.explain()
    item_exchanges = re.findall(
        r"Exchange hashpartitioning\(item#.*", capsys.readouterr().out
    )
    assert item_exchanges and all("_salt" in exchange for exchange in item_exchanges)
    assert_same_rows(overlaps_df, [(doc_id, 7, 3, 20, 20) for doc_id in range(2, 302)])
