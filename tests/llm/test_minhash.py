"""Test near-duplicate connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.samples import create_df
from tillhouse.llm import linking
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.minhash import MinHash, near_duplicates


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def deduplicate_brute_force(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if shingles[src]
        and 100 * len(shingles[src] & shingles[dst])
        >= 80 * len(shingles[src] | shingles[dst])
    ]
    roots = find_component_roots(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    rng = random.Random(0)
    long_text = generate_text(1, 20_000)
    base_text = generate_text(2, 150)
    chain_words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "École",
        "école",
        long_text,
        replace_words(long_text, [5, 9_000]),
    ]
    # Each sliding window is a near duplicate of the adjacent windows only.
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    # Jaccard similarities on both sides of the threshold, then pairs sharing exactly 80 and 79 of 100 shingles.
    texts += [
        replace_words(base_text, rng.sample(range(150), rng.randint(1, 6)), seed)
        for seed in range(70)
    ] + [base_text] * 30
    texts += [
        generate_text(4, 103),
        generate_text(4, 83),
        generate_text(5, 103),
        generate_text(5, 82),
    ]
    texts += [
        f"{generate_text(6, 60)} {generate_text(seed, 25)}" for seed in range(100, 130)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_components_match_brute_force(spark, corpus):
    result_df = near_duplicates(
        create_documents_df(spark, corpus.items()), MinHash(shingle_words=4)
    )
    assert_same_rows(result_df, deduplicate_brute_force(corpus, 4))


def test_groups_split_across_tasks_stay_connected(strained, corpus):
    minhash = MinHash(part_signatures=12, part_texts=6, part_bytes=9_000)
    result_df = near_duplicates(create_documents_df(strained, corpus.items()), minhash)
    assert_same_rows(result_df, deduplicate_brute_force(corpus, 5))


def test_large_near_duplicate_group_scales_linearly_with_bounded_tiles(spark):
    def build_match_all_comparator(payloads):
        assert len(payloads) < 200
        return lambda member, candidates: np.ones(len(candidates), bool)

    group_columns = {"group": 1, "payload": 0, "size": 10_000, "first": 0, "parts": 100}
    members_df = (
        spark.range(10_000)
        .toDF("node")
        .withColumns({name: lit(n).cast("long") for name, n in group_columns.items()})
    )
    edges = collect_rows(
        linking.build_spanning_edges(members_df, build_match_all_comparator)
    )
    assert set(edges) == {(node, 0) for node in range(1, 10_000)}
    assert len(edges) < 12_000


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    # Every pair has a Jaccard similarity of 0.73, except that every tenth document has one near duplicate.
    texts = {
        doc_id: f"{generate_text(0, 114)} {generate_text(doc_id + 1, 20)}"
        for doc_id in range(2_000)
    }
    texts |= {
        2_000 + doc_id: replace_words(texts[doc_id], [133])
        for doc_id in range(0, 2_000, 10)
    }
    original_link_tiles = linking._link_tiles
    text_counts = []

    def link_tiles_spy(tiled_df, *args, **kwargs):
        text_counts.append(
            tiled_df.count() if ("payload", "string") in tiled_df.dtypes else 0
        )
        return original_link_tiles(tiled_df, *args, **kwargs)

    monkeypatch.setattr(linking, "_link_tiles", link_tiles_spy)
    result_df = near_duplicates(
        create_documents_df(spark, texts.items()), MinHash(part_texts=50)
    ).select("doc_id", "component_id")
    assert_same_rows(result_df, [(doc_id, doc_id % 2_000) for doc_id in texts])
    assert sum(text_counts) < 2 * len(texts)


def test_signature_agreement_estimates_jaccard_similarity():
    minhash, agreements = MinHash(), []
    for seed in range(200):
        shingle_sets = minhash.shingle_sets(
            pa.array([generate_text(seed, 104), generate_text(seed, 84)])
        )
        signature_a, signature_b = (
            np.frombuffer(minhash.signer()(shingles), "<u2")
            for shingles in shingle_sets
        )
        agreements.append((signature_a == signature_b).sum())
    assert np.mean(agreements) == pytest.approx(0.8 * 128, abs=1)
    assert np.std(agreements) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.2)
    assert 70 < minhash.least_agreement() < min(agreements)


def test_connected_components_of_chain_star_and_random_graphs(strained):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 400) for node in range(200, 400)),
        (900, 900),
    ]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(150)]
    roots = find_component_roots(
        Counter(node for edge in edges for node in edge), edges
    )
    result_df = find_connected_components(
        create_df(strained, edges, "one long, other long")
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
