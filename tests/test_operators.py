"""Test the generic operators against brute-force results on random data with a third of the rows on one key."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    ntile,
    row_number,
    spark_partition_id,
    when,
)

from tests.compare import assert_same_rows, collect_rows
from tests.metrics import recorded_stages
from tests.samples import create_df
from tillhouse.operators import cooccurrence
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.operators.ordering import (
    with_running_aggregates,
    largest,
    total,
    with_rank,
    with_tile,
)


def generate_skewed_rows(num_rows: int, seed: int = 0) -> list[tuple]:
    """Generate (unique id, key, value) rows, about a third with key 0. Values have ties; key and value are nullable."""
    rng = random.Random(seed)
    keys = [0] * 10 + [None, *range(1, 20)]
    return [
        (row_id, rng.choice(keys), rng.choice([None, *range(8)]))
        for row_id in range(num_rows)
    ]


@pytest.fixture
def rows(any_session):
    return create_df(
        any_session, generate_skewed_rows(300), "id long, key long, value long"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(rows, how):
    lookup_df = create_df(
        rows.sparkSession,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key long, name string",
    )
    assert_same_rows(
        lookup_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_lookup_join_is_correct_with_inaccurate_weights(strained):
    df = create_df(
        strained, generate_skewed_rows(300), "id long, _key long, value long"
    )
    lookup_df = create_df(
        strained, [(0, 1), (3, 900), (4, None), (99, 500)], "_key long, guess long"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["_key"], "left", weight="guess"),
        df.join(lookup_df, "_key", "left"),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_above_broadcast_threshold(strained, hot_key):
    join_key = when(col("id") % 10 < 9, lit(hot_key).cast("long")).otherwise(col("id"))
    df = strained.range(0, 30_000, 1, 12).select(join_key.alias("key"))
    joined_df = lookup_join(df, strained.range(100).toDF("key"), ["key"], "left")
    partition_sizes = Counter(
        partition_id
        for partition_id, in collect_rows(joined_df.select(spark_partition_id()))
    )
    assert sum(partition_sizes.values()) == 30_000
    assert max(partition_sizes.values()) < 22_000


def test_lookup_join_distributes_hot_key_from_single_input_partition(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(0, 150_000, 1, 3).selectExpr(
        "id", "if(id < 50000, 0, id) AS key"
    )
    joined_df = lookup_join(df, session.range(100).toDF("key"), ["key"], "left")
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2 * 150_000 / 16
    )


@pytest.mark.parametrize("words", [1, 8, 1 << 21])
def test_bloom_filter_splits_rows_without_false_negatives_at_any_size(rows, words):
    keys_df = rows.filter("id < 20").select("key", "value")
    expected_keys = set(collect_rows(keys_df))
    bloom_filter = BloomFilter(keys_df, words)
    candidates = collect_rows(bloom_filter.candidates(rows))
    non_matches = collect_rows(bloom_filter.others(rows))
    assert_same_rows(candidates + non_matches, rows)
    assert not expected_keys & {row[1:] for row in non_matches}
    assert words < 1_000 or {row[1:] for row in candidates} == expected_keys


@pytest.mark.parametrize("within", [[], ["key"]])
def test_rank_and_tile_match_window_functions(rows, within):
    order_by = [desc_nulls_last("value"), col("id")]
    window = Window.partitionBy(*within).orderBy(*order_by)
    expected_df = rows.select(
        "*",
        row_number().over(window),
        F.count("*").over(Window.partitionBy(*within)),
        ntile(7).over(window),
    )
    ranked_df = with_rank(rows, "rank", order_by, within, size="size")
    assert_same_rows(with_tile(ranked_df, "tile", 7, order_by, within), expected_df)


def test_ranks_and_salted_joins_recover_from_shuffle_file_loss(strained):
    df = create_df(strained, generate_skewed_rows(300), "id long, key long, value long")
    ranked_df = with_rank(df, "rank", ["value", "id"], ["key"])
    expected = ranked_df.collect()
    shuffle_files = list(Path(strained.conf.get("spark.local.dir")).rglob("shuffle_*"))
    for path in shuffle_files:
        path.unlink(missing_ok=True)
    assert shuffle_files
    assert_same_rows(ranked_df.collect(), expected)


def test_tile_matches_ntile_for_small_groups(spark):
    df = create_df(
        spark,
        [(size, row_id) for size in range(1, 24) for row_id in range(size)],
        "size long, id long",
    )
    expected_df = df.select(
        "*", ntile(5).over(Window.partitionBy("size").orderBy("id"))
    )
    assert_same_rows(with_tile(df, "tile", 5, ["id"], ["size"]), expected_df)


def test_running_aggregates_match_window_functions(rows):
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.max("value").over(preceding_window),
        F.sum("id").over(group_window),
    )
    running_aggs = {"sum": total("value"), "max": largest("value")}
    assert_same_rows(
        with_running_aggregates(
            rows, ["id"], running_aggs, {"all": total("id")}, within=["key"]
        ),
        expected_df,
    )


def test_asof_join_matches_latest_candidate_at_or_before_row_time(any_session):
    left_rows = generate_skewed_rows(120, seed=1)
    right_rows = generate_skewed_rows(80, seed=2)

    def find_latest_match(key, time):
        candidates = [
            (ts, row_id)
            for row_id, right_key, ts in right_rows
            if None not in (key, time, ts) and right_key == key
        ]
        return max(
            (candidate for candidate in candidates if candidate[0] <= time),
            default=(None, None),
        )

    left_df, right_df = (
        create_df(any_session, side, "id long, key long, time long")
        for side in (left_rows, right_rows)
    )
    joined_df = asof_join(left_df, right_df, ["key"], "time", "match").select(
        "id", "match.time", "match.id"
    )
    assert_same_rows(
        joined_df,
        [(row_id, *find_latest_match(key, time)) for row_id, key, time in left_rows],
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(10, 60)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
    ]
    expected = [(node, 100) for node in range(101, 164)] + [
        (node, 10) for node in [*range(11, 60), 99]
    ]
    components_df = connected_components(
        create_df(spark, edges, "one long, other long")
    )
    assert_same_rows(components_df, [*expected, (2, 1), (3, 1)])


def generate_baskets(seed: int) -> list[list[str]]:
    """Generate small baskets with duplicates and a best seller, plus wide ones covering up to the whole catalogue."""
    rng = random.Random(seed)
    catalogue = [f"P{i}" for i in range(40)]
    small_baskets = [
        rng.choices(catalogue[:25], [12] + [1] * 24, k=rng.randint(1, 6))
        for _ in range(150)
    ]
    return small_baskets + [
        rng.sample(catalogue, size) for size in (9, 12, 15, 20, 30, 38, 39, 40, 40)
    ]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, rows, "basket long, item string")


@pytest.mark.parametrize(
    ("narrow", "group_size"),
    [(0, 90), (8, 90), (8, 9000), (39, 600), (39, 9000), (1000, 600)],
)
def test_top_cooccurring_items_are_exact_for_any_wide_basket_threshold(
    spark, monkeypatch, narrow, group_size
):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_GROUP", group_size)
    monkeypatch.setattr(cooccurrence, "ROWS_PER_BLOCK", 40)
    baskets = [set(basket) for basket in generate_baskets(narrow)]
    item_counts = Counter(item for basket in baskets for item in basket)
    cooccurrences = defaultdict(list)
    for (item, other_item), pair_count in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        if pair_count >= 4:
            cooccurrences[item].append((-pair_count, other_item))
    expected = [
        (
            item,
            rank,
            other_item,
            -negated_count,
            item_counts[item],
            item_counts[other_item],
            len(baskets),
        )
        for item, candidates in cooccurrences.items()
        for rank, (negated_count, other_item) in enumerate(sorted(candidates)[:3], 1)
    ]
    basket_items_df = create_basket_items_df(spark, generate_baskets(narrow))
    assert_same_rows(
        cooccurrence.top_cooccurring_items(
            basket_items_df, limit=3, min_shared=4, narrow=narrow
        ),
        expected,
    )


def test_frequent_itemsets_of_every_size(any_session):
    baskets = generate_baskets(1)[:150] + [["P1", "P2", "P30", "P31", "P4"]] * 4
    support_counts = Counter(
        items
        for basket in baskets
        for size in range(2, 7)
        for items in combinations(sorted(set(basket)), size)
    )
    expected = [
        (list(items), count) for items, count in support_counts.items() if count >= 4
    ]
    assert max(len(items) for items, _ in expected) == 5
    assert_same_rows(
        frequent_itemsets(create_basket_items_df(any_session, baskets), 4), expected
    )


def test_baskets_replicated_to_many_groups_shuffle_few_bytes_per_pair(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_GROUP", 29_000)
    rng = random.Random(0)
    baskets = [
        [f"P{item}" for item in rng.sample(range(5_000), 100)] for _ in range(300)
    ]
    with recorded_stages(spark) as stages:
        result = collect_rows(
            cooccurrence.top_cooccurring_items(
                create_basket_items_df(spark, baskets), limit=1, min_shared=4
            )
        )
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    assert {item for item, *_ in result} == {
        item for (item, _), count in pair_counts.items() if count >= 4
    }
    assert all(
        pair_counts[item, other_item] == count
        for item, _, other_item, count, *_ in result
    )
    assert (
        max(stage.shuffleWriteBytes() for stage in stages) < 1.2 * pair_counts.total()
    )
