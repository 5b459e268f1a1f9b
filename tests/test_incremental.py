"""Tests that incremental loads match a full rebuild, even when batched, rerun or interrupted."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.failures import stop_at_commit
from tests.parallel import run_in_parallel, get_selected_params
from tests.samples import (
    RECEIVED_AT,
    to_feed_rows,
    parse_timestamp,
    create_df,
    make_line,
    create_silver_df,
)
from tillhouse.analytics import cohorts, rfm
from tillhouse.model import gold, silver
from tillhouse.plans import dimensions, facts, refresh, stages
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.updates import apply_corrections, apply_feed
from tillhouse.queries import incremental
from tillhouse.queries.inputs import ensure_gold
from tillhouse.sources import landing, schemas

IDEMPOTENT_QUERIES = (
    "fact_sales_incremental_load",
    "fact_sales_corrections_merge",
    "dim_customers_upsert",
    "dim_products_upsert",
    "cohort_retention_refresh",
    "rfm_segment_refresh",
    "dimensions_after_corrections",
    "reports_from_stored_gold",
)


@pytest.fixture(scope="module")
def repeated(request, spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("repeated")

    def check_idempotency(name: str) -> None:
        query = getattr(incremental, name)
        query(spark, odd_dir, str(base_dir / name))
        written_paths = sorted((base_dir / name).rglob("*"))
        assert_matches_sql(query(spark, odd_dir, str(base_dir / name)), odd_dir, name)
        assert sorted((base_dir / name).rglob("*")) == written_paths

    return run_in_parallel(check_idempotency, get_selected_params(request, "name"))


@pytest.mark.parametrize("name", IDEMPOTENT_QUERIES)
def test_query_is_idempotent(repeated, name):
    repeated[name].result()


def assert_equals_rebuild(lakehouse: Lakehouse, bronze_df: DataFrame) -> None:
    rebuilt = gold.star_schema(silver.clean(bronze_df))
    expected_tables = rebuilt._asdict() | {
        refresh.RETENTION: cohorts.cohort_retention(rebuilt.fact_sales),
        refresh.SEGMENTS: rfm.rfm_segments(rfm.rfm_metrics(rebuilt.dim_customers)),
    }
    for table_name, expected_df in expected_tables.items():
        assert_same_rows(
            lakehouse.layer("gold").read(table_name).select(*expected_df.columns),
            expected_df,
        )


def test_overlapping_batches_and_corrections_match_full_rebuild(spark, house, odd_dir):
    history_df = landing.invoice_lines(spark, odd_dir)
    feed_df = landing.invoice_feed(spark, odd_dir)
    stages.build_silver(house, history_df)
    stages.build_gold(house)
    for batch_filter in (col("line_id") > 120, col("line_id") < 180):
        apply_feed(house, feed_df.filter(batch_filter))
    bronze_rows = collect_rows(history_df) + [
        row[2:] for row in collect_rows(feed_df.distinct())
    ]
    assert_equals_rebuild(house, create_df(spark, bronze_rows))

    corrections_df = landing.invoice_corrections(spark, odd_dir)
    apply_corrections(house, corrections_df)
    # Replaying the feed must not restore lines that a correction has deleted.
    apply_feed(house, feed_df)
    for _, _, operation, *corrected_line in collect_rows(
        corrections_df.orderBy("issued_at", "correction_id")
    ):
        if operation in ("upsert", "delete") and None not in corrected_line[:2]:
            bronze_rows = [
                row for row in bronze_rows if list(row[:2]) != corrected_line[:2]
            ] + [corrected_line] * (operation == "upsert")
    assert_equals_rebuild(house, create_df(spark, bronze_rows))


def test_interrupted_load_resumes_without_rewriting_other_partitions(spark, house):
    facts.store_facts(
        house.layer("gold"),
        create_silver_df(
            spark, [make_line(time="2024-01-05"), make_line(time="2024-02-05")]
        ),
    )
    january_dirs = house.layer("gold").folders(facts.FACTS, ["2024-01-01"])
    late_rows = to_feed_rows(
        [make_line(time="2024-02-05")], received=parse_timestamp("2025-01-01")
    )
    feed_df = create_df(
        spark,
        late_rows
        + to_feed_rows([make_line("2", time=None)], 2, parse_timestamp("2025-01-09"))
        + late_rows,
        schemas.FEED,
    )

    with stop_at_commit(2):
        facts.backfill_feed(house.layer("gold"), feed_df)
    assert house.layer("gold").read(facts.FACTS).count() == 3
    february_dirs = house.layer("gold").folders(facts.FACTS, ["2024-02-01"])
    facts.backfill_feed(house.layer("gold"), feed_df)
    facts.backfill_feed(house.layer("gold"), feed_df, loads=1)

    gold_layer = house.layer("gold")
    assert_same_rows(
        facts.load_summary(gold_layer.read(facts.FACTS)),
        [
            (parse_timestamp("2024-01-01").date(), 1, 0, 1, 1.0),
            (parse_timestamp("2024-02-01").date(), 1, 1, 1, 2.0),
            (None, 0, 1, 1, 1.0),
        ],
    )
    assert sorted(
        gold_layer.folders(facts.FACTS, ["2024-01-01", "2024-02-01"])
    ) == sorted(january_dirs + february_dirs)


def test_interrupted_customer_merge_preserves_previous_version(spark, house):
    default_time = parse_timestamp("2024-01-01")
    earlier_time = parse_timestamp("2023-06-01")
    dimensions.store_customers(
        house.layer("gold"), create_silver_df(spark, [make_line("1", country="UK")])
    )
    new_lines = [
        make_line("1", country="Spain", time=earlier_time),
        make_line("2", country="Spain"),
        make_line("3", customer=2.0),
    ]
    feed_df = create_df(spark, to_feed_rows(new_lines), schemas.FEED)

    with stop_at_commit():
        dimensions.merge_customers(house.layer("gold"), feed_df)
    assert collect_rows(house.layer("gold").read("dim_customers")) == [
        (1, "UK", default_time, default_time, 1, 1.0)
    ]
    dimensions.merge_customers(house.layer("gold"), feed_df)
    assert_same_rows(
        dimensions.with_merge_action(house.layer("gold"), dimensions.CUSTOMERS),
        [
            (1, "Spain", earlier_time, default_time, 2, 3.0, "updated"),
            (2, "UK", default_time, default_time, 1, 1.0, "inserted"),
        ],
    )


def test_interrupted_product_merge_preserves_previous_version(spark, house):
    dimensions.store_products(
        house.layer("gold"),
        create_silver_df(
            spark, [make_line(code=None, price=1.004), make_line(code="B")]
        ),
    )
    feed_df = create_df(
        spark,
        to_feed_rows([make_line(code=None, name="cup", price=1.008)]),
        schemas.FEED,
    )

    with stop_at_commit():
        dimensions.merge_products(house.layer("gold"), feed_df)
    assert_same_rows(
        house.layer("gold").read("dim_products"),
        [(None, "MUG", 1.0), ("B", "MUG", 1.0)],
    )
    dimensions.merge_products(house.layer("gold"), feed_df)
    # The merge must use unrounded prices: averaging with the rounded 1.0 would give 1.0 again.
    assert_same_rows(
        dimensions.with_merge_action(house.layer("gold"), dimensions.PRODUCTS),
        [(None, "CUP", 1.01, "updated"), ("B", "MUG", 1.0, "kept")],
    )


def test_stale_out_of_order_correction_is_ignored(spark, house):
    def merge_batch(*corrections: tuple) -> None:
        facts.merge_corrections(
            house.layer("gold"), create_df(spark, corrections, schemas.CORRECTIONS)
        )

    history = [make_line("1"), make_line("1"), make_line("2", time="2024-05-01")]
    facts.store_facts(house.layer("gold"), create_silver_df(spark, history))
    may_dirs = house.layer("gold").folders(facts.FACTS, ["2024-05-01"])
    newer_upsert = (
        1,
        parse_timestamp("2025-01-02"),
        "upsert",
        *make_line("1", quantity=7, time="2024-03-01"),
    )
    stale_delete = (2, parse_timestamp("2025-01-01"), "delete", *make_line("1"))
    invalid_correction = (3, parse_timestamp("2025-01-03"), "purge", *make_line("2"))

    with stop_at_commit():
        merge_batch(newer_upsert)
    assert house.layer("gold").read(facts.FACTS).count() == 3
    merge_batch(newer_upsert)
    merge_batch(stale_delete, invalid_correction)

    gold_layer = house.layer("gold")
    fact_df = gold_layer.read(facts.FACTS).select(
        "invoice_no", "quantity", "correction_id"
    )
    assert_same_rows(fact_df, [("1", 7, 1), ("2", 1, None)])
    assert_same_rows(gold_layer.read(facts.INVALID_CORRECTIONS), [invalid_correction])
    assert gold_layer.folders(facts.FACTS, ["2024-05-01"]) == may_dirs


def test_late_arriving_line_moves_customer_to_earlier_cohort(spark, house):
    gold_layer = house.layer("gold")
    refresh.store_retention(
        gold_layer,
        create_silver_df(
            spark,
            [make_line(time="2024-01-10"), make_line(customer=2.0, time="2024-02-10")],
        ),
    )
    late_df = create_silver_df(
        spark, [make_line(customer=2.0, time="2024-01-31 23:59")]
    )
    refresh.refresh_retention(gold_layer, late_df)
    version = gold_layer.version
    refresh.refresh_retention(gold_layer, late_df)
    assert gold_layer.version == version
    assert_same_rows(
        refresh.latest_changes(house.layer("gold"), refresh.RETENTION_CHANGES),
        [
            ("2024-01", 0, 1, 2, 100.0, 100.0),
            ("2024-01", 1, None, 1, None, 50.0),
            ("2024-02", 0, 1, None, 100.0, None),
        ],
    )


def test_feed_received_within_one_second_splits_into_two_equal_batches(spark, house):
    facts.store_facts(house.layer("gold"), create_silver_df(spark, []))
    feed_df = create_df(spark, to_feed_rows([make_line()] * 6), schemas.FEED)
    with stop_at_commit(2):
        facts.backfill_feed(house.layer("gold"), feed_df)
    assert_same_rows(
        house.layer("gold").read(facts.FACTS).select("line_id"), [(1,), (2,), (3,)]
    )


def test_update_commits_atomically_with_change_logs(spark, house):
    ensure_gold(
        house, create_df(spark, [make_line("1"), make_line("2", "B", customer=2.0)])
    )
    feed_df = create_df(
        spark,
        to_feed_rows([make_line("3", time="2024-02-01", customer=3.0)]),
        schemas.FEED,
    )
    corrections_df = create_df(
        spark,
        [(1, RECEIVED_AT, "upsert", *make_line("2", "B", customer=4.0))],
        schemas.CORRECTIONS,
    )
    # The feed takes two commits: one to silver, then one to gold.
    updates = [
        (lambda: apply_feed(house, feed_df), 2),
        (lambda: apply_corrections(house, corrections_df), 1),
    ]
    for version, (apply_update, commit_count) in enumerate(updates, 1):
        with stop_at_commit(commit_count):
            apply_update()
        assert house.layer("gold").version == version
        apply_update()
        written_paths = sorted(Path(house.root).rglob("*"))
        apply_update()
        assert (house.layer("gold").version, sorted(Path(house.root).rglob("*"))) == (
            version + 1,
            written_paths,
        )

    gold_layer = house.layer("gold")
    assert_equals_rebuild(
        house,
        create_df(
            spark,
            [
                make_line("1"),
                make_line("2", "B", customer=4.0),
                collect_rows(feed_df)[0][2:],
            ],
        ),
    )
    assert_same_rows(
        gold_layer.read(refresh.RETENTION_CHANGES),
        [("2024-02", 0, None, 1, None, 100.0, 2)],
    )
    assert_same_rows(
        gold_layer.read(refresh.SEGMENT_CHANGES).select(
            "gold_version", "customer_id", "new_segment"
        ),
        [
            (2, 3, "Loyal Customers"),
            (3, 2, None),
            (3, 3, "Standard Buyers"),
            (3, 4, "At Risk"),
        ],
    )


def test_corrections_recompute_only_affected_customers_and_products(spark, house):
    ensure_gold(
        house,
        create_df(
            spark, [make_line("1"), make_line("2"), make_line("3", "B", customer=2.0)]
        ),
    )
    # Make silver inconsistent with gold so that recomputing an unaffected row would change its values.
    stages.build_silver(
        house,
        create_df(
            spark,
            [
                make_line("1"),
                make_line("2"),
                make_line("3", "B", price=99.0, customer=2.0),
            ],
        ),
    )
    apply_corrections(
        house,
        create_df(
            spark, [(1, RECEIVED_AT, "delete", *make_line("2"))], schemas.CORRECTIONS
        ),
    )
    gold_layer = house.layer("gold")
    assert_same_rows(
        gold_layer.read("dim_customers").select("customer_id", "lifetime_spend"),
        [(1, 1.0), (2, 1.0)],
    )
    assert_same_rows(
        gold_layer.read("dim_products"), [("A", "MUG", 1.0), ("B", "MUG", 1.0)]
    )


def test_merge_above_broadcast_threshold_does_not_create_small_files(
    strained, tmp_path
):
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    gold_layer = Lakehouse(session, str(tmp_path)).layer("gold")
    facts.store_facts(
        gold_layer,
        create_silver_df(
            session, [make_line(str(invoice_no)) for invoice_no in range(500)]
        ).coalesce(1),
    )
    facts.merge_corrections(
        gold_layer,
        create_df(
            session, [(1, RECEIVED_AT, "upsert", *make_line("7"))], schemas.CORRECTIONS
        ),
    )
    (partition_dir,) = gold_layer.folders(facts.FACTS)
    assert (
        len(list(Path(partition_dir).glob("*.parquet"))),
        gold_layer.read(facts.FACTS).count(),
    ) == (2, 500)
