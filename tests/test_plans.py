"""Test the physical plan properties that keep jobs fast on large tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from tests.compare import collect_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.operators.ordering import (
    with_running_aggregates,
    row_count,
    top_per_group,
    with_rank,
)
from tillhouse.queries.catalog import all_queries
from tillhouse.queries.inputs import clean_lines
from tillhouse.sources import landing

FILTER_COLUMNS = {"unitprice", "customerid"}
COLUMNS_READ = {
    "silver_audit": FILTER_COLUMNS,
    "sales_kpis": FILTER_COLUMNS | {"invoiceno", "quantity"},
    "dim_customers": FILTER_COLUMNS
    | {"invoiceno", "quantity", "invoicedate", "country"},
    "dim_products": FILTER_COLUMNS | {"stockcode", "description"},
    "top_products": FILTER_COLUMNS | {"stockcode", "description", "quantity"},
    "cohort_matrix": FILTER_COLUMNS | {"invoicedate"},
    "cohort_summary_report": FILTER_COLUMNS | {"invoicedate"},
}
MAX_SCANS = {
    "top_products_gross": 1,
    "rfm_segment_report": 1,
    "top_products_by_segment": 3,
    "product_category_discovery": 2,
    "product_recommendations": 3,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_pushes_down_filters_without_shuffle_or_python_udfs(
    spark, small_dir, plan_of
):
    plan = plan_of(clean_lines(spark, small_dir))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(customerid\).*GreaterThan\(unitprice,0.0\)", plan
    )
    assert not re.search("Exchange|Python|InArrow", plan)


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_report_scans_pruned_columns_once_and_aggregates_before_shuffle(
    spark, small_dir, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, small_dir))
    scans = re.findall("ReadSchema: struct<(.*)>", plan)
    assert [set(re.findall(r"(\w+):", scan)) for scan in scans] == [COLUMNS_READ[name]]
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize(
    ("threshold", "width", "is_shuffled"),
    [
        ("10MB", 10, False),
        ("10MB", 20_000, True),
        (None, 20_000, False),
        (None, 70_000, True),
    ],
)
def test_lookup_join_broadcasts_based_on_measured_size(
    spark, plan_of, threshold, width, is_shuffled
):
    session = spark.newSession()
    if threshold:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_df = session.range(1_000).withColumn("text", repeat(lit("x"), width))
    assert (
        "SortMergeJoin" in plan_of(lookup_join(session.range(10), lookup_df, ["id"]))
    ) == is_shuffled


def test_top_per_group_applies_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 3)
    plan = plan_of(top_per_group(df, "rank", 10, [desc("id")], ["key"]))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_rank_distributes_large_group_across_partitions(strained):
    df = strained.range(30_000).withColumns(
        {"group": lit("home"), "tied": col("id") % 2}
    )
    ranked_df = with_rank(df, "rank", ["tied", "id"], ["group"], few_groups=True)
    partition_sizes = Counter(collect_rows(ranked_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 15_000


def test_running_aggregates_shuffle_once_for_small_groups(strained, plan_of):
    df = strained.range(3_000).withColumn("group", col("id") % 100)
    plan = plan_of(
        with_running_aggregates(df, ["id"], {"earlier": row_count()}, within=["group"])
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "_slice" not in plan


def test_running_aggregates_distribute_skewed_group_across_partitions(strained):
    df = strained.range(30_000).withColumn(
        "group", when(col("id") >= 27_000, col("id") % 100)
    )
    aggregated_df = with_running_aggregates(
        df, ["id"], {"earlier": row_count()}, within=["group"]
    )
    result = collect_rows(aggregated_df.select("id", "earlier", spark_partition_id()))
    expected = [*range(27_000), *(i // 100 for i in range(3_000))]
    assert [preceding_count for _, preceding_count, _ in sorted(result)] == expected
    assert (
        len({partition_id for row_id, _, partition_id in result if row_id < 27_000}) > 1
    )


@pytest.mark.parametrize("name", MAX_SCANS)
def test_raw_line_scans_stay_within_limit_without_broadcast(
    strained, odd_dir, monkeypatch, name
):
    raw_df = landing.invoice_lines(strained, odd_dir)
    rows_read = strained.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        landing,
        "invoice_lines",
        lambda *_: raw_df.mapInArrow(count_rows_read, raw_df.schema),
    )
    all_queries()[name](strained, odd_dir).collect()
    assert 0 < rows_read.value <= MAX_SCANS[name] * raw_df.count()


def test_bloom_filter_hashes_each_row_once(spark, plan_of):
    assert (
        plan_of(BloomFilter(spark.range(5)).others(spark.range(100))).count("xxhash64")
        == 1
    )
