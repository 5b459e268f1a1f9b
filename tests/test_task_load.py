"""Tests for per-task resource usage, based on Spark's stage metrics."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_matches_sql, assert_same_rows
from tests.metrics import recorded_stages
from tests.samples import (
    RECEIVED_AT,
    create_df,
    make_line,
    create_silver_df,
    write_tables,
)
from tillhouse.model.gold import fact_sales
from tillhouse.model.silver import deduplicate
from tillhouse.plans import facts
from tillhouse.queries.catalog import all_queries
from tillhouse.sources.layers import MAX_CONCURRENT_WRITERS, Layer, Overwrite

MONTHS = 6
LINES = [make_line(str(i), time=f"2024-0{1 + i % MONTHS}-01") for i in range(600)]
CORRECTIONS = [(i, RECEIVED_AT, "delete", *LINES[i]) for i in range(MONTHS)]


def assert_lines_are_written_unsorted(
    spark, input_dir, query_name: str, writes: int
) -> None:
    data_dir = write_tables(input_dir, LINES, corrections=CORRECTIONS)
    with recorded_stages(spark) as stages:
        result_df = all_queries()[query_name](spark, data_dir)
    peak_memory_per_task = [
        stage.peakExecutionMemory() / stage.numTasks()
        for stage in stages
        if stage.outputRecords() > 500
    ]
    # The key filter's broadcast uses about 1 MB, whereas a sort would allocate a much larger memory page.
    assert len(peak_memory_per_task) == writes and max(peak_memory_per_task) < 2**21
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    assert_matches_sql(result_df, data_dir, query_name)


def test_gold_write_and_corrections_do_not_buffer_lines_in_memory(spark, tmp_path):
    assert_lines_are_written_unsorted(
        spark, tmp_path, "dimensions_after_corrections", writes=3
    )


def test_corrections_merge_does_not_buffer_facts_in_memory(spark, tmp_path):
    assert_lines_are_written_unsorted(
        spark, tmp_path, "fact_sales_corrections_merge", writes=2
    )


def test_no_rows_are_lost_when_partitions_exceed_writer_limit(spark, house):
    lines = [make_line(str(i), time=f"{1950 + i % 70}-01-01") for i in range(210)]
    layer = house.layer("gold")
    layer.commit(
        {"lines": Overwrite(create_df(spark, lines).coalesce(1), "invoicedate")}
    )
    assert len(layer.folders("lines")) == 70
    assert_same_rows(layer.read("lines"), lines)


@pytest.mark.parametrize(
    "name", ["fact_sales_corrections_merge", "dimensions_after_corrections"]
)
def test_mistyped_years_do_not_exhaust_concurrent_writers(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # The mistyped years are synthetic. Each has one line that is deleted and one that is retained.
    outlier_lines = [
        make_line(f"S{i}", time=f"{1950 + i % 70}-01-01") for i in range(140)
    ]
    deletes = [
        (i, RECEIVED_AT, "delete", *line)
        for i, line in enumerate(outlier_lines[:70] + LINES[:MONTHS])
    ]
    data_dir = write_tables(
        tmp_path / "raw",
        [*outlier_lines, make_line(time=None), *LINES],
        corrections=deletes,
    )
    result_df = all_queries()[name](session, data_dir, str(tmp_path))
    output_files = tmp_path.glob("gold/fact_sales/*/*/part-*.parquet")
    months_per_task = Counter(
        (file.parents[1].name, file.name.split("-")[1]) for file in output_files
    )
    assert (
        len({write_id for write_id, _ in months_per_task}) == 2
        and max(months_per_task.values()) < MAX_CONCURRENT_WRITERS
    )
    assert_matches_sql(result_df, data_dir, name)


@pytest.mark.parametrize(
    ("open_files", "files_per_month"), [(0, [1, 1, 1]), (2, [1, 2, 1]), (3, [1, 2, 2])]
)
def test_only_months_exceeding_session_writer_limit_are_repartitioned(
    spark, tmp_path, open_files, files_per_month
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(open_files))
    batch_df = create_silver_df(
        session,
        [make_line(time="2024-01-01")]
        + [make_line(time="2024-02-01")] * 3
        + [make_line(time=None)] * 2,
    )
    for _ in range(2):
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "lines"))
    lines_df = session.read.parquet(str(tmp_path / "lines"))
    gold_layer = Layer(session, str(tmp_path / "gold"))
    facts.store_facts(gold_layer, lines_df)
    month_dirs = sorted(tmp_path.glob("gold/fact_sales/*/month=*"))
    assert [
        len(list(month_dir.glob("part-*.parquet"))) for month_dir in month_dirs
    ] == files_per_month
    assert_same_rows(gold_layer.read(facts.FACTS), fact_sales(lines_df))


@pytest.mark.parametrize("hot_copies", [0, 1_000_000])
def test_large_partition_is_deduplicated_in_small_tasks(spark, hot_copies):
    line_key = when(col("id") < 100_000, col("id") % 50_000)
    input_df = spark.range(0, 100_000 + hot_copies, 1, 1).select(
        line_key.alias("line"), (line_key / 2).alias("price")
    )
    deduplicated_df = deduplicate(input_df)
    with recorded_stages(spark) as stages:
        actual = deduplicated_df.toArrow()
    hot_rows = [(None, None, hot_copies)] if hot_copies else []
    assert_same_rows(actual, [(i, i / 2, 2) for i in range(50_000)] + hot_rows)
    stage_metrics = [
        (stage.shuffleWriteRecords(), stage.peakExecutionMemory()) for stage in stages
    ]
    ((shuffle_records, peak_memory),) = (
        metrics for metrics in stage_metrics if metrics[0] > 1
    )
    # Broadcasting the hot rows uses about 1 MB, whereas a hash table would allocate a much larger memory page.
    assert shuffle_records == 100_000 and peak_memory < 2**21


def test_deduplicate_merges_signed_zeros_but_distinguishes_null_positions(spark):
    input_df = create_df(
        spark, [(0.0, None), (-0.0, None), (None, 0.0)], "one double, other double"
    )
    assert_same_rows(deduplicate(input_df), [(0.0, None, 2), (None, 0.0, 1)])
