"""Tests for streaming jobs across multiple micro-batches, restarts and crashes."""

from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.parallel import run_in_parallel, get_selected_params
from tests.samples import (
    RECEIVED_AT,
    create_arrow_table,
    to_feed_rows,
    parse_timestamp,
    create_df,
    make_line,
    make_workbook,
)
from tillhouse.plans import stages
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.updates import apply_feed
from tillhouse.sources import landing, schemas
from tillhouse.sources.layers import Layer
from tillhouse.streaming import ingest, revenue
from tillhouse.streaming.jobs import JOBS, start_job
from tillhouse.streaming.output import StreamOutput
from tillhouse.streaming.tables import KeyedTable

STATEMENTS = {
    "silver": "stream_silver_clean",
    "kpis": "stream_live_kpis",
    "hourly": "stream_hourly_revenue",
    "segments": "stream_segment_revenue",
    "profiles": "stream_customer_profiles",
    "leaderboard": "stream_daily_top_products",
    "sessions": "stream_order_sessions",
    "alerts": "stream_quick_cancellations",
}


class FileStreamHarness:
    """Runs a streaming job against an input directory, one file per micro-batch."""

    def __init__(self, house: Lakehouse, job: str):
        self.house, self.job = house, job
        self.folder = Path(house.root) / "inbox" / job
        self.folder.mkdir(parents=True)

    def deliver(self, *files: list[tuple]) -> None:
        for rows in files:
            file_index = len(list(self.folder.iterdir()))
            pq.write_table(
                create_arrow_table(rows, JOBS[self.job].schema),
                self.folder / f"{file_index}.parquet",
            )

    def start(self, every: str | None = None) -> StreamOutput:
        return start_job(
            self.house, self.job, str(self.folder), every, files_per_batch=1
        )

    def run(self, *files: list[tuple]) -> StreamOutput:
        self.deliver(*files)
        return self.start().wait()

    def table_after(self, *files: list[tuple]) -> list[tuple]:
        return sorted(collect_rows(JOBS[self.job].read(self.run(*files))))


def remove_last_checkpoint_commit(output: StreamOutput) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    for commit_dir in Path(output.path).glob("_checkpoints/*/commits"):
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def build_gold(house: Lakehouse, bronze_df) -> Lakehouse:
    stages.build_silver(house, bronze_df)
    stages.build_gold(house)
    return house


@pytest.fixture(scope="module")
def resumed(request, strained, odd_dir, tmp_path_factory):
    house = Lakehouse(strained, str(tmp_path_factory.mktemp("streams")))
    build_gold(house, landing.invoice_lines(strained, odd_dir))
    feed_rows = collect_rows(pq.read_table(f"{odd_dir}/invoice_feed.parquet"))

    def check_recovery(job: str) -> None:
        harness = FileStreamHarness(house, job)
        remove_last_checkpoint_commit(harness.run(feed_rows[200:], feed_rows[100:200]))
        assert_matches_sql(
            JOBS[job].read(harness.run(feed_rows[:110])), odd_dir, STATEMENTS[job]
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillhouse.streaming.tables.WRITES_BEFORE_COMPACTION", 2)
        return run_in_parallel(check_recovery, get_selected_params(request, "job"))


@pytest.mark.parametrize("job", STATEMENTS)
def test_output_is_unaffected_by_batch_boundaries_arrival_order_and_crash(resumed, job):
    resumed[job].result()


def test_late_line_merges_two_sessions(house):
    harness = FileStreamHarness(house, "sessions")
    start = parse_timestamp("2024-01-31 23:20")
    middle = parse_timestamp("2024-01-31 23:50")
    end = parse_timestamp("2024-02-01 00:20")
    first_row, last_row, late_row = to_feed_rows(
        [
            make_line("1", time=start),
            make_line("2", time=end),
            make_line("2", time=middle),
        ]
    )
    assert harness.table_after([first_row, last_row]) == [
        (1, start, start, 1, 1, 1.0),
        (1, end, end, 1, 1, 1.0),
    ]
    assert harness.table_after([late_row]) == [(1, start, end, 2, 3, 3.0)]


def test_returned_product_drops_off_leaderboard(spark, house):
    product_lines = [
        make_line(code=f"P{price}", name=f"item {price}", price=float(price))
        for price in range(1, 12)
    ]
    harness = FileStreamHarness(
        build_gold(house, create_df(spark, product_lines)), "leaderboard"
    )
    return_rows = to_feed_rows(
        [make_line("C1", "P11", quantity=-1, price=11.0)], first_id=100
    )
    assert [
        row[-1] for row in harness.table_after(to_feed_rows(product_lines))
    ] == list(range(11, 1, -1))
    assert [row[-1] for row in harness.table_after(return_rows)] == list(
        range(10, 0, -1)
    )


def test_late_lines_are_quarantined_once(house):
    on_time_row, late_row = to_feed_rows(
        [make_line(time="2024-12-31 00:00"), make_line(time="2024-12-30 23:59")]
    )
    output = FileStreamHarness(house, "hourly").run([on_time_row, late_row], [late_row])
    assert collect_rows(revenue.read_late_lines(output).select("line_id")) == [(2,)]


def test_running_job_publishes_each_batch_and_skips_lines_already_in_gold(spark, house):
    merged_row, new_row = to_feed_rows(
        [make_line("2", price=10.0), make_line("2", price=100.0, customer=2.0)]
    )
    apply_feed(
        build_gold(house, create_df(spark, [make_line("1")])),
        create_df(spark, [merged_row], schemas.FEED),
    )
    harness = FileStreamHarness(house, "kpis")
    output = harness.start(every="1 second")
    published_kpis = []
    try:
        for row in (merged_row, new_row):
            harness.deliver([row])
            output.queries[0].processAllAvailable()
            published_kpis += collect_rows(revenue.read_kpis(output))
    finally:
        output.stop()
    assert published_kpis == [(11.0, 2, 1, 5.5), (111.0, 2, 2, 55.5)]


def test_workbooks_are_deduplicated_by_content(house):
    first = make_workbook([make_line("1"), make_line("1")])
    second = make_workbook([make_line("2")])
    # Deliberately truncate the workbook.
    corrupt = first[:200]
    landing_rows = [
        (f"{i}.xlsx", RECEIVED_AT, content)
        for i, content in enumerate([first, corrupt, first, second])
    ]
    harness = FileStreamHarness(house, "workbooks")
    remove_last_checkpoint_commit(harness.run(landing_rows[:3]))
    output = harness.run(landing_rows[1:])

    def hash_content(content: bytes) -> str:
        return hashlib.sha256(content).hexdigest()

    expected = [
        (hash_content(first), 2, *make_line("1")),
        (hash_content(first), 3, *make_line("1")),
        (hash_content(second), 2, *make_line("2")),
    ]
    assert_same_rows(ingest.read_bronze(output), expected)
    assert_same_rows(
        ingest.read_rejected_files(output), [(hash_content(corrupt), "unreadable")]
    )


@pytest.mark.parametrize("job", ["sessions", "leaderboard", "segments"])
def test_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, house, job, monkeypatch
):
    monkeypatch.setattr("tillhouse.streaming.tables.WRITES_BEFORE_COMPACTION", 2)
    harness = FileStreamHarness(build_gold(house, create_df(spark, [make_line()])), job)
    january_row, *june_rows = to_feed_rows(
        make_line(time=time)
        for time in ("2024-01-10", "2024-06-10", "2024-06-11", "2024-06-12")
    )
    tables_dir = Path(harness.run([january_row, june_rows[0]]).path) / "tables"
    original_files = {
        path: path.read_bytes()
        for path in tables_dir.glob("*/*/month=2024-01-01/*.parquet")
    }
    for path in original_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")
    output = harness.run(june_rows[1:2], june_rows[2:])
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and set(
        tables_dir.glob("*/*/month=2024-01-01/*.parquet")
    ) == set(original_files)
    assert JOBS[job].read(output).count() == 4


def test_compaction_skips_large_base_and_preserves_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.streaming.tables.WRITES_BEFORE_COMPACTION", 3)
    layer = Layer(spark, str(tmp_path))
    table = KeyedTable("totals", ("id",))
    layer.commit(table.upsert(layer, spark.range(20_000).withColumn("total", lit(0))))
    (base_dir,) = layer.folders("totals")
    for i in range(1, 7):
        layer.commit(
            table.upsert(
                layer, spark.range(1).withColumn("total", lit(i)), spark.range(i, 7, 9)
            )
        )
    assert layer.folders("totals")[0] == base_dir and len(layer.folders("totals")) <= 3
    assert_same_rows(table.read(layer).filter("id < 8"), [(0, 6), (7, 0)])


def test_state_store_excludes_history_and_uses_configured_partition_count(spark, house):
    harness = FileStreamHarness(
        build_gold(
            house,
            create_df(spark, [make_line(str(i), customer=float(i)) for i in range(50)]),
        ),
        "kpis",
    )
    harness.deliver(to_feed_rows([make_line("7", customer=99.0)]))
    output = start_job(house, "kpis", str(harness.folder), state_partitions=2).wait()
    assert collect_rows(revenue.read_kpis(output)) == [(51.0, 50, 51, 1.02)]
    (state_metrics,) = output.queries[0].lastProgress["stateOperators"]
    assert (state_metrics["numRowsUpdated"], state_metrics["numShufflePartitions"]) == (
        3,
        2,
    )


def test_skewed_new_customer_is_spread_across_partitions(strained):
    orders_df = strained.range(0, 30_000, 1, 1).selectExpr(
        "id AS invoice_no", "if(id % 10 < 9, -1, id) AS customer_id"
    )
    segments_df = create_df(
        strained, [(9, "Champions")], "customer_id long, customer_segment string"
    )
    partition_sizes = Counter(
        collect_rows(
            revenue.with_segment(orders_df, segments_df).select(spark_partition_id())
        )
    )
    assert (
        sum(partition_sizes.values()) == 30_000
        and max(partition_sizes.values()) < 18_000
    )


def test_file_with_missing_columns_fails_stream_until_fixed(house):
    harness = FileStreamHarness(house, "silver")
    feed_table = create_arrow_table(to_feed_rows([make_line()]), schemas.FEED)
    pq.write_table(
        feed_table.drop_columns(["customerid", "invoicedate", "country", "line_id"]),
        harness.folder / "a.parquet",
    )
    with pytest.raises(
        StreamingQueryException,
        match="lacks the columns: line_id, invoicedate, customerid, country",
    ):
        harness.run()
    pq.write_table(feed_table, harness.folder / "a.parquet")
    assert len(harness.table_after()) == 1
