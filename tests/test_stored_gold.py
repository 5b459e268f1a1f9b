"""Test reads, exports and customer data erasure on the persisted layers."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import add_months, broadcast, col, lit, sha2, when

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
)
from tests.failures import stop_at_commit
from tests.parallel import run_in_parallel
from tests.samples import RECEIVED_AT, to_feed_rows, create_df, make_line, write_tables
from tillhouse.model import gold
from tillhouse.plans import erasure
from tillhouse.plans.export import export_gold
from tillhouse.plans.lakehouse import LINES, Lakehouse
from tillhouse.plans.reports import REPORTS, build_report
from tillhouse.plans.updates import apply_corrections, apply_feed
from tillhouse.queries.catalog import all_queries
from tillhouse.queries.inputs import ensure_gold
from tillhouse.queries.layers import dashboard_refresh
from tillhouse.queries.statements import has_statement
from tillhouse.sources import files, landing, schemas
from tillhouse.sources.layers import Overwrite

ACTIVE = make_line("1", customer=1.0)
INACTIVE = make_line("2", time="2020-01-01", customer=777.0)


def build_lakehouse(lakehouse: Lakehouse, lines: list[tuple]) -> Lakehouse:
    lakehouse.layer("bronze").commit(
        {LINES: Overwrite(create_df(lakehouse.spark, lines))}
    )
    return ensure_gold(lakehouse, lakehouse.layer("bronze").read(LINES))


def read_customer_ids_from_files(lakehouse: Lakehouse) -> set:
    tables = [
        pq.ParquetFile(path).read() for path in Path(lakehouse.root).rglob("*.parquet")
    ]
    columns = [
        table[name]
        for table in tables
        for name in ("customerid", "customer_id")
        if name in table.schema.names
    ]
    return {customer_id for column in columns for customer_id in column.to_pylist()} - {
        None
    }


def test_gold_readers_report_all_missing_tables(spark, house, small_dir):
    for read_gold in (
        lambda: dashboard_refresh(spark, small_dir, house.root),
        lambda: build_report(house, "sales_kpis"),
        lambda: export_gold(house, f"{house.root}/export"),
    ):
        with pytest.raises(
            landing.MissingInputError, match="dim_customers, dim_products, fact_sales"
        ):
            read_gold()
    assert not Path(house.root).exists()


def test_dashboard_and_reports_include_merged_lines_without_modifying_gold(
    spark, house, small_dir
):
    apply_feed(
        build_lakehouse(house, [ACTIVE]),
        create_df(spark, to_feed_rows([make_line("2", price=10.0)]), schemas.FEED),
    )
    version = house.layer("gold").version
    assert ("kpis", "all", "total_revenue", 11.0) in collect_rows(
        dashboard_refresh(spark, small_dir, house.root)
    )
    assert collect_rows(build_report(house, "sales_kpis")) == [(11.0, 2, 1, 5.5)]
    assert house.layer("gold").version == version


def test_reports_from_stored_gold_match_queries_on_raw_lines(spark, house, odd_dir):
    ensure_gold(house, landing.invoice_lines(spark, odd_dir))

    def check_report(name: str) -> None:
        expected = (
            run_reference_sql(odd_dir, name)
            if has_statement(name)
            else all_queries()[name](spark, odd_dir)
        )
        assert_same_rows(build_report(house, name), expected)

    assert {
        name: future.exception()
        for name, future in run_in_parallel(check_report, REPORTS).items()
        if future.exception()
    } == {}


def test_export_overwrites_only_its_own_files(spark, house, tmp_path):
    export_dir = tmp_path / "export"
    export_gold(build_lakehouse(house, [ACTIVE]), str(export_dir))
    apply_corrections(
        house,
        create_df(spark, [(1, RECEIVED_AT, "delete", *ACTIVE)], schemas.CORRECTIONS),
    )
    assert [row[2:] for row in collect_rows(export_gold(house, str(export_dir)))] == [
        (0, 0.0)
    ] * 3
    assert pq.read_table(export_dir / "fact_sales").shape == (0, 8)

    (export_dir / "fact_sales" / "notes.txt").write_text("somebody else's")
    paths_before = sorted(export_dir.rglob("*"))
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_gold(house, str(export_dir))
    with pytest.raises(PermissionError):
        files.remove_created_path(spark, str(export_dir))
    assert sorted(export_dir.rglob("*")) == paths_before


@pytest.mark.parametrize("failing_commit", [1, 2, 4])
def test_interrupted_erasure_resumes_and_removes_customer_id_from_all_files(
    house, failing_commit
):
    build_lakehouse(house, [ACTIVE, INACTIVE])
    with stop_at_commit(failing_commit):
        erasure.erase_inactive(house)
    assert house.layer("gold").read("dim_customers").count() == 2

    assert erasure.erase_inactive(house) == []
    assert read_customer_ids_from_files(house) == {1}
    paths_before = sorted(Path(house.root).rglob("*"))
    erasure.erase_inactive(house)
    assert sorted(Path(house.root).rglob("*")) == paths_before
    assert ("dim_customers", 2, 1, 1, 1.0) in collect_rows(
        erasure.erasure_report(house)
    )


def test_erasure_lists_versions_from_previous_run_without_deleting_them(
    house, monkeypatch
):
    with monkeypatch.context() as previous_run_patch:
        previous_run_patch.setattr(files, "note_as_own", lambda path: None)
        build_lakehouse(house, [ACTIVE, INACTIVE])
    remaining_folders = erasure.erase_inactive(house)
    assert len(remaining_folders) == 5 and all(
        Path(folder).is_dir() for folder in remaining_folders
    )
    assert collect_rows(
        house.layer("gold").read("fact_sales").select("customer_id")
    ) == [(1,)]


def test_erasure_raises_instead_of_discarding_corrections(spark, house):
    corrections_df = create_df(
        spark, [(1, RECEIVED_AT, "upsert", *ACTIVE)], schemas.CORRECTIONS
    )
    apply_corrections(build_lakehouse(house, [ACTIVE, INACTIVE]), corrections_df)
    with pytest.raises(erasure.ErasureError, match="corrections"):
        erasure.erase_inactive(house)


def test_reports_from_stored_gold_aggregate_history_once(spark, tmp_path, monkeypatch):
    history = [make_line(str(i), f"P{i}", customer=float(i)) for i in range(20)]
    data_dir = write_tables(
        tmp_path / "data",
        history,
        to_feed_rows([make_line("new")]),
        [(1, RECEIVED_AT, "delete", *history[0])],
    )
    input_row_counts = []
    original_aggregate = gold.customer_tallies

    def aggregate_spy(lines_df):
        input_row_counts.append(lines_df.count())
        return original_aggregate(lines_df)

    monkeypatch.setattr(gold, "customer_tallies", aggregate_spy)
    assert_matches_sql(
        all_queries()["reports_from_stored_gold"](spark, data_dir),
        data_dir,
        "reports_from_stored_gold",
    )
    assert input_row_counts == [20, 0, 1]


def test_small_files_do_not_skew_export_to_single_task(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    lakehouse = build_lakehouse(
        Lakehouse(session, str(tmp_path / "lakehouse")), [ACTIVE]
    )
    layer = lakehouse.layer("gold")
    # Create four large monthly partitions and twenty with one late-arriving line each.
    month_offset = (
        when(col("id") < 20, -1 - col("id")).otherwise(col("id") % 4).cast("int")
    )
    timestamp = add_months(lit("2024-01-01"), month_offset).cast("timestamp_ntz")
    lines_df = session.range(0, 20_000, 1, 1).crossJoin(
        broadcast(layer.read("fact_sales"))
    )
    lines_df = lines_df.withColumns(
        {
            "invoice_no": sha2(col("id").cast("string"), 256),
            "invoice_timestamp": timestamp,
        }
    )
    layer.commit(
        {"fact_sales": Overwrite(gold.fact_sales(lines_df), "invoice_timestamp")}
    )

    export_gold(lakehouse, str(tmp_path / "export"))
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "export" / "fact_sales").glob("*.parquet")
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 11_000
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None
