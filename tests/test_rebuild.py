"""Test the staged rebuild, dashboard tables and CLI."""

from __future__ import annotations

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
)
from tests.samples import (
    RECEIVED_AT,
    to_feed_rows,
    create_df,
    make_line,
    make_workbook,
    write_tables,
)
from tillhouse.cli import main
from tillhouse.plans import stages
from tillhouse.plans.dashboard import refresh_dashboard
from tillhouse.plans.drill import restart_drill
from tillhouse.plans.lakehouse import LINES
from tillhouse.plans.rebuild import OUTPUTS, RebuildError, rebuild
from tillhouse.queries.layers import full_rebuild_run
from tillhouse.sources import schemas
from tillhouse.sources.landing import MissingInputError
from tillhouse.sources.layers import Overwrite


def test_rebuild_outputs_match_reference_sql_on_bronze(
    spark, house, small_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tillhouse"):
        control_totals_df = full_rebuild_run(spark, small_dir, house.root)
    bronze_rows = collect_rows(
        house.layer("bronze").read(LINES).select(*schemas.BRONZE.names)
    )
    bronze_dir = write_tables(tmp_path, bronze_rows)

    expected = [
        ("bronze_ingest_workbooks", "bronze", "SUCCESS", len(bronze_rows), None)
    ]
    for output, (stage, table, amount_column) in list(OUTPUTS.items())[1:]:
        assert_matches_sql(house.layer(stage).read(table), bronze_dir, output)
        control_sql = f"SELECT count(*), round(sum({amount_column or 'NULL::DOUBLE'}), 2) FROM result"
        expected.append(
            (
                output,
                stage,
                "SUCCESS",
                *collect_rows(run_reference_sql(bronze_dir, output, control_sql))[0],
            )
        )
    assert_same_rows(control_totals_df, expected)
    stage_logs = [
        message.split(" after ")[0]
        for message in caplog.messages
        if message.startswith("Stage")
    ]
    assert stage_logs == [
        f"Stage {stage}: SUCCESS" for stage in ("bronze", "silver", "gold", "analytics")
    ]


def test_missing_input_fails_bronze_and_skips_downstream_stages(house, tmp_path):
    run = rebuild(house, str(tmp_path / "absent"), "xlsx")
    assert [(result.stage, result.status) for result in run.results] == [
        ("bronze", "FAILED")
    ]
    with pytest.raises(RebuildError, match="failed in stage bronze: No input at"):
        run.require_success()
    assert not Path(house.root).exists()


def test_restart_reuses_silver_and_ignores_partially_written_gold(house, odd_dir):
    restart_drill(house, f"{odd_dir}/invoice_lines.parquet")
    assert house.layer("silver").superseded_folders() == []
    assert [
        Path(folder).parent.name for folder in house.layer("gold").superseded_folders()
    ] == ["dim_customers"]
    for output, (stage, table, _) in list(OUTPUTS.items())[1:]:
        assert_matches_sql(house.layer(stage).read(table), odd_dir, output)


def test_build_gold_requires_silver(house):
    with pytest.raises(MissingInputError, match="silver lacks the tables: lines"):
        stages.build_gold(house)


def test_dashboard_refresh_reports_all_missing_tables(spark, house):
    house.layer("gold").commit({"dim_products": Overwrite(spark.range(1))})
    with pytest.raises(
        MissingInputError, match="lacks the tables: dim_customers, fact_sales"
    ):
        refresh_dashboard(house)


def test_refresh_after_rebuild_overwrites_dashboard(spark, house):
    for customer_id in (1.0, 2.0):
        stages.build_silver(
            house,
            create_df(spark, [make_line(customer=customer_id, price=customer_id)]),
        )
        stages.build_gold(house)
        refresh_dashboard(house)
    dashboard = house.layer("dashboard")
    assert collect_rows(dashboard.read("kpis")) == [(2.0, 1, 1, 2.0)]
    assert collect_rows(dashboard.read("customer_segments")) == [
        (2, "UK", 1, 1, 2.0, 1, 1, 1, "Lost Customers")
    ]
    assert dashboard.read("retention_matrix").columns == [
        "cohort",
        *(f"M+{month_offset}" for month_offset in range(12)),
    ]


def test_facts_from_many_files_are_repartitioned_by_month(spark, house, monkeypatch):
    monkeypatch.setattr(stages, "MANY_FILES", 2)
    stages.build_silver(
        house,
        create_df(
            spark, [make_line(time=f"2024-0{month}-01") for month in (1, 2)] * 20
        ).repartition(4),
    )
    stages.build_gold(house)
    assert [
        len(list(Path(month_dir).glob("*.parquet")))
        for month_dir in house.layer("gold").folders("fact_sales")
    ] == [1, 1]


def test_cli_workflow_end_to_end(house, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        assert main([*args, "--root", house.root]) == 0
        return capsys.readouterr().out

    (tmp_path / "a.xlsx").write_bytes(
        make_workbook(
            [
                make_line("1", price=2.5),
                make_line("2", price=4.0),
                make_line(customer=None),
            ]
        )
    )
    data_dir = write_tables(
        tmp_path / "data",
        feed=to_feed_rows([make_line("3", price=10.0)]),
        corrections=[(1, RECEIVED_AT, "delete", *make_line("2"))],
    )
    assert "Lost Customers" in run_cli("rebuild", "--source", str(tmp_path))
    assert "dim_customers" in run_cli("erase")
    run_cli("quarantine")
    run_cli("feed", "--source", f"{data_dir}/invoice_feed.parquet")
    run_cli("correct", "--source", f"{data_dir}/invoice_corrections.parquet")
    assert "12.5" in run_cli("dashboard")
    assert "12.5" in run_cli("report", "sales_kpis")
    assert "12.5" in run_cli("export", "--output", str(tmp_path / "export"))
    assert (
        sum(
            pq.read_table(folder).num_rows
            for folder in run_cli("folders", "gold", "fact_sales").split()
        )
        == 2
    )
    assert "no_customer" in run_cli("sql", "SELECT reject_reason FROM quarantine_lines")
    assert "gold_fact_sales" in run_cli("sql").split()
    assert "10.0" in run_cli(
        "stream", "silver", "--source", f"{data_dir}/invoice_feed.parquet"
    )
    assert f"{house.root}/gold/dim_customers/v1-" in run_cli("superseded", "gold")


def test_cli_returns_nonzero_exit_code_on_failure(house, tmp_path):
    assert (
        main(["rebuild", "--root", house.root, "--source", str(tmp_path / "absent")])
        == 1
    )
    assert main(["reports", "--root", house.root]) == 1


@pytest.mark.usefixtures("spark")
def test_cli_writes_query_result(small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "sales_kpis",
                "--data",
                small_dir,
                "--output",
                str(tmp_path / "kpis"),
            ]
        )
        == 0
    )
    assert_same_rows(
        pq.read_table(tmp_path / "kpis"), run_reference_sql(small_dir, "sales_kpis")
    )
