"""Build, update and read a retail lakehouse on Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.plans import stages
from tillhouse.plans.dashboard import refresh_dashboard
from tillhouse.plans.erasure import (
    INACTIVE_DAYS,
    ErasureError,
    erase_inactive,
    erasure_report,
)
from tillhouse.plans.export import export_gold
from tillhouse.plans.lakehouse import LINES, Lakehouse
from tillhouse.plans.rebuild import SOURCE_KINDS, RebuildError, rebuild
from tillhouse.plans.reports import REPORTS, build_report
from tillhouse.plans.updates import apply_corrections, apply_feed
from tillhouse.queries.catalog import all_queries
from tillhouse.session import build_session
from tillhouse.sources import schemas
from tillhouse.sources.landing import MissingInputError, read_table
from tillhouse.streaming.jobs import JOBS, get_job_output, start_job

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        print(
            "\n".join(
                f"{name:32}{query.__doc__}" for name, query in all_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (MissingInputError, RebuildError, ErasureError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild bronze, silver, gold and the reports."""
    lakehouse = Lakehouse(spark, options.root)
    rebuild(
        lakehouse, options.source, options.kind, options.run_id, options.deduplicate
    ).require_success()
    _show_reports(spark, options)


def _show_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the segment report and the cohort summary of the last rebuild."""
    analytics = Lakehouse(spark, options.root).layer("analytics")
    analytics.read("rfm_segment_report").orderBy(
        desc("total_revenue"), "customer_segment"
    ).show(truncate=False)
    analytics.read("cohort_summary_report").orderBy("cohort").show(truncate=False)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report on the stored gold tables, including corrections and merged lines."""
    _write_or_show(build_report(Lakehouse(spark, options.root), options.name), options)


def _export_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the gold tables as plain Parquet for other tools."""
    export_gold(Lakehouse(spark, options.root), options.output).drop(
        "column_names"
    ).show()


def _erase_customers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase inactive customers from bronze, silver and gold."""
    lakehouse = Lakehouse(spark, options.root)
    stale_versions = erase_inactive(lakehouse, options.days)
    erasure_report(lakehouse).show()
    if stale_versions:
        raise ErasureError(
            "To complete the erasure, remove these earlier versions:\n"
            + "\n".join(stale_versions)
        )


def _publish_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the dashboard's tables from gold."""
    refresh_dashboard(Lakehouse(spark, options.root)).read("kpis").show()


def _write_quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine the raw lines rejected during cleaning, each with its rejection reason."""
    lakehouse = Lakehouse(spark, options.root)
    bronze = (
        read_table(spark, options.source, schemas.BRONZE)
        if options.source
        else lakehouse.layer("bronze").read(LINES)
    )
    stages.build_quarantine(lakehouse, bronze)


def _merge_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge newly received lines into gold."""
    apply_feed(
        Lakehouse(spark, options.root), read_table(spark, options.source, schemas.FEED)
    )


def _apply_corrections(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply back-office corrections to gold."""
    apply_corrections(
        Lakehouse(spark, options.root),
        read_table(spark, options.source, schemas.CORRECTIONS),
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job if a source is given, then print its output table."""
    lakehouse = Lakehouse(spark, options.root)
    if options.source:
        start_job(
            lakehouse,
            options.job,
            options.source,
            options.every,
            state_partitions=options.state_partitions,
        ).wait()
    JOBS[options.job].read(get_job_output(lakehouse, options.job)).show(
        options.rows, truncate=False
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL on the stored tables, or list their names if no statement is given."""
    views = Lakehouse(spark, options.root).create_views()
    if options.statement:
        spark.sql(options.statement).show(options.rows, truncate=False)
    else:
        print("\n".join(views))


def _list_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the Parquet folders in the current version of a table."""
    print(
        "\n".join(
            Lakehouse(spark, options.root).layer(options.layer).folders(options.table)
        )
    )


def _list_superseded_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of a layer that its current tables no longer use."""
    for folder in (
        Lakehouse(spark, options.root).layer(options.layer).superseded_folders()
    ):
        print(folder)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of raw tables."""
    _write_or_show(all_queries()[options.name](spark, options.data), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a table to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, with_root: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if with_root:
            subparser.add_argument(
                "--root", required=True, help="the folder that holds the layers"
            )
        return subparser

    subparser = add_command("rebuild", _run_rebuild)
    subparser.add_argument("--source", required=True, help="the landed input")
    subparser.add_argument(
        "--kind", choices=SOURCE_KINDS, default="xlsx", help="what the source holds"
    )
    subparser.add_argument("--run-id", help="give the id of a failed run to resume it")
    subparser.add_argument(
        "--deduplicate", action="store_true", help="keep repeated lines only once"
    )

    add_command("reports", _show_reports)
    subparser = add_command("report", _run_report)
    subparser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help=", ".join(sorted(REPORTS))
    )
    subparser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )

    add_command("export", _export_gold).add_argument(
        "--output", required=True, help="the folder that gets one folder per table"
    )
    add_command("erase", _erase_customers).add_argument(
        "--days", type=int, default=INACTIVE_DAYS, help="the longest inactivity allowed"
    )
    add_command("dashboard", _publish_dashboard)
    add_command("quarantine", _write_quarantine).add_argument(
        "--source", help="a Parquet table of raw lines; by default bronze"
    )
    add_command("feed", _merge_feed).add_argument(
        "--source", required=True, help="a Parquet table of received lines"
    )
    add_command("correct", _apply_corrections).add_argument(
        "--source", required=True, help="a Parquet table of corrections"
    )

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("job", choices=JOBS)
    subparser.add_argument("--source", help="the folder in which Parquet files arrive")
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    subparser.add_argument(
        "--state-partitions",
        type=int,
        help="how many ways the first start splits the job's state",
    )

    add_command("sql", _run_sql).add_argument(
        "statement", nargs="?", help="such as 'SELECT * FROM gold_dim_products'"
    )
    add_command("superseded", _list_superseded_folders).add_argument("layer")
    subparser = add_command("folders", _list_folders)
    subparser.add_argument("layer")
    subparser.add_argument("table")

    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    subparser = add_command("query", _run_query, with_root=False)
    subparser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="see the command 'queries'",
    )
    subparser.add_argument(
        "--data",
        required=True,
        help="the folder with invoice_lines.parquet and its companions",
    )
    subparser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser
