"""Resumable full rebuild that runs bronze, silver, gold and analytics in order and stops at the first failure."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.functions.aggregates import sum_cents
from tillhouse.functions.money import from_cents
from tillhouse.plans import stages
from tillhouse.plans.lakehouse import LINES, Lakehouse
from tillhouse.sources import schemas
from tillhouse.sources.csv_exports import read_export_files
from tillhouse.sources.landing import read_table
from tillhouse.sources.workbooks import read_workbook_files

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"
# A folder of .xlsx files, a folder of .csv files, a Parquet table of either, or a Parquet table of bronze lines.
SOURCE_KINDS = ("xlsx", "csv", "xlsx-table", "csv-table", "bronze-table")
# Maps each output to its (stage, table, amount column used for reconciliation).
OUTPUTS = {
    "bronze_ingest_workbooks": ("bronze", LINES, None),
    "silver_clean": ("silver", LINES, "total_amount"),
    "dim_customers": ("gold", "dim_customers", "lifetime_spend"),
    "dim_products": ("gold", "dim_products", None),
    "fact_sales": ("gold", "fact_sales", "total_amount"),
    "rfm_segment_report": ("analytics", "rfm_segment_report", "total_revenue"),
    "cohort_summary_report": ("analytics", "cohort_summary_report", None),
}


class RebuildError(Exception):
    """Raised when a rebuild stage has failed."""


@dataclass(frozen=True)
class StageResult:
    """The outcome of a single stage."""

    stage: str
    status: str
    seconds: float = 0.0
    row_counts: Mapping[str, int] = field(default_factory=dict)
    error: Exception | None = None


@dataclass(frozen=True)
class Run:
    """The stage results of a single rebuild attempt."""

    run_id: str
    results: list[StageResult]

    @property
    def status(self) -> str:
        """FAILED if any stage failed, else SUCCESS."""
        return FAILED if self.results[-1].status == FAILED else SUCCESS

    def require_success(self) -> Run:
        """Return this run if it succeeded, otherwise raise RebuildError from the failed stage's error."""
        last = self.results[-1]
        if last.status == FAILED:
            raise RebuildError(
                f"Run {self.run_id} failed in stage {last.stage}: {last.error}"
            ) from last.error
        return self


def rebuild(
    lakehouse: Lakehouse,
    source: str,
    kind: str,
    run_id: str | None = None,
    deduplicate: bool = False,
) -> Run:
    """Rebuild every layer from the input at `source`. `kind` must be one of `SOURCE_KINDS`.

    Each completed stage records the run id in its layer's metadata. Rerunning with the same `run_id` resumes from the
    first incomplete stage. A stage failure stops the run and is returned in the result, not raised.
    """
    run = Run(run_id or uuid.uuid4().hex, [])
    log.info("Run %s: rebuilding %s from %s", run.run_id, lakehouse.root, source)
    for stage, stage_fn in _build_stages(lakehouse, source, kind, deduplicate).items():
        metadata = lakehouse.layer(stage).notes
        if metadata.get("run_id") == run.run_id and all(
            result.status == SKIPPED for result in run.results
        ):
            result = StageResult(stage, SKIPPED, row_counts=metadata["row_counts"])
        else:
            result = _run_stage(lakehouse, stage, stage_fn, run.run_id)
        run.results.append(result)
        log.info("Stage %s: %s after %.2f s", stage, result.status, result.seconds)
        if result.status == FAILED:
            log.error(
                "Halting. Resume with run id %s. Cause: %s", run.run_id, result.error
            )
            break
    summary = ", ".join(f"{result.stage} {result.status}" for result in run.results)
    log.info(
        "Run %s: %s after %.2f s (%s)",
        run.run_id,
        run.status,
        sum(result.seconds for result in run.results),
        summary,
    )
    return run


def control_totals(lakehouse: Lakehouse, run: Run) -> DataFrame:
    """Return the row count and control total of each output of a completed run, read back from storage."""
    statuses = {result.stage: result.status for result in run.results}
    totals = (
        lakehouse.layer(stage)
        .read(table)
        .agg(
            lit(output).alias("output_name"),
            lit(stage).alias("stage"),
            lit(statuses[stage]).alias("status"),
            count("*").alias("row_count"),
            (
                from_cents(sum_cents(amount_col))
                if amount_col
                else lit(None).cast("double")
            ).alias("control_total"),
        )
        for output, (stage, table, amount_col) in OUTPUTS.items()
        if stage in statuses
    )
    return reduce(DataFrame.unionByName, totals)


def _build_stages(
    lakehouse: Lakehouse, source: str, kind: str, deduplicate: bool
) -> dict[str, Callable[[], stages.RowCounts]]:
    """Return a callable per stage. Inputs are opened lazily, so a missing input fails the stage that needs it."""
    if kind not in SOURCE_KINDS:
        raise ValueError(
            f"The kind of source must be one of {', '.join(SOURCE_KINDS)}, not {kind!r}"
        )
    spark = lakehouse.spark
    ingest = {
        "xlsx": lambda: stages.ingest_workbooks(
            lakehouse, read_workbook_files(spark, source)
        ),
        "csv": lambda: stages.ingest_exports(
            lakehouse, read_export_files(spark, source)
        ),
        "xlsx-table": lambda: stages.ingest_workbooks(
            lakehouse, read_table(spark, source, schemas.WORKBOOKS)
        ),
        "csv-table": lambda: stages.ingest_exports(
            lakehouse, read_table(spark, source, schemas.TEXT_LINES)
        ),
    }.get(kind)

    def read_bronze() -> DataFrame:
        return (
            lakehouse.layer("bronze").read(LINES)
            if ingest
            else read_table(spark, source, schemas.BRONZE)
        )

    return ({"bronze": ingest} if ingest else {}) | {
        "silver": lambda: stages.build_silver(lakehouse, read_bronze(), deduplicate),
        "gold": lambda: stages.build_gold(lakehouse),
        "analytics": lambda: stages.build_reports(lakehouse),
    }


def _run_stage(
    lakehouse: Lakehouse,
    stage: str,
    stage_fn: Callable[[], stages.RowCounts],
    run_id: str,
) -> StageResult:
    start_time = time.monotonic()
    try:
        row_counts = stage_fn()
        lakehouse.layer(stage).commit(
            {}, notes={"run_id": run_id, "row_counts": row_counts}
        )
    except Exception as error:
        return StageResult(stage, FAILED, time.monotonic() - start_time, error=error)
    return StageResult(stage, SUCCESS, time.monotonic() - start_time, row_counts)
