"""A recovery drill that uses fault injection to verify that a failed rebuild can resume on a given file system."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.rebuild import FAILED, rebuild
from tillhouse.sources.layers import TableWrite, Layer

_REPORT_SCHEMA = pa.schema(
    {
        "attempt": pa.int64(),
        "stage": pa.string(),
        "status": pa.string(),
        "row_count": pa.int64(),
    }
)


class InjectedFailure(Exception):
    """Raised by the drill to simulate a write failure."""


class _FailingGoldLayer(Layer):
    def write_folder(self, folder: str, change: TableWrite) -> list[str]:
        if not folder.startswith("dim_customers/"):
            raise InjectedFailure(
                "the drill stops gold with one of its three tables written"
            )
        return super().write_folder(folder, change)


class _FailingLakehouse(Lakehouse):
    def layer(self, name: str) -> Layer:
        return (
            _FailingGoldLayer(self.spark, f"{self.root}/gold")
            if name == "gold"
            else super().layer(name)
        )


def restart_drill(lakehouse: Lakehouse, bronze_path: str) -> DataFrame:
    """Rebuild from bronze, inject a failure in gold, and resume. Return status and row count per attempt and stage."""
    failed_run = rebuild(
        _FailingLakehouse(lakehouse.spark, lakehouse.root), bronze_path, "bronze-table"
    )
    if not isinstance(failed_run.results[-1].error, InjectedFailure):
        failed_run.require_success()
    resumed_run = rebuild(
        lakehouse, bronze_path, "bronze-table", failed_run.run_id
    ).require_success()
    report = [
        {
            "attempt": attempt,
            "stage": result.stage,
            "status": result.status,
            "row_count": (
                None if result.status == FAILED else sum(result.row_counts.values())
            ),
        }
        for attempt, run in enumerate([failed_run, resumed_run], start=1)
        for result in run.results
    ]
    return lakehouse.spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))
