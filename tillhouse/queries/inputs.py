"""Shared input DataFrames and lakehouse setup for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import rfm
from tillhouse.model import gold, silver
from tillhouse.plans import stages
from tillhouse.plans.lakehouse import LINES, Lakehouse
from tillhouse.sources import landing
from tillhouse.sources.scratch import materialize, new_scratch_path


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical invoice lines and apply the silver cleaning rules."""
    return silver.clean(landing.invoice_lines(spark, data_dir))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from the historical invoice lines."""
    return gold.fact_sales(clean_lines(spark, data_dir))


def metrics_of(lines: DataFrame) -> DataFrame:
    """Compute RFM metrics in a single pass over the silver lines."""
    return rfm.rfm_metrics(materialize(gold.dim_customers(lines)))


def compute_rfm_segments(lines: DataFrame) -> DataFrame:
    """Compute RFM metrics and segments from silver lines, omitting the monetary score."""
    return rfm.rfm_segments(metrics_of(lines), scores=rfm.SEGMENT_SCORE_COLUMNS)


def open_lakehouse(spark: SparkSession, root: str | None) -> Lakehouse:
    """Open the lakehouse at `root`, defaulting to a new scratch directory."""
    return Lakehouse(spark, root or new_scratch_path(spark))


def ensure_gold(
    lakehouse: Lakehouse, bronze: DataFrame, for_feed: bool = False
) -> Lakehouse:
    """Build any missing silver or gold layer from `bronze` and return the lakehouse."""
    if LINES not in lakehouse.layer("silver"):
        stages.build_silver(lakehouse, bronze)
    if not lakehouse.layer("gold").version:
        stages.build_gold(lakehouse, for_feed=for_feed)
    return lakehouse
