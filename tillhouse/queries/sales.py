"""Sales KPI queries: revenue, orders and active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import kpis, sketches
from tillhouse.queries.inputs import clean_lines, facts, open_lakehouse
from tillhouse.sources.layers import Overwrite


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue, order count, active customers and average order value."""
    return kpis.sales_kpis(facts(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and total value of each order."""
    return kpis.invoice_totals(facts(spark, data_dir))


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs with growth and cumulative revenue."""
    return kpis.monthly_kpi_trend(facts(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over country and month, including subtotals and the grand total."""
    return kpis.build_kpi_cube(clean_lines(spark, data_dir))


def rolling_30_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders and customers over a trailing 30-day window for each day."""
    return kpis.compute_rolling_kpis(facts(spark, data_dir), days=30)


def approx_kpi_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Persist compact daily summaries and roll them up into approximate monthly, quarterly and yearly KPIs."""
    summary_layer = open_lakehouse(spark, root).layer("summaries")
    summary_layer.commit(
        {"daily": Overwrite(sketches.build_daily_summaries(facts(spark, data_dir)))}
    )
    return sketches.build_kpi_rollup(summary_layer.read("daily"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return sketches.order_value_quantiles(facts(spark, data_dir))
