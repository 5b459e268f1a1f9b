"""Queries that build the bronze, silver and gold layers, individually or end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.model import gold
from tillhouse.plans import dashboard, drill, erasure, rebuild, stages
from tillhouse.plans.lakehouse import LINES, read_star_schema
from tillhouse.queries.inputs import clean_lines, facts, open_lakehouse, ensure_gold
from tillhouse.sources import landing
from tillhouse.sources.layers import Overwrite


def bronze_ingest_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the landed workbooks into the bronze table without cleaning."""
    lakehouse = open_lakehouse(spark, root)
    stages.ingest_workbooks(lakehouse, landing.invoice_workbooks(spark, data_dir))
    return lakehouse.layer("bronze").read(LINES)


def bronze_ingest_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest CSV exports into bronze. Malformed lines are flagged and returned with null data columns."""
    lakehouse = open_lakehouse(spark, root)
    stages.ingest_exports(lakehouse, landing.invoice_csv_lines(spark, data_dir))
    bronze = lakehouse.layer("bronze")
    valid = bronze.read(LINES).withColumn("is_malformed", lit(False))
    malformed = (
        bronze.read("malformed_lines")
        .drop("raw_line")
        .withColumn("is_malformed", lit(True))
    )
    return valid.unionByName(malformed, allowMissingColumns=True)


def silver_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write typed, normalised lines to silver, keeping only those with a customer and a price."""
    lakehouse = open_lakehouse(spark, root)
    stages.build_silver(lakehouse, landing.invoice_lines(spark, data_dir))
    return lakehouse.layer("silver").read(LINES)


def silver_deduplicate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write cleaned, deduplicated lines to silver with their occurrence counts."""
    lakehouse = open_lakehouse(spark, root)
    stages.build_silver(
        lakehouse, landing.invoice_lines(spark, data_dir), deduplicate=True
    )
    return lakehouse.layer("silver").read(LINES)


def silver_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the raw lines rejected during cleaning, each with its reject reason."""
    lakehouse = open_lakehouse(spark, root)
    stages.build_quarantine(lakehouse, landing.invoice_lines(spark, data_dir))
    return lakehouse.layer("quarantine").read(LINES)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: most frequent country, first and last order, order count and lifetime spend."""
    return gold.dim_customers(clean_lines(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: most frequent name and mean price per stock code."""
    return gold.dim_products(clean_lines(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table, with one row per cleaned invoice line."""
    return facts(spark, data_dir)


def gold_star_schema_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write silver, build the three gold tables from it and return their row counts."""
    lakehouse = open_lakehouse(spark, root)
    stages.build_silver(lakehouse, landing.invoice_lines(spark, data_dir))
    stages.build_gold(lakehouse)
    return gold.audit(read_star_schema(lakehouse.layer("gold")))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the dashboard from gold and return its metrics, building gold first if no `root` is given."""
    lakehouse = open_lakehouse(spark, root)
    if root is None:
        stages.build_gold(lakehouse, clean_lines(spark, data_dir))
    return dashboard.dashboard_figures(dashboard.refresh_dashboard(lakehouse))


def full_rebuild_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run every stage from workbook ingestion to reports and return control totals for each output."""
    lakehouse = open_lakehouse(spark, root)
    run = rebuild.rebuild(
        lakehouse, f"{data_dir}/invoice_workbooks.parquet", "xlsx-table"
    )
    return rebuild.control_totals(lakehouse, run.require_success())


def rebuild_restart_after_stop(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate a failure in the gold stage, then restart the rebuild."""
    return drill.restart_drill(
        open_lakehouse(spark, root), f"{data_dir}/invoice_lines.parquet"
    )


def inactive_customer_erasure(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build all layers, erase customers inactive for over a year from each, and return the erasure report."""
    lakehouse = open_lakehouse(spark, root)
    if LINES not in (bronze := lakehouse.layer("bronze")):
        bronze.commit({LINES: Overwrite(landing.invoice_lines(spark, data_dir))})
    erasure.erase_inactive(ensure_gold(lakehouse, bronze.read(LINES)))
    return erasure.erasure_report(lakehouse)
