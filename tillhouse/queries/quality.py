"""Data quality audits for the raw inputs and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import corrections, drift, gold, quality, silver
from tillhouse.queries.inputs import clean_lines, facts
from tillhouse.sources import landing, workbooks


def workbook_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed workbooks for corrupt, incomplete, empty or duplicate files, and report their date ranges."""
    return workbooks.build_landing_audit(landing.invoice_workbooks(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and ranges for each raw column."""
    return quality.column_profile(landing.invoice_lines(spark, data_dir))


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines retained and dropped during cleaning."""
    return silver.audit(landing.invoice_lines(spark, data_dir))


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts for the three gold tables without writing them."""
    return gold.audit(gold.star_schema(clean_lines(spark, data_dir)))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and amounts from bronze to gold, and from gross to net revenue."""
    bronze = landing.invoice_lines(spark, data_dir)
    return quality.layer_reconciliation(bronze, gold.fact_sales(silver.clean(bronze)))


def gold_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for primary key, foreign key and not-null violations."""
    return quality.integrity_checks(gold.star_schema(clean_lines(spark, data_dir)))


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines have conflicting customers, countries, timestamps or cancellation flags."""
    return quality.invoice_conflicts(clean_lines(spark, data_dir))


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock codes with multiple descriptions, along with the one selected for the product dimension."""
    return quality.product_name_conflicts(clean_lines(spark, data_dir))


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced above five times or below one fifth of their product's median price."""
    return quality.price_outlier_lines(facts(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lines and revenue that back-office corrections would restate in each month."""
    return corrections.monthly_impact(
        facts(spark, data_dir), landing.invoice_corrections(spark, data_dir)
    )


def feed_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's duplicate deliveries and arrival latency by date received."""
    return quality.feed_delivery_profile(landing.invoice_feed(spark, data_dir))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly data drift in the feed against the historical baseline to detect upstream changes."""
    return drift.feed_drift(
        landing.invoice_lines(spark, data_dir), landing.invoice_feed(spark, data_dir)
    )
