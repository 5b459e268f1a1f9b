"""Retention and revenue queries for monthly cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import cohorts
from tillhouse.model.gold import dim_customers, fact_sales
from tillhouse.queries.inputs import clean_lines, facts


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cohort by their first active month."""
    return cohorts.customer_cohorts(facts(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months as offsets from their cohort month."""
    return cohorts.cohort_activity(facts(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's monthly active customers for its first 12 months."""
    return cohorts.count_cohort_users(cohort_activity(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's monthly retention rate for its first 12 months."""
    return cohorts.cohort_retention(facts(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cohort retention into a wide table for the heatmap."""
    return cohorts.cohort_matrix(cohort_retention(spark, data_dir))


def cohort_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise retention for the six earliest cohorts over the three months after acquisition."""
    return cohorts.cohort_summary(facts(spark, data_dir))


def cohort_retention_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention by each customer's most frequent country."""
    lines = clean_lines(spark, data_dir)
    return cohorts.compute_retention_by_country(fact_sales(lines), dim_customers(lines))


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's net revenue and cumulative value per customer for its first 12 months."""
    return cohorts.revenue_curve(facts(spark, data_dir))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return cohorts.growth_accounting(facts(spark, data_dir))
