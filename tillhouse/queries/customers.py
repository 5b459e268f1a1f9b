"""Customer segmentation and purchase behaviour queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, migration, returns, rfm, sketches
from tillhouse.model import history
from tillhouse.model.gold import dim_customers
from tillhouse.queries.inputs import (
    clean_lines,
    facts,
    metrics_of,
    compute_rfm_segments,
)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each paying customer."""
    return metrics_of(clean_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact RFM quintile scores per paying customer, for use in custom segmentation rules."""
    return rfm.rfm_scores(rfm_metrics(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM scores and a segment to each paying customer."""
    return rfm.rfm_segments(rfm_metrics(spark, data_dir))


def rfm_segments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM scores and segments, ranking customers within each country."""
    return rfm.rfm_segments(rfm_metrics(spark, data_dir), within=["country"])


def rfm_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer count, recency, orders and spend by segment."""
    return rfm.build_segment_report(compute_rfm_segments(clean_lines(spark, data_dir)))


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's contribution to revenue."""
    return rfm.compute_segment_revenue(
        compute_rfm_segments(clean_lines(spark, data_dir))
    )


def rfm_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 100 customers per segment for the recency vs. spend scatter plot."""
    return rfm.sample_by_segment(compute_rfm_segments(clean_lines(spark, data_dir)))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quantile thresholds, giving tied values the same score."""
    return sketches.threshold_scores(rfm_metrics(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment transitions between consecutive month ends."""
    return migration.segment_migration(facts(spark, data_dir))


def segment_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project segment sizes for the next 12 months from historical transition rates."""
    return migration.project_segment_mix(rfm_segment_migration(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's country history as validity periods (SCD Type 2)."""
    return history.customer_country_history(clean_lines(spark, data_dir))


def customer_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total spend by customer percentile (top 1%, 2%, etc.)."""
    return customers.compute_spend_concentration(
        dim_customers(clean_lines(spark, data_dir))
    )


def customer_net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paying customer's spend net of returns and the resulting change in monetary score."""
    return returns.customer_net_spend(facts(spark, data_dir))


def customer_repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repeat customer's purchase intervals and how overdue their next purchase is."""
    return customers.repurchase_gaps(facts(spark, data_dir))


def second_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve for time from first to second purchase."""
    return customers.second_purchase_survival(facts(spark, data_dir))
