"""Streaming jobs that run until all available input is processed. Rerunning with the same `root` resumes the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.gold import dim_products
from tillhouse.queries.inputs import (
    clean_lines,
    facts,
    open_lakehouse,
    compute_rfm_segments,
)
from tillhouse.sources.landing import (
    read_invoice_feed_stream,
    read_invoice_workbooks_stream,
)
from tillhouse.streaming import alerts, ingest, leaderboard, profiles, revenue, sessions
from tillhouse.streaming.jobs import get_job_output


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest workbooks into bronze as they land, deduplicating by file content."""
    output = get_job_output(open_lakehouse(spark, root), "workbooks")
    ingest.start_workbooks(read_invoice_workbooks_stream(spark, data_dir), output)
    return ingest.read_bronze(output.wait())


def stream_silver_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean lines as they arrive and append them to silver exactly once."""
    output = get_job_output(open_lakehouse(spark, root), "silver")
    ingest.start_silver(read_invoice_feed_stream(spark, data_dir), output)
    return ingest.read_silver(output.wait())


def stream_live_kpis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain running sales KPIs, initialised from historical data."""
    output = get_job_output(open_lakehouse(spark, root), "kpis")
    revenue.start_kpis(
        read_invoice_feed_stream(spark, data_dir), output, facts(spark, data_dir)
    )
    return revenue.read_kpis(output.wait())


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate revenue by hour and country, separately tracking lines that arrive over a day late."""
    output = get_job_output(open_lakehouse(spark, root), "hourly")
    revenue.start_hourly(read_invoice_feed_stream(spark, data_dir), output)
    return revenue.read_hourly(output.wait())


def stream_segment_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate daily revenue, orders and customers by segment."""
    output = get_job_output(open_lakehouse(spark, root), "segments")
    revenue.start_by_segment(
        read_invoice_feed_stream(spark, data_dir),
        output,
        compute_rfm_segments(clean_lines(spark, data_dir)),
    )
    return revenue.read_by_segment(output.wait())


def stream_customer_profiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update customer profiles incrementally from the feed."""
    output = get_job_output(open_lakehouse(spark, root), "profiles")
    profiles.start_profiles(read_invoice_feed_stream(spark, data_dir), output)
    return profiles.read_profiles(output.wait())


def stream_daily_top_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the top 10 products per day."""
    output = get_job_output(open_lakehouse(spark, root), "leaderboard")
    products = dim_products(clean_lines(spark, data_dir))
    leaderboard.start_leaderboard(
        read_invoice_feed_stream(spark, data_dir), output, products
    )
    return leaderboard.read_leaderboard(output.wait())


def stream_order_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group each customer's orders into sessions to identify split and follow-up orders."""
    output = get_job_output(open_lakehouse(spark, root), "sessions")
    sessions.start_sessions(read_invoice_feed_stream(spark, data_dir), output)
    return sessions.read_sessions(output.wait())


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert on purchases that are cancelled within an hour."""
    output = get_job_output(open_lakehouse(spark, root), "alerts")
    alerts.start_quick_cancellations(read_invoice_feed_stream(spark, data_dir), output)
    return alerts.read_quick_cancellations(output.wait())
