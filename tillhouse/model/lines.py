"""Common filters and expressions for cleaned invoice lines. They work on both the silver and fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.dates import truncate_to_day


def purchases(lines: DataFrame) -> DataFrame:
    """Return lines that are not cancellations."""
    return lines.filter(~col("is_cancellation"))


def cancellations(lines: DataFrame) -> DataFrame:
    """Return cancellation lines (returns and refunds)."""
    return lines.filter(col("is_cancellation"))


def filter_has_timestamp(lines: DataFrame) -> DataFrame:
    """Return lines with a non-null invoice timestamp."""
    return lines.filter(col("invoice_timestamp").isNotNull())


def filter_has_stock_code(lines: DataFrame) -> DataFrame:
    """Return lines with a non-null stock code."""
    return lines.filter(col("stock_code").isNotNull())


def filter_has_invoice_no(lines: DataFrame) -> DataFrame:
    """Return lines with a non-null invoice number."""
    return lines.filter(col("invoice_no").isNotNull())


def latest_date(lines: DataFrame) -> Column:
    """Return the latest invoice date as a scalar subquery. Reports use this as-of date, never the current date."""
    return lines.agg(truncate_to_day(F.max("invoice_timestamp"))).scalar()
