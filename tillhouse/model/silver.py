"""Clean raw bronze line items into typed, normalised silver line items.

A row is valid if it has a customer ID and a price above 0. Cancellations, duplicates and nulls in other columns
are retained. `clean` requires no shuffle and supports both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, rint, upper, when

from tillhouse.functions.money import finite_or_null, is_finite, round_to
from tillhouse.functions.text import trim_spaces
from tillhouse.operators.copies import deduplicate_with_counts
from tillhouse.sources import schemas
from tillhouse.sources.landing import require_columns

# Exclusive bound on customer IDs. Values this large are invalid and would overflow a long.
CUSTOMER_ID_LIMIT = 2.0**63


def has_customer() -> Column:
    """Check whether a bronze row has an in-range customer ID. Plain comparisons allow Parquet predicate pushdown."""
    return (col("customerid") > -CUSTOMER_ID_LIMIT) & (
        col("customerid") < CUSTOMER_ID_LIMIT
    )


def customer_id() -> Column:
    """Return the customer ID rounded to a long, or null if it is missing or out of range."""
    return when(has_customer(), rint("customerid").cast("long")).alias("customer_id")


def is_valid_line() -> Column:
    """Return true for bronze rows that pass silver validation, and false or null otherwise."""
    return has_customer() & is_finite("unitprice") & (col("unitprice") > 0)


def line_amount() -> Column:
    """Return the signed amount of a bronze line item, rounded to two decimal places."""
    return round_to(col("quantity") * col("unitprice"), 2)


def is_cancellation() -> Column:
    """Check whether a bronze row's invoice number starts with an uppercase C or its quantity is negative."""
    return coalesce(
        col("invoiceno").startswith("C") | (col("quantity") < 0), lit(False)
    )


def clean(bronze_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return valid rows in the silver schema, with the bronze passthrough columns in `carry` first."""
    valid_df = require_columns(
        bronze_df, schemas.BRONZE.names, "The bronze table"
    ).filter(is_valid_line())
    return valid_df.select(*carry, *_silver_columns(bronze_df.sparkSession))


@lru_cache(maxsize=1)
def _silver_columns(_session: SparkSession) -> tuple[Column, ...]:
    """Build the silver column expressions. Cached for the current session, as this takes hundreds of JVM calls."""
    return (
        col("invoiceno").alias("invoice_no"),
        col("stockcode").alias("stock_code"),
        upper(trim_spaces(col("description"))).alias("product_description"),
        col("quantity").alias("quantity"),
        col("invoicedate").alias("invoice_timestamp"),
        col("unitprice").alias("unit_price"),
        line_amount().alias("total_amount"),
        customer_id(),
        trim_spaces(col("country")).alias("country"),
        is_cancellation().alias("is_cancellation"),
    )


def deduplicate(silver_df: DataFrame) -> DataFrame:
    """Deduplicate silver rows and record each row's occurrence count in `copies`."""
    return deduplicate_with_counts(silver_df, "copies")


def quarantine(bronze_df: DataFrame) -> DataFrame:
    """Return the bronze rows rejected by `clean`, unchanged, with the first applicable `reject_reason`."""
    price = finite_or_null("unitprice")
    reject_reason = (
        when(finite_or_null("customerid").isNull(), "no_customer")
        .when(~has_customer(), "impossible_customer")
        .when(price.isNull(), "no_price")
        .when(price == 0, "zero_price")
        .otherwise("negative_price")
    )
    return bronze_df.filter(~is_valid_line().eqNullSafe(True)).withColumn(
        "reject_reason", reject_reason
    )


def audit(bronze_df: DataFrame) -> DataFrame:
    """Return a single row with the total, valid and dropped row counts of the bronze table."""
    counts_df = bronze_df.agg(
        count("*").alias("raw_count"), count_if(is_valid_line()).alias("silver_count")
    )
    return counts_df.withColumn("dropped_count", col("raw_count") - col("silver_count"))
