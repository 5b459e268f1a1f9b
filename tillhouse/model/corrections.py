"""Back-office corrections to booked invoice lines.

Only the latest valid correction per invoice and stock code is applied. It deletes all lines with that key and, if it
is an upsert, inserts its own line as the replacement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.aggregates import sum_cents
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import from_cents
from tillhouse.model.silver import clean
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

TARGET_KEY = ("invoice_no", "stock_code")


def is_valid() -> Column:
    """Return whether a correction has an invoice number and stock code and is an upsert or delete. Never null."""
    has_valid_kind = coalesce(col("change_kind").isin("upsert", "delete"), lit(False))
    return isnotnull("invoiceno") & isnotnull("stockcode") & has_valid_kind


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per invoice and stock code, breaking ties by highest `correction_id`."""
    latest = max_by(struct(*corrections.columns), struct("issued_at", "correction_id"))
    return (
        corrections.filter(is_valid())
        .groupBy("invoiceno", "stockcode")
        .agg(latest.alias("last"))
        .select("last.*")
    )


def target_keys(corrections: DataFrame) -> DataFrame:
    """Select each correction's invoice number and stock code, renamed to match the silver schema."""
    return corrections.select("invoiceno", "stockcode").toDF(*TARGET_KEY)


def added_lines(corrections: DataFrame) -> DataFrame:
    """Apply the standard silver cleaning to the upsert lines, keeping `correction_id`."""
    return clean(
        corrections.filter(col("change_kind") == "upsert"), carry=["correction_id"]
    )


def monthly_impact(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Preview the corrections' line and revenue changes per affected month, so that restatements can be approved."""
    latest = materialize(latest_corrections(corrections))
    booked = fact.select(*TARGET_KEY, "invoice_timestamp", "total_amount")
    removed = lookup_join(
        booked, target_keys(latest), TARGET_KEY, "left_semi"
    ).withColumn("is_added", lit(False))
    changes = removed.unionByName(
        added_lines(latest).withColumn("is_added", lit(True)), allowMissingColumns=True
    )
    is_added = col("is_added")
    amount = col("total_amount")
    removed_cents = sum_cents(when(~is_added, amount))
    added_cents = sum_cents(when(is_added, amount))
    return changes.groupBy(
        truncate_to_month("invoice_timestamp").alias("invoice_month")
    ).agg(
        count_if(~is_added).alias("removed_lines"),
        count_if(is_added).alias("added_lines"),
        from_cents(removed_cents).alias("removed_revenue"),
        from_cents(added_cents).alias("added_revenue"),
        from_cents(added_cents - removed_cents).alias("revenue_change"),
    )
