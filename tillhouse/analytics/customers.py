"""Customer spend concentration and repeat purchase analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lead,
    median,
    product,
    row_number,
)

from tillhouse.functions.aggregates import sum_cents
from tillhouse.functions.dates import truncate_to_day, days_between
from tillhouse.functions.money import from_cents, ratio
from tillhouse.model.lines import filter_has_timestamp, latest_date, purchases
from tillhouse.operators.ordering import with_tile


def compute_spend_concentration(customers_df: DataFrame) -> DataFrame:
    """Group paying customers into spend percentiles, highest first, and compute the cumulative share of spend."""
    paying_customers_df = customers_df.filter(col("lifetime_spend") > 0).select(
        "customer_id", "lifetime_spend"
    )
    percentiles_df = (
        with_tile(
            paying_customers_df,
            "spend_percentile",
            100,
            [desc("lifetime_spend"), "customer_id"],
        )
        .groupBy("spend_percentile")
        .agg(
            count("*").alias("customer_count"),
            F.min("lifetime_spend").alias("min_spend"),
            F.max("lifetime_spend").alias("max_spend"),
            sum_cents("lifetime_spend").alias("cents"),
        )
    )
    # The unpartitioned windows are safe because there are at most 100 rows.
    cumulative_share = ratio(
        F.sum("cents").over(Window.orderBy("spend_percentile")),
        F.sum("cents").over(Window.partitionBy()),
    )
    return percentiles_df.withColumns(
        {"total_spend": from_cents("cents"), "cumulative_share": cumulative_share}
    ).drop("cents")


def _get_purchase_days(fact: DataFrame) -> DataFrame:
    """Return one row per customer and purchase `day`, with its sequence number and the `gap` in days to the next."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    purchase_days_df = (
        filter_has_timestamp(purchases(fact))
        .select("customer_id", truncate_to_day("invoice_timestamp").alias("day"))
        .distinct()
    )
    return purchase_days_df.withColumns(
        {
            "day_no": row_number().over(customer_window),
            "gap": days_between("day", lead("day").over(customer_window)),
        }
    )


def repurchase_gaps(fact: DataFrame) -> DataFrame:
    """Return each repeat customer's purchase gap statistics in days, and their recency as a multiple of the median gap."""
    gap_stats_df = (
        _get_purchase_days(fact)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("day").alias("last_purchase"),
        )
    )
    return (
        gap_stats_df.filter(col("purchase_days") > 1)
        .withColumn("days_since_last", days_between("last_purchase", latest_date(fact)))
        .withColumn("overdue_ratio", col("days_since_last") / col("median_gap_days"))
        .drop("last_purchase")
    )


def second_purchase_survival(fact: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of cumulative second-purchase probability by days since the first purchase.

    Customers without a second purchase are right-censored at the end of the observation period.
    """
    duration = coalesce("gap", days_between("day", latest_date(fact)))
    outcomes_df = (
        _get_purchase_days(fact)
        .filter(col("day_no") == 1)
        .withColumn("duration_days", duration)
        .groupBy("duration_days")
        .agg(count("*").alias("customers"), count("gap").alias("repeat_count"))
    )
    # The unpartitioned windows are safe because there is at most one row per calendar day.
    at_risk = F.sum("customers").over(Window.orderBy(desc("duration_days")))
    survival_probability = product(1 - col("repeat_count") / col("at_risk")).over(
        Window.orderBy("duration_days")
    )
    return outcomes_df.withColumn("at_risk", at_risk).select(
        "duration_days",
        "at_risk",
        "repeat_count",
        (col("customers") - col("repeat_count")).alias("censored_count"),
        (1 - survival_probability).alias("repeat_probability"),
    )
