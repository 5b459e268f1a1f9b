"""Monthly cohort analysis: group customers by the month of their first invoice line and track their activity.

Cancellations count as activity. Lines are aggregated to one row per customer and month before any window function,
so even the largest customer's window partition is bounded by the number of months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    format_string,
    lag,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.analytics.kpis import fill_missing_periods
from tillhouse.functions.aggregates import sum_cents
from tillhouse.functions.dates import (
    each_month,
    format_month,
    truncate_to_month,
    months_between,
)
from tillhouse.functions.money import from_cents, round_to
from tillhouse.model.lines import filter_has_timestamp
from tillhouse.sources.scratch import materialize

MAX_MONTH_NUMBER = 11


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Return each customer's `cohort_month`, which is null if none of their lines has a timestamp."""
    return fact.groupBy("customer_id").agg(
        truncate_to_month(F.min("invoice_timestamp")).alias("cohort_month")
    )


def get_active_months(fact: DataFrame) -> DataFrame:
    """Return the distinct (`customer_id`, `activity_month`) pairs."""
    return fact.select(
        "customer_id", truncate_to_month("invoice_timestamp").alias("activity_month")
    ).distinct()


def with_cohort(activity_df: DataFrame) -> DataFrame:
    """Add `cohort_month` and the offset from it, `month_number`. Expects one row per customer and `activity_month`."""
    cohort_df = activity_df.withColumn(
        "cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id"))
    )
    return cohort_df.withColumn(
        "month_number", months_between("cohort_month", "activity_month")
    )


def cohort_activity(fact: DataFrame) -> DataFrame:
    """Return each customer's active months, with their offsets from the cohort month."""
    return with_cohort(get_active_months(fact)).select(
        "customer_id", "cohort_month", "activity_month", "month_number"
    )


def count_cohort_users(
    activity_df: DataFrame, last_month: int = MAX_MONTH_NUMBER, by: Sequence[str] = ()
) -> DataFrame:
    """Count `active_users` per `cohort` ('yyyy-MM') and `month_number`. Months with no activity are omitted."""
    return (
        activity_df.filter(col("month_number") <= last_month)
        .groupBy(*by, "cohort_month", "month_number")
        .agg(F.count("*").alias("active_users"))
        .select(
            *by,
            format_month("cohort_month").alias("cohort"),
            "month_number",
            "active_users",
        )
    )


def with_retention_rate(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `retention_rate`, the percentage of the cohort active each month. It is not cumulative and can increase."""
    cohort_size = F.max(when(col("month_number") == 0, col("active_users"))).over(
        Window.partitionBy(*by, "cohort")
    )
    with_size_df = counts_df.withColumn("size", cohort_size)
    return with_size_df.withColumn(
        "retention_rate", round_to(col("active_users") * 100.0 / col("size"), 1)
    ).drop("size")


def cohort_retention(fact: DataFrame, last_month: int = MAX_MONTH_NUMBER) -> DataFrame:
    """Return active customer counts and retention rates for months 0 to `last_month`, sorted by cohort and month."""
    return with_retention_rate(
        count_cohort_users(cohort_activity(fact), last_month)
    ).orderBy("cohort", "month_number")


def compute_retention_by_country(
    fact: DataFrame, customers_df: DataFrame, last_month: int = MAX_MONTH_NUMBER
) -> DataFrame:
    """Compute cohort retention grouped by each customer's primary country."""
    activity_df = cohort_activity(fact).join(
        customers_df.select("customer_id", "country"), "customer_id"
    )
    return with_retention_rate(
        count_cohort_users(activity_df, last_month, by=["country"]), by=["country"]
    )


def cohort_matrix(
    retention_df: DataFrame, last_month: int = MAX_MONTH_NUMBER, label: str = "m{}"
) -> DataFrame:
    """Pivot retention rates to one row per cohort and one column per month. Months with no activity are null.

    The columns are fixed, so the schema does not depend on the date range of the data.
    """
    rate_columns = (
        F.max(when(col("month_number") == month_number, col("retention_rate"))).alias(
            label.format(month_number)
        )
        for month_number in range(last_month + 1)
    )
    return retention_df.groupBy("cohort").agg(*rate_columns).orderBy("cohort")


def cohort_summary(fact: DataFrame, cohorts: int = 6) -> DataFrame:
    """Return active customer counts for months 0 to 3 and formatted month 1 retention for the earliest `cohorts`."""
    user_counts = {
        f"m{month_number}_users": count_if(col("month_number") == month_number)
        for month_number in range(4)
    }
    earliest_cohorts_df = (
        cohort_activity(filter_has_timestamp(fact))
        .groupBy("cohort_month")
        .agg(*(count.alias(name) for name, count in user_counts.items()))
        .orderBy("cohort_month")
        .limit(cohorts)
    )
    formatted_rate = format_string(
        "%.1f%%", round_to(col("m1_users") * 100.0 / col("m0_users"), 1)
    )
    return earliest_cohorts_df.select(
        format_month("cohort_month").alias("cohort"),
        *user_counts,
        formatted_rate.alias("m1_retention_rate"),
    )


def revenue_curve(fact: DataFrame, last_month: int = MAX_MONTH_NUMBER) -> DataFrame:
    """Return each cohort's monthly net revenue and cumulative value per customer, including months with no activity."""
    monthly_spend_df = (
        filter_has_timestamp(fact)
        .groupBy(
            "customer_id",
            truncate_to_month("invoice_timestamp").alias("activity_month"),
        )
        .agg(sum_cents("total_amount").alias("cents"))
    )
    cohort_totals_df = materialize(
        with_cohort(monthly_spend_df)
        .groupBy("cohort_month", "activity_month", "month_number")
        .agg(F.count("*").alias("customers"), F.sum("cents").alias("cents"))
    )
    max_month_offset = least(
        lit(last_month),
        months_between(
            "cohort_month", cohort_totals_df.agg(F.max("activity_month")).scalar()
        ),
    )
    month_spine_df = (
        cohort_totals_df.filter(col("month_number") == 0)
        .select(
            "cohort_month",
            col("customers").alias("cohort_size"),
            max_month_offset.alias("reached"),
        )
        .withColumn("month_number", explode(sequence(lit(0), "reached")))
    )
    cumulative_revenue = from_cents(
        F.sum("cents").over(Window.partitionBy("cohort_month").orderBy("month_number"))
    )
    return (
        month_spine_df.join(cohort_totals_df, ["cohort_month", "month_number"], "left")
        .fillna({"cents": 0})
        .select(
            format_month("cohort_month").alias("cohort"),
            "month_number",
            "cohort_size",
            from_cents("cents").alias("net_revenue"),
            cumulative_revenue.alias("cumulative_revenue"),
            (cumulative_revenue / col("cohort_size")).alias("value_per_customer"),
        )
    )


def growth_accounting(fact: DataFrame) -> DataFrame:
    """Count new, retained and reactivated customers per month, plus those who lapsed since the previous month."""
    previous_active_month = lag("activity_month").over(
        Window.partitionBy("customer_id").orderBy("activity_month")
    )
    gap_months = months_between("last_active", "activity_month")
    counts_df = (
        get_active_months(filter_has_timestamp(fact))
        .withColumn("last_active", previous_active_month)
        .groupBy("activity_month")
        .agg(
            F.count("*").alias("active_customers"),
            count_if(gap_months.isNull()).alias("new_customers"),
            count_if(gap_months == 1).alias("retained_customers"),
            count_if(gap_months > 1).alias("reactivated_customers"),
        )
    )
    # The unpartitioned window is safe because there is only one row per calendar month.
    previous_active_count = lag("active_customers", 1, 0).over(
        Window.orderBy("activity_month")
    )
    all_months_df = fill_missing_periods(counts_df, "activity_month", each_month)
    return all_months_df.withColumn(
        "lapsed_customers", previous_active_count - col("retained_customers")
    )
