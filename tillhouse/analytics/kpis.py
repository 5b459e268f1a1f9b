"""Sales KPIs, overall and over time. Revenue is net of returns, and credit notes count as orders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    stack,
    when,
    year,
)

from tillhouse.functions.aggregates import sum_cents, sum_or_zero
from tillhouse.functions.dates import (
    truncate_to_day,
    each_day,
    each_month,
    truncate_to_month,
)
from tillhouse.functions.money import average_order_value, from_cents, to_cents
from tillhouse.model.lines import filter_has_timestamp, filter_has_invoice_no
from tillhouse.sources.scratch import materialize


def aggregate_to_order_grain(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum net `cents` by invoice, customer and `keys`.

    Spark expands every input row once per distinct count, so lines are pre-aggregated to this grain.
    """
    return lines.groupBy(*keys, "invoice_no", "customer_id").agg(
        F.sum(to_cents("total_amount")).alias("cents")
    )


def _distinct_count_aggs() -> list[Column]:
    return [
        count_distinct("invoice_no").alias("total_orders"),
        count_distinct("customer_id").alias("active_customers"),
    ]


def with_avg_order_value(kpis: DataFrame) -> DataFrame:
    """Add `avg_order_value`, computed from `total_revenue` and `total_orders`."""
    return kpis.withColumn(
        "avg_order_value", average_order_value("total_revenue", "total_orders")
    )


def fill_missing_periods(
    totals: DataFrame, period_col: str, sequence_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Zero-fill missing periods between the first and the last, using `sequence_fn` to generate the date spine."""
    totals = materialize(totals)
    bounds = totals.agg(
        F.min(period_col).alias("first"), F.max(period_col).alias("last")
    )
    date_spine = bounds.select(
        explode(sequence_fn(col("first"), col("last"))).alias(period_col)
    )
    return date_spine.join(totals, period_col, "left").fillna(0)


def sales_kpis(fact: DataFrame) -> DataFrame:
    """Return a single row with net revenue, orders, active customers and average order value."""
    return with_avg_order_value(
        aggregate_to_order_grain(fact).agg(
            from_cents(F.sum("cents")).alias("total_revenue"), *_distinct_count_aggs()
        )
    )


def invoice_totals(fact: DataFrame) -> DataFrame:
    """Aggregate size and value per invoice, taking the minimum customer ID and timestamp if its lines differ."""
    return (
        filter_has_invoice_no(fact)
        .groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_timestamp").alias("invoice_timestamp"),
            count("*").alias("line_count"),
            count_distinct("stock_code").alias("product_count"),
            sum_or_zero("quantity").alias("units"),
            from_cents(sum_cents("total_amount")).alias("order_value"),
            F.max("is_cancellation").alias("has_cancellation"),
        )
    )


def build_kpi_cube(silver: DataFrame) -> DataFrame:
    """Build a KPI cube over country and month; `grain` distinguishes subtotals from null dimension values."""
    grains = lit(["country_month", "country", "month", "total"])
    cube = (
        aggregate_to_order_grain(
            silver,
            "country",
            truncate_to_month("invoice_timestamp").alias("invoice_month"),
        )
        .cube("country", "invoice_month")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            from_cents(sum_or_zero("cents")).alias("total_revenue"),
            *_distinct_count_aggs(),
        )
    )
    return with_avg_order_value(cube.select("grain", *cube.drop("grain").columns))


def monthly_kpi_trend(fact: DataFrame) -> DataFrame:
    """Compute monthly KPIs with month-over-month growth, year-over-year growth and year-to-date revenue."""
    totals = (
        aggregate_to_order_grain(
            filter_has_timestamp(fact),
            truncate_to_month("invoice_timestamp").alias("invoice_month"),
        )
        .groupBy("invoice_month")
        .agg(F.sum("cents").alias("cents"), *_distinct_count_aggs())
    )
    monthly_kpis = fill_missing_periods(totals, "invoice_month", each_month).withColumn(
        "total_revenue", from_cents("cents")
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    month_window = Window.orderBy("invoice_month")

    def growth_rate(lag_months: int) -> Column:
        prior_revenue = lag("total_revenue", lag_months).over(month_window)
        return when(
            prior_revenue > 0, (col("total_revenue") - prior_revenue) / prior_revenue
        )

    return with_avg_order_value(monthly_kpis).select(
        "invoice_month",
        "total_revenue",
        "total_orders",
        "active_customers",
        "avg_order_value",
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
        from_cents(
            F.sum("cents").over(month_window.partitionBy(year("invoice_month")))
        ).alias("year_to_date_revenue"),
    )


def compute_rolling_kpis(fact: DataFrame, days: int = 30) -> DataFrame:
    """Compute revenue and exact distinct order and customer counts over the trailing `days` for each calendar day.

    To avoid exploding lines into every window that contains them, each order or customer emits +1 on an active day
    and -1 when that day leaves the window or it is next active. Running sums of these deltas give the counts.
    """
    daily_orders = materialize(
        aggregate_to_order_grain(
            filter_has_timestamp(fact),
            truncate_to_day("invoice_timestamp").alias("invoice_day"),
        )
    )

    def compute_deltas(key_col: str, output_col: str) -> DataFrame:
        day = col("invoice_day")
        expiry_day = least(
            date_add(day, days),
            lead(day).over(Window.partitionBy(key_col).orderBy(day)),
        )
        intervals = (
            daily_orders.select(key_col, day)
            .dropna()
            .distinct()
            .select(day, expiry_day.alias("until"))
        )
        return intervals.select(
            stack(lit(2), day, lit(1), col("until"), lit(-1)).alias(
                "invoice_day", output_col
            )
        )

    deltas = (
        compute_deltas("invoice_no", "orders")
        .unionByName(
            compute_deltas("customer_id", "customers"), allowMissingColumns=True
        )
        .groupBy("invoice_day")
        .agg(F.sum("orders").alias("orders"), F.sum("customers").alias("customers"))
    )
    daily_revenue = fill_missing_periods(
        daily_orders.groupBy("invoice_day").agg(F.sum("cents").alias("cents")),
        "invoice_day",
        each_day,
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    day_window = Window.orderBy("invoice_day")
    return (
        daily_revenue.join(deltas, "invoice_day", "left")
        .fillna(0)
        .select(
            "invoice_day",
            from_cents("cents").alias("day_revenue"),
            from_cents(F.sum("cents").over(day_window.rowsBetween(1 - days, 0))).alias(
                f"revenue_{days}d"
            ),
            F.sum("orders").over(day_window).alias(f"orders_{days}d"),
            F.sum("customers").over(day_window).alias(f"customers_{days}d"),
        )
    )
