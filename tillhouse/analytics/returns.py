"""Return metrics and matching of returns to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, try_divide, when

from tillhouse.analytics.rfm import QUINTILES
from tillhouse.functions.aggregates import sum_cents, sum_or_zero
from tillhouse.functions.dates import truncate_to_day, days_between
from tillhouse.functions.money import from_cents
from tillhouse.model.lines import (
    cancellations,
    filter_has_stock_code,
    filter_has_timestamp,
    purchases,
)
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_tile


def compute_product_return_rates(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate purchased and returned units and value per stock code. Cancellations of either sign are returns."""
    is_return = col("is_cancellation")
    totals = (
        filter_has_stock_code(fact)
        .groupBy("stock_code")
        .agg(
            sum_or_zero(when(~is_return, col("quantity"))).alias("units_bought"),
            sum_or_zero(when(is_return, F.abs("quantity"))).alias("units_returned"),
            from_cents(sum_cents(when(~is_return, col("total_amount")))).alias(
                "gross_revenue"
            ),
            from_cents(sum_cents(when(is_return, F.abs("total_amount")))).alias(
                "returned_value"
            ),
            count_distinct(when(is_return, col("customer_id"))).alias(
                "returning_customers"
            ),
        )
    )
    return totals.join(products, "stock_code", "left").select(
        "stock_code",
        "product_name",
        *totals.columns[1:],
        try_divide("units_returned", "units_bought").alias("return_rate"),
    )


def customer_net_spend(fact: DataFrame) -> DataFrame:
    """Compute gross and net spend per paying customer, with a quintile score for each.

    Lifetime spend excludes cancellations, so a large order that was immediately cancelled still makes a top spender.
    Such customers have a `net_score` well below their `gross_score`, which equals the RFM `m_score`.
    """
    is_return = col("is_cancellation")
    spend = fact.groupBy("customer_id").agg(
        sum_cents(when(~is_return, col("total_amount"))).alias("gross"),
        sum_cents(when(is_return, F.abs("total_amount"))).alias("returned"),
    )
    paying_customers = spend.filter(col("gross") > 0).withColumn(
        "net", col("gross") - col("returned")
    )
    gross_scores = with_tile(
        paying_customers, "gross_score", QUINTILES, ["gross", "customer_id"]
    )
    return with_tile(
        gross_scores, "net_score", QUINTILES, ["net", "customer_id"]
    ).select(
        "customer_id",
        from_cents("gross").alias("lifetime_spend"),
        from_cents("returned").alias("returned_value"),
        from_cents("net").alias("net_spend"),
        "gross_score",
        "net_score",
    )


def excess_returns(fact: DataFrame) -> DataFrame:
    """Find customer-product pairs whose cumulative returned units exceeded purchased units at the end of any day.

    `excess_units` is the peak excess: the returns that no earlier purchase can account for. Later purchases
    do not offset it. Lines without a timestamp are ignored.
    """
    keys = ["customer_id", "stock_code"]
    is_return = col("is_cancellation")
    lines = filter_has_stock_code(filter_has_timestamp(fact)).select(
        *keys, "invoice_timestamp", "quantity", is_return
    )
    daily_units = (
        lookup_join(
            lines, cancellations(lines).select(*keys).distinct(), keys, "left_semi"
        )
        .groupBy(*keys, truncate_to_day("invoice_timestamp").alias("day"))
        .agg(
            sum_or_zero(when(~is_return, col("quantity"))).alias("bought"),
            sum_or_zero(when(is_return, F.abs("quantity"))).alias("returned"),
        )
    )
    # Each window partition has at most one row per calendar day.
    running_excess = F.sum(col("returned") - col("bought")).over(
        Window.partitionBy(*keys).orderBy("day")
    )
    return (
        daily_units.withColumn("shortfall", running_excess)
        .groupBy(*keys)
        .agg(
            F.sum("bought").alias("units_bought"),
            F.sum("returned").alias("units_returned"),
            F.max("shortfall").alias("excess_units"),
            F.min(when(col("shortfall") > 0, col("day"))).alias("first_excess_day"),
        )
        .filter(col("excess_units") > 0)
    )


def match_to_purchases(fact: DataFrame) -> DataFrame:
    """Match each cancellation line to the customer's latest purchase of that product at or before it, if any.

    Timestamp ties are broken by highest invoice number, then highest quantity.
    """
    columns = (
        "invoice_no",
        "customer_id",
        "stock_code",
        "invoice_timestamp",
        "quantity",
    )
    matched = asof_join(
        cancellations(fact).select(*columns),
        purchases(fact).select(*columns),
        on=["customer_id", "stock_code"],
        time="invoice_timestamp",
        name="purchase",
    )
    return matched.select(
        *columns,
        col("purchase.invoice_no").alias("purchase_invoice_no"),
        col("purchase.invoice_timestamp").alias("purchase_timestamp"),
        col("purchase.quantity").alias("purchase_quantity"),
        days_between("purchase.invoice_timestamp", "invoice_timestamp").alias(
            "days_to_return"
        ),
    )
