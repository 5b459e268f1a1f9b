"""Slowly changing dimension (SCD Type 2) history for attributes that the gold dimensions store as a single value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number, struct

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.dates import truncate_to_day
from tillhouse.model.lines import filter_has_stock_code, filter_has_timestamp, purchases
from tillhouse.operators.ordering import with_running_aggregates, largest, with_rank


def customer_country_history(silver: DataFrame) -> DataFrame:
    """Return one row per customer and period with the same country, from `valid_from` to `valid_to` (exclusive).

    If several countries share a timestamp, the minimum is used. The number of timestamps and country changes per
    customer is unbounded, so neither is sorted in a per-customer window.
    """
    observations = (
        filter_has_timestamp(silver)
        .filter(col("country").isNotNull())
        .groupBy("customer_id", col("invoice_timestamp").alias("valid_from"))
        .agg(F.min("country").alias("country"))
    )
    previous = largest(struct("valid_from", "country"))
    changes = (
        with_running_aggregates(
            observations,
            ["valid_from"],
            before={"previous": previous},
            within=["customer_id"],
        )
        .filter(~col("previous.country").eqNullSafe(col("country")))
        .drop("previous")
    )
    versions = with_rank(changes, "version_no", ["valid_from"], within=["customer_id"])
    end_times = versions.selectExpr(
        "customer_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return (
        versions.select("customer_id", "version_no", "country", "valid_from")
        .join(end_times, ["customer_id", "version_no"], "left")
        .withColumn("is_current", col("valid_to").isNull())
    )


def product_price_history(fact: DataFrame) -> DataFrame:
    """Return one row per stock code and period with the same daily price.

    The daily price is the most frequent price on that day's purchase lines, or the lowest on a tie. Days without
    purchases do not end a period. Window partitions are bounded because they hold at most one row per calendar day.
    """
    daily_prices = (
        filter_has_stock_code(filter_has_timestamp(purchases(fact)))
        .groupBy(
            "stock_code",
            truncate_to_day("invoice_timestamp").alias("day"),
            "unit_price",
        )
        .count()
        .groupBy("stock_code", "day")
        .agg(most_frequent("unit_price", "count").alias("unit_price"))
    )
    product_window = Window.partitionBy("stock_code")
    ordered_window = product_window.orderBy("day")
    changes = daily_prices.withColumns(
        {
            "previous_price": lag("unit_price").over(ordered_window),
            "day_no": row_number().over(ordered_window),
            "days": count("*").over(product_window),
        }
    ).filter(~col("previous_price").eqNullSafe(col("unit_price")))
    return changes.select(
        "stock_code",
        col("day").alias("valid_from"),
        lead("day").over(ordered_window).alias("valid_to"),
        "unit_price",
        "previous_price",
        (
            coalesce(lead("day_no").over(ordered_window), col("days") + 1)
            - col("day_no")
        ).alias("selling_days"),
    )
