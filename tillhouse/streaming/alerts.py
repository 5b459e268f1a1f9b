"""Alerts for quickly cancelled purchases, which are usually mistakes that inflate lifetime spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod

from tillhouse.functions.dates import minutes_interval, time_bucket
from tillhouse.model.lines import (
    cancellations,
    filter_has_stock_code,
    filter_has_timestamp,
    purchases,
)
from tillhouse.streaming.dedup import clean_feed, deduplicate_by_key
from tillhouse.streaming.output import StreamOutput

WITHIN_MINUTES = 60


def start_quick_cancellations(
    feed: DataFrame, output: StreamOutput, salts: int = 8
) -> None:
    """Append an alert pairing each purchase with every cancellation for its customer and product in the next hour.

    This is a stream-stream join, so either line may arrive first. Besides customer and product, the join key includes
    an hourly time bucket, to avoid matching against the full history, and a salt, to reduce skew from purchase bursts.
    Cancellations are by far the smaller side, so they are replicated to both candidate buckets and to every salt.
    The stored state depends on `salts`, so it must not change when the job restarts from a checkpoint.
    """
    lines_df = filter_has_stock_code(filter_has_timestamp(clean_feed(feed)))
    columns = (
        "line_id",
        "customer_id",
        "stock_code",
        "invoice_timestamp",
        "total_amount",
    )
    purchases_df = (
        deduplicate_by_key(purchases(lines_df).select(*columns))
        .toDF(
            "purchase_line_id",
            "customer_id",
            "stock_code",
            "purchased_at",
            "purchase_amount",
        )
        .withColumn("slot", time_bucket("purchased_at", WITHIN_MINUTES))
        .withColumn("salt", pmod(F.hash("purchase_line_id"), lit(salts)))
    )
    cancellation_bucket = time_bucket("cancelled_at", WITHIN_MINUTES)
    cancellations_df = (
        deduplicate_by_key(cancellations(lines_df).select(*columns))
        .toDF(
            "cancellation_line_id",
            "customer_id",
            "stock_code",
            "cancelled_at",
            "cancellation_amount",
        )
        .withColumn(
            "slot", explode(array(cancellation_bucket - 1, cancellation_bucket))
        )
        .withColumn("salt", explode(lit(list(range(salts)))))
    )
    is_within_window = col("cancelled_at").between(
        col("purchased_at"), col("purchased_at") + minutes_interval(WITHIN_MINUTES)
    )
    matched_df = purchases_df.join(
        cancellations_df, ["customer_id", "stock_code", "slot", "salt"]
    ).filter(is_within_window)
    alerts_df = matched_df.select(
        "purchase_line_id",
        "cancellation_line_id",
        "customer_id",
        "stock_code",
        "purchased_at",
        "cancelled_at",
        "purchase_amount",
        "cancellation_amount",
    )
    output.append("quick_cancellations", alerts_df)


def read_quick_cancellations(output: StreamOutput) -> DataFrame:
    """Read the quick-cancellation alerts written so far."""
    return output.appended("quick_cancellations")
