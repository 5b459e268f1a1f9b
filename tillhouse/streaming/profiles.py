"""Customer dimension maintained incrementally from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, mode

from tillhouse.functions.money import from_cents
from tillhouse.model.gold import spend_cents
from tillhouse.streaming.dedup import (
    clean_feed,
    explode_distinct_markers,
    deduplicate_by_key,
)
from tillhouse.streaming.output import StreamOutput
from tillhouse.streaming.tables import KeyedTable

PROFILES = KeyedTable("customer_profiles", ("customer_id",))


def start_profiles(feed: DataFrame, output: StreamOutput) -> None:
    """Start tracking each customer's most frequent country, first and last order times, order count and spend.

    Only changed rows are upserted. Invoices are separate keys in the state store, so the only per-customer
    aggregation state that grows is a count per country.
    """
    lines = clean_feed(feed).select(
        "customer_id",
        "line_id",
        "invoice_no",
        "country",
        "invoice_timestamp",
        spend_cents().alias("cents"),
    )
    profiles = (
        deduplicate_by_key(
            explode_distinct_markers(lines, ["customer_id"], ["invoice_no"]),
            ["customer_id", "line_id", "invoice_no"],
        )
        .groupBy("customer_id")
        .agg(
            mode("country", deterministic=True).alias("country"),
            F.min("invoice_timestamp").alias("first_order_timestamp"),
            F.max("invoice_timestamp").alias("last_order_timestamp"),
            count("invoice_no").alias("total_orders"),
            from_cents(F.sum("cents")).alias("lifetime_spend"),
        )
    )
    output.maintain(profiles, "update", PROFILES.upsert)


def read_profiles(output: StreamOutput) -> DataFrame:
    """Return the current profiles, with the same columns as the customer dimension."""
    return PROFILES.read(output.tables())
