"""Streaming leaderboard of the top products per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.products import (
    aggregate_by_stock_code,
    rank_products_per_group,
    with_product_name,
)
from tillhouse.functions.dates import truncate_to_day
from tillhouse.model.lines import filter_has_stock_code, filter_has_timestamp
from tillhouse.sources.layers import TableWrite, Layer
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.dedup import clean_feed, deduplicate_by_key
from tillhouse.streaming.output import StreamOutput
from tillhouse.streaming.tables import KeyedTable, append_or_compact, read_batch_days

# A day's product set only grows, so each upsert overwrites every previous rank and leaves no stale rows.
LEADERBOARD = KeyedTable("daily_top_products", ("invoice_day", "product_rank"))
TOTALS_TABLE = "daily_product_totals"


def start_leaderboard(
    feed: DataFrame, output: StreamOutput, products: DataFrame, limit: int = 10
) -> None:
    """Start recomputing the top products for each day affected by a micro-batch.

    Product names come from a snapshot of `products` taken on the first run. Totals are stored for all products
    because a return can drop a product out of the top ranks.
    """
    product_names = output.pin(
        "products", products.select("stock_code", "product_name")
    )

    def build_writes(tables: Layer, batch: DataFrame) -> dict[str, TableWrite]:
        # Materialize first: the whole batch must pass through the state store, and a join could short-circuit that.
        stock_code_totals = materialize(aggregate_by_stock_code(batch, "invoice_day"))
        batch_totals = combined_totals = materialize(
            _aggregate_product_totals(
                with_product_name(stock_code_totals, product_names)
            )
        )
        if TOTALS_TABLE in tables:
            combined_totals = read_batch_days(
                tables, TOTALS_TABLE, batch_totals, "invoice_day"
            ).unionByName(batch_totals)
        ranking_writes = LEADERBOARD.upsert(
            tables, rank_products_per_group(combined_totals, ["invoice_day"], limit)
        )
        return ranking_writes | append_or_compact(
            tables,
            TOTALS_TABLE,
            batch_totals,
            _aggregate_product_totals,
            by_month_of="invoice_day",
        )

    lines = filter_has_stock_code(filter_has_timestamp(clean_feed(feed))).select(
        "line_id",
        truncate_to_day("invoice_timestamp").alias("invoice_day"),
        "stock_code",
        "quantity",
        "total_amount",
    )
    output.maintain(deduplicate_by_key(lines), "append", build_writes)


def read_leaderboard(output: StreamOutput) -> DataFrame:
    """Return the current product ranking for each day."""
    return LEADERBOARD.read(output.tables())


def _aggregate_product_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = F.sum("units").alias("units"), F.sum("cents").alias("cents")
    return totals.groupBy("invoice_day", "product_name").agg(*sum_exprs)
