"""The star schema: a fact table of invoice lines, and the customer and product dimensions.

Each dimension is built in two steps: compute partial aggregates (tallies) that can be merged across loads, then derive
the dimension from those alone. Full builds and incremental merges share both steps, so their results are consistent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull, when

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.money import from_cents, round_to, to_cents, round_to_integer

MILLION = 1e6
FACT_COLUMNS = (
    "invoice_no",
    "customer_id",
    "stock_code",
    "invoice_timestamp",
    "quantity",
    "unit_price",
    "total_amount",
    "is_cancellation",
)
# The monetary column summed as a control total when reconciling two copies of each table.
CONTROL_COLUMNS = {
    "dim_customers": "lifetime_spend",
    "dim_products": "avg_unit_price",
    "fact_sales": "total_amount",
}


class StarSchema(NamedTuple):
    """The three gold tables. Field names match the stored table names."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def star_schema(silver: DataFrame) -> StarSchema:
    """Build all three gold tables from the silver table."""
    return StarSchema(dim_customers(silver), dim_products(silver), fact_sales(silver))


def fact_sales(silver: DataFrame) -> DataFrame:
    """Return one row per silver line, without the descriptive attributes stored in the dimensions."""
    return silver.select(*FACT_COLUMNS)


def dim_customers(silver: DataFrame) -> DataFrame:
    """Return one row per customer: most frequent country, first and last order time, invoice count and lifetime spend.

    Cancellations are included in every metric except spend, where they are excluded rather than subtracted.
    """
    return customers_from_tallies(customer_tallies(silver))


def spend_cents() -> Column:
    """Return a line's contribution to lifetime spend in cents, which is zero for cancellations."""
    return when(col("is_cancellation"), 0).otherwise(to_cents("total_amount"))


def customer_tallies(silver: DataFrame) -> DataFrame:
    """Compute partial customer aggregates in one pass, using grouping sets to spread skewed customers across tasks.

    Rows per customer and `country` hold the line count, first and last timestamp, and spend. Rows per customer and
    `invoice_no` have a null country and contribute 1 to `orders`.
    """
    keys = ["customer_id", "country", "invoice_no"]
    is_country_group = grouping("country") == 0
    aggregates = {
        "line_count": count("*"),
        "first_seen": F.min("invoice_timestamp"),
        "last_seen": F.max("invoice_timestamp"),
        "spend_cents": F.sum(spend_cents()),
    }
    return (
        silver.groupingSets(
            [["customer_id", "country"], ["customer_id", "invoice_no"]], *keys
        )
        .agg(
            *(
                when(is_country_group, expr).alias(name)
                for name, expr in aggregates.items()
            )
        )
        .withColumn("orders", isnotnull("invoice_no").cast("long"))
    )


def add_customer_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per customer and country. The input must count each invoice only once."""
    return tallies.groupBy("customer_id", "country").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("spend_cents").alias("spend_cents"),
        F.sum("orders").alias("orders"),
    )


def customers_from_tallies(tallies: DataFrame) -> DataFrame:
    """Build the customer dimension from partial aggregates. Each country must appear only once per customer."""
    return tallies.groupBy("customer_id").agg(
        most_frequent("country", "line_count").alias("country"),
        F.min("first_seen").alias("first_order_timestamp"),
        F.max("last_seen").alias("last_order_timestamp"),
        F.sum("orders").alias("total_orders"),
        from_cents(F.sum("spend_cents")).alias("lifetime_spend"),
    )


def dim_products(silver: DataFrame) -> DataFrame:
    """Return one row per stock code: most frequent description and mean unit price (not weighted by quantity)."""
    return products_from_tallies(product_aggregates(silver))


def product_aggregates(silver: DataFrame) -> DataFrame:
    """Compute the line count and exact sum of unit prices, in millionths, per stock code and description."""
    return silver.groupBy("stock_code", "product_description").agg(
        count("*").alias("line_count"),
        F.sum(round_to_integer(col("unit_price") * MILLION)).alias("price_millionths"),
    )


def add_product_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial product aggregates from multiple loads."""
    return tallies.groupBy("stock_code", "product_description").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("price_millionths").alias("price_millionths"),
    )


def products_from_tallies(tallies: DataFrame) -> DataFrame:
    """Build the product dimension from partial aggregates, which must be unique per stock code and description."""
    price_sum = F.sum("price_millionths").cast("double") / MILLION
    return tallies.groupBy("stock_code").agg(
        most_frequent("product_description", "line_count").alias("product_name"),
        round_to(price_sum / F.sum("line_count"), 2).alias("avg_unit_price"),
    )


def audit(gold: StarSchema) -> DataFrame:
    """Return a single row with the row counts of the three gold tables."""
    return gold.fact_sales.agg(count("*").alias("fact_count")).select(
        gold.dim_customers.agg(count("*")).scalar().alias("cust_count"),
        gold.dim_products.agg(count("*")).scalar().alias("prod_count"),
        "fact_count",
    )
