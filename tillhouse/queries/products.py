"""Product sales, returns and market basket queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, products, returns, sketches
from tillhouse.model import history
from tillhouse.model.gold import dim_products, fact_sales
from tillhouse.queries.inputs import clean_lines, facts, compute_rfm_segments


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue net of returns."""
    return products.get_top_products_from_silver(clean_lines(spark, data_dir))


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold net of returns."""
    return products.get_top_products_from_silver(
        clean_lines(spark, data_dir), by="units_sold"
    )


def top_products_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by gross revenue (before returns)."""
    return products.get_top_products_from_silver(
        clean_lines(spark, data_dir), gross=True
    )


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per country and month."""
    lines = clean_lines(spark, data_dir)
    return products.get_top_products_by_country_month(lines, dim_products(lines))


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by spend for each customer segment."""
    lines = clean_lines(spark, data_dir)
    return products.top_products_by_segment(
        fact_sales(lines), dim_products(lines), compute_rfm_segments(lines)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by net revenue and assign ABC (Pareto) classes."""
    return products.abc_classes(facts(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly year-over-year revenue growth into volume, price, new product and dropped product effects."""
    return products.revenue_bridge(facts(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve product identities by grouping stock codes linked through shared descriptions."""
    return products.resolve_product_identities(clean_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prevailing price history as validity periods (SCD Type 2)."""
    return history.product_price_history(facts(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate for each product."""
    lines = clean_lines(spark, data_dir)
    return returns.compute_product_return_rates(fact_sales(lines), dim_products(lines))


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the latest eligible prior purchase."""
    return returns.match_to_purchases(facts(spark, data_dir))


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who were credited for more units of a product than they had purchased."""
    return returns.excess_returns(facts(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequently co-purchased products for each product, with confidence and lift."""
    return baskets.pair_affinity(facts(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets as candidates for product bundles."""
    return baskets.frequent_sets(facts(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently purchased products per quarter using bounded memory."""
    return sketches.frequent_products(facts(spark, data_dir))
