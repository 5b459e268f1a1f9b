"""Product rankings and catalogue structure.

Rankings group by the dimension's product name, so stock codes that share a name are combined. Facts are always
aggregated by stock code before being joined to the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    when,
)

from tillhouse.functions.aggregates import most_frequent, sum_cents, sum_or_zero
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import (
    from_cents,
    ratio,
    round_to,
    to_cents,
    round_to_integer,
)
from tillhouse.model.lines import filter_has_stock_code, filter_has_timestamp, purchases
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import (
    with_running_aggregates,
    row_count,
    top_per_group,
    total,
)
from tillhouse.sources.scratch import materialize

RANKING_MEASURES = ("total_revenue", "units_sold")


def aggregate_by_stock_code(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum signed `units` and `cents` by stock code and `keys`."""
    aggs = F.sum("quantity").alias("units"), F.sum(to_cents("total_amount")).alias(
        "cents"
    )
    return filter_has_stock_code(lines).groupBy(*keys, "stock_code").agg(*aggs)


def with_product_name(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_name` to `aggregate_by_stock_code` output, which has no hot keys; unmatched codes get null."""
    return totals.join(
        products.select("stock_code", "product_name"), "stock_code", "left"
    )


def rank_products_per_group(
    named_totals: DataFrame, within: Sequence[str], limit: int, *extra_aggs: Column
) -> DataFrame:
    """Roll stock code totals up to product name, with `extra_aggs`, and keep each group's top `limit` by revenue."""
    product_totals = named_totals.groupBy(*within, "product_name").agg(
        sum_or_zero("units").alias("units_sold"),
        from_cents(sum_or_zero("cents")).alias("total_revenue"),
        *extra_aggs,
    )
    top_products = top_per_group(
        product_totals, "product_rank", limit, _ranking_order("total_revenue"), within
    )
    return top_products.select(
        *within, "product_rank", *product_totals.drop(*within).columns
    )


def _ranking_order(measure: str) -> list[Column]:
    return [desc_nulls_last(measure), asc_nulls_last("product_name")]


def top_products(
    fact: DataFrame,
    products: DataFrame,
    limit: int = 10,
    by: str = "total_revenue",
    gross: bool = False,
) -> DataFrame:
    """Return the top products `by` 'total_revenue' or 'units_sold', net of returns unless `gross` is set."""
    return _get_top_product_names(
        aggregate_by_stock_code(purchases(fact) if gross else fact).join(
            products, "stock_code"
        ),
        limit,
        by,
    )


def get_top_products_from_silver(
    silver: DataFrame, limit: int = 10, by: str = "total_revenue", gross: bool = False
) -> DataFrame:
    """Rank like `top_products` without a stored dimension, deriving names and totals in one pass over silver."""
    is_included = ~col("is_cancellation") if gross else lit(True)
    description_totals = (
        filter_has_stock_code(silver)
        .groupBy("stock_code", "product_description")
        .agg(
            count("*").alias("lines"),
            F.max(is_included).alias("is_ranked"),
            F.sum(when(is_included, col("quantity"))).alias("units"),
            F.sum(when(is_included, to_cents("total_amount"))).alias("cents"),
        )
    )
    code_totals = description_totals.groupBy("stock_code").agg(
        most_frequent("product_description", "lines").alias("product_name"),
        F.max("is_ranked").alias("is_ranked"),
        F.sum("units").alias("units"),
        F.sum("cents").alias("cents"),
    )
    return _get_top_product_names(code_totals.filter("is_ranked"), limit, by)


def _get_top_product_names(named_totals: DataFrame, limit: int, by: str) -> DataFrame:
    if by not in RANKING_MEASURES:
        raise ValueError(
            f"Products can be ranked by {' or '.join(RANKING_MEASURES)}, not {by!r}"
        )
    aggs = F.sum("units").alias("units_sold"), from_cents(F.sum("cents")).alias(
        "total_revenue"
    )
    return (
        named_totals.groupBy("product_name")
        .agg(*aggs)
        .orderBy(*_ranking_order(by))
        .limit(limit)
    )


def get_top_products_by_country_month(
    silver: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by net revenue for each month and delivery country."""
    totals = aggregate_by_stock_code(
        filter_has_timestamp(silver),
        "country",
        truncate_to_month("invoice_timestamp").alias("invoice_month"),
    )
    return rank_products_per_group(
        with_product_name(totals, products), ["country", "invoice_month"], limit
    )


def top_products_by_segment(
    fact: DataFrame, products: DataFrame, segments: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by net revenue for each customer segment, with distinct customer counts."""
    customer_totals = materialize(aggregate_by_stock_code(fact, "customer_id"))
    segmented_totals = lookup_join(
        customer_totals,
        segments.select("customer_id", "customer_segment"),
        ["customer_id"],
    )
    named_totals = lookup_join(
        segmented_totals,
        products.select("stock_code", "product_name"),
        ["stock_code"],
        "left",
    )
    return rank_products_per_group(
        named_totals,
        ["customer_segment"],
        limit,
        count_distinct("customer_id").alias("customer_count"),
    )


def abc_classes(fact: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Classify stock codes with positive net revenue by cumulative share: A up to `a_percent`, B up to `b_percent`."""
    revenue = (
        filter_has_stock_code(fact)
        .groupBy("stock_code")
        .agg(sum_cents("total_amount").alias("cents"))
        .filter(col("cents") > 0)
    )
    ranked = with_running_aggregates(
        revenue,
        [desc("cents"), "stock_code"],
        before={"better": row_count(), "cents_before": total("cents")},
        overall={"all_cents": total("cents")},
    )

    def is_preceding_share_below(percent: int) -> Column:
        return col("cents_before") * 100 < col("all_cents") * percent

    return ranked.select(
        "stock_code",
        from_cents("cents").alias("total_revenue"),
        (col("better") + 1).alias("revenue_rank"),
        ratio(col("cents_before") + col("cents"), "all_cents").alias(
            "cumulative_share"
        ),
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def revenue_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year change in gross revenue into additive effects.

    A product sold in both months contributes a `volume_effect` (its change in units at the prior year's average
    price) and a `price_effect` (the remainder). Other products count towards `new_products` or `dropped_products`.
    Only months with sales in both years are reported.
    """
    lines = filter_has_timestamp(purchases(fact)).filter(col("quantity") > 0)
    monthly_sales = aggregate_by_stock_code(
        lines, truncate_to_month("invoice_timestamp").alias("month")
    )
    # Emit each total twice: for its own month, and as the prior-year baseline 12 months later.
    is_prior_year = col("months_on") > 0
    yoy_sales = (
        monthly_sales.withColumn("months_on", explode(lit([0, 12])))
        .groupBy(add_months("month", "months_on").alias("invoice_month"), "stock_code")
        .agg(
            F.sum(when(~is_prior_year, col("units"))).alias("units"),
            F.sum(when(~is_prior_year, col("cents"))).alias("cents"),
            F.sum(when(is_prior_year, col("units"))).alias("earlier_units"),
            F.sum(when(is_prior_year, col("cents"))).alias("earlier_cents"),
        )
    )
    prior_year_price = ratio("earlier_cents", "earlier_units")
    volume_effect = round_to_integer(
        round_to((col("units") - col("earlier_units")) * prior_year_price, 0)
    )
    effects = {
        "volume_effect": volume_effect,
        "price_effect": col("cents") - col("earlier_cents") - volume_effect,
        "new_products": when(isnull("earlier_cents"), col("cents")),
        "dropped_products": when(isnull("cents"), -col("earlier_cents")),
    }
    monthly_bridge = yoy_sales.groupBy("invoice_month").agg(
        from_cents(F.sum("earlier_cents")).alias("earlier_revenue"),
        *(
            from_cents(sum_or_zero(effect)).alias(name)
            for name, effect in effects.items()
        ),
        from_cents(F.sum("cents")).alias("gross_revenue"),
    )
    return monthly_bridge.dropna(subset=["earlier_revenue", "gross_revenue"])


def resolve_product_identities(silver: DataFrame) -> DataFrame:
    """Group stock codes linked directly or transitively by a shared description, keyed by the smallest code."""
    listings = materialize(
        filter_has_stock_code(silver)
        .select("stock_code", "product_description")
        .distinct()
    )
    described_listings = listings.filter(col("product_description") != "")
    # An edge from each code to the description's smallest code connects them all without generating every pair.
    description_stats = described_listings.groupBy("product_description").agg(
        F.min("stock_code").alias("first"), count("*").alias("codes")
    )
    edges = lookup_join(
        described_listings,
        description_stats.filter(col("codes") > 1),
        ["product_description"],
        weight="codes",
    )

    non_root_codes = connected_components(edges.select("stock_code", "first")).toDF(
        "stock_code", "group_code"
    )
    group_sizes = non_root_codes.groupBy("group_code").agg(
        (count("*") + 1).alias("group_size")
    )
    all_codes = (
        listings.select("stock_code")
        .distinct()
        .join(non_root_codes, "stock_code", "left")
    )
    grouped_codes = all_codes.withColumn(
        "group_code", coalesce("group_code", "stock_code")
    )
    identities = lookup_join(
        grouped_codes, group_sizes, ["group_code"], "left", weight="group_size"
    ).fillna({"group_size": 1})
    return identities.select("stock_code", "group_code", "group_size")
