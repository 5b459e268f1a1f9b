"""Market basket analysis. A basket is the set of stock codes purchased on one invoice."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, try_divide

from tillhouse.model.lines import purchases
from tillhouse.operators.cooccurrence import top_cooccurring_items
from tillhouse.operators.itemsets import frequent_itemsets


def get_basket_items(fact: DataFrame) -> DataFrame:
    """Return purchase lines as non-null (`basket`, `item`) pairs. The pairs are not deduplicated."""
    return (
        purchases(fact)
        .select(col("invoice_no").alias("basket"), col("stock_code").alias("item"))
        .dropna()
    )


def pair_affinity(
    fact: DataFrame, partners: int = 10, min_shared: int = 5
) -> DataFrame:
    """Return the top co-purchased products for each product, with the confidence and lift of each pair."""
    confidence = col("shared") / col("item_baskets")
    return top_cooccurring_items(get_basket_items(fact), partners, min_shared).select(
        col("item").alias("stock_code"),
        col("rank").alias("partner_rank"),
        col("partner").alias("partner_code"),
        col("shared").alias("shared_baskets"),
        confidence.alias("confidence"),
        (confidence / (col("partner_baskets") / col("all_baskets"))).alias("lift"),
    )


def frequent_sets(
    fact: DataFrame, min_support: float = 0.005, min_baskets: int = 10
) -> DataFrame:
    """Return all itemsets of two or more products that meet both the `min_baskets` and `min_support` thresholds."""
    basket_items_df = get_basket_items(fact)
    total_baskets = basket_items_df.select("basket").distinct().count()
    # Use Fraction so that floating-point error cannot exclude an itemset exactly at the support threshold.
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    return frequent_itemsets(basket_items_df, min_count).select(
        col("items").alias("stock_codes"),
        size("items").cast("long").alias("set_size"),
        col("baskets").alias("basket_count"),
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )
