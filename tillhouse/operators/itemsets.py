"""Frequent itemset mining by extending sorted prefixes one item at a time.

Agarwal, Aggarwal and Prasad, "A Tree Projection Algorithm for Generation of Frequent Item Sets" (2001). Spark's
FP-growth collects all baskets containing an item in one task's memory, so its FP-tree grows with the data. Here
baskets stay in their partitions and only counts are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def frequent_itemsets(basket_items_df: DataFrame, min_baskets: int) -> DataFrame:
    """Find itemsets of two or more items that occur in at least `min_baskets` baskets.

    Takes (`basket`, `item`) rows and returns the sorted `items` of each itemset with its support count in `baskets`.

    Infrequent items are pruned before grouping by basket, leaving at most row count / `min_baskets` distinct items.
    For a fixed relative support, this bound does not grow with the data, and it limits the size of each basket array.
    """
    frequent_items_df = (
        basket_items_df.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select("item")
    )
    baskets_df = (
        lookup_join(basket_items_df, frequent_items_df, ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("rest"))
        .filter(size("rest") > 1)
    )
    # Each row counts the `baskets` that contain `prefix` and have the candidate extension items in `rest`.
    projected_df = (
        baskets_df.groupBy("rest")
        .agg(count("*").alias("baskets"))
        .withColumn("prefix", F.slice("rest", 1, 0))
    )

    level_dfs = []
    while True:
        projected_df = _extend_prefixes(materialize(projected_df))
        support_df = (
            projected_df.select("prefix", explode("rest").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
        )
        level_dfs.append(materialize(support_df.filter(col("baskets") >= min_baskets)))
        # A candidate at the next level requires two frequent itemsets with the same prefix.
        extensions_df = (
            level_dfs[-1].groupBy("prefix").agg(collect_list("item").alias("frequent"))
        )
        extensions_df = materialize(extensions_df.filter(size("frequent") > 1))
        if extensions_df.isEmpty():
            break
        projected_df = (
            lookup_join(projected_df, extensions_df, ["prefix"])
            .select(
                "prefix", array_intersect("rest", "frequent").alias("rest"), "baskets"
            )
            .filter(size("rest") > 1)
        )
    itemsets_df = reduce(DataFrame.unionByName, level_dfs)
    return itemsets_df.select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )


def _extend_prefixes(projected_df: DataFrame) -> DataFrame:
    """Emit a row for each item in `rest` except the last, appending it to `prefix` and keeping the items after it."""
    exploded_df = projected_df.select(
        "*", posexplode(F.slice("rest", 1, size("rest") - 1)).alias("place", "item")
    )
    return exploded_df.select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "baskets",
    )
