"""Product categories inferred from product names and basket co-occurrence.

Every word in a product name is a candidate category, such as a range, material, colour or product type. A word's
*cohesion* measures how often products containing it are bought together, and each product is assigned to its
highest-cohesion word. This derives the number of categories from the catalogue, gives each a readable label and
avoids pairwise product comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    reverse,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillhouse.analytics.baskets import get_basket_items
from tillhouse.functions.aggregates import most_frequent
from tillhouse.model.lines import filter_has_stock_code
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

UNCATEGORISED = "(none)"
# Pseudo-count added to each word's purchases to shrink its cohesion towards zero.
PRIOR_PURCHASES = 20
# Baskets with up to this many products are collected into one array. Larger ones are distributed by row across tasks.
MAX_NARROW_BASKET_SIZE = 1_000


def discover_categories(
    fact: DataFrame, products: DataFrame, min_products: int = 3
) -> DataFrame:
    """Return one row per stock code with its `category`, the category size and the `evidence` for the assignment.

    Evidence is 'name' if the category is a word from the product name, which must occur in at least `min_products`
    names. `cohesion` is then that word's co-occurrence rate above chance, from 0 to 1. Other products fall back to
    the most frequent dominant category of their baskets (evidence 'baskets'), or else are uncategorised ('none').
    """
    products = materialize(
        filter_has_stock_code(products).select("stock_code", "product_name")
    )
    basket_items = materialize(
        get_basket_items(fact).toDF("basket", "stock_code").distinct()
    )
    words = array_distinct(regexp_extract_all("product_name", lit(r"\p{L}{2,}+"), 0))
    product_words = products.select("stock_code", explode(words).alias("word"))
    vocabulary = (
        product_words.groupBy("word").count().filter(col("count") >= min_products)
    )
    # Integer IDs are cheaper to aggregate than strings.
    vocabulary = vocabulary.withColumn("word_no", monotonically_increasing_id())
    product_words = materialize(
        lookup_join(product_words, vocabulary, ["word"], weight="count").drop("count")
    )

    top_word = F.max(struct("cohesion", "word"))
    name_categories = materialize(
        lookup_join(
            product_words,
            _compute_word_cohesion(basket_items, product_words),
            ["word_no"],
        )
        .groupBy("stock_code")
        .agg(top_word["word"].alias("category"), top_word["cohesion"].alias("cohesion"))
    )
    evidence = (
        when(isnotnull("category"), "name")
        .when(isnotnull("leader"), "baskets")
        .otherwise("none")
    )
    categorised = materialize(
        products.join(name_categories, "stock_code", "left")
        .join(
            _infer_categories_from_baskets(basket_items, products, name_categories),
            "stock_code",
            "left",
        )
        .select(
            "stock_code",
            "product_name",
            coalesce("category", "leader", lit(UNCATEGORISED)).alias("category"),
            evidence.alias("evidence"),
            "cohesion",
        )
    )
    sizes = categorised.groupBy("category").agg(count("*").alias("category_size"))
    return lookup_join(categorised, sizes, ["category"], weight="category_size").select(
        *categorised.columns, "category_size"
    )


def _compute_word_cohesion(
    basket_items: DataFrame, product_words: DataFrame
) -> DataFrame:
    """Return the cohesion of words whose products co-occur more often than their share of purchases predicts."""
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("width"))
    wide_baskets = materialize(
        basket_sizes.filter(col("width") > MAX_NARROW_BASKET_SIZE)
    )
    word_lists = product_words.groupBy("stock_code").agg(
        collect_list("word_no").alias("words")
    )
    basket_counts = basket_items.groupBy("stock_code").agg(count("*").alias("baskets"))
    sold_products = materialize(basket_counts.join(word_lists, "stock_code", "left"))
    item_words = lookup_join(
        basket_items, sold_products, ["stock_code"], weight="baskets"
    ).select("basket", "words")
    if wide_baskets.isEmpty():
        word_counts = _count_basket_words(item_words)
    else:
        word_counts = (
            lookup_join(item_words, wide_baskets, ["basket"], weight="width")
            .select("basket", "width", explode("words").alias("word_no"))
            .groupBy("basket", "width", "word_no")
            .count()
            .drop("basket")
            .unionByName(
                _count_basket_words(
                    lookup_join(
                        item_words,
                        wide_baskets,
                        ["basket"],
                        "left_anti",
                        weight="width",
                    )
                )
            )
        )
    # Per purchase, the fraction of other basket items that share the word, in integer millionths for exact sums.
    cooccurrence = rint(
        try_divide(1e6 * col("count") * (col("count") - 1), col("width") - 1)
    )
    # Subtract single-item baskets, which have no co-occurrence signal. The null word holds the total purchase count.
    basket_stats = word_counts.select(
        "word_no", -(col("width") == 1).cast("long"), cooccurrence
    )
    product_stats = sold_products.select(
        explode(_append_null(col("words"))), "baskets", lit(0.0)
    )
    partials = product_stats.union(basket_stats).toDF("word_no", "bought", "alike")
    totals = materialize(
        partials.groupBy("word_no").agg(
            F.sum("bought").alias("bought"), F.sum("alike").alias("alike")
        )
    )
    base_rate = (
        col("bought")
        / totals.filter(isnull("word_no") & (col("bought") > 0))
        .select("bought")
        .scalar()
    )
    cohesion = (col("alike") / 1e6 - base_rate * col("bought")) / (
        col("bought") + PRIOR_PURCHASES
    )
    return (
        totals.dropna()
        .select("word_no", cohesion.alias("cohesion"))
        .filter(col("cohesion") > 0)
    )


def _append_null(words: Column) -> Column:
    return array_append(
        coalesce(words, array().cast("array<long>")), lit(None).cast("long")
    )


def _count_basket_words(item_words: DataFrame) -> DataFrame:
    """For each word repeated within a basket, return the basket size (`width`) and the word's product `count`.

    Single-item baskets emit one row for each of their words, plus one for the null word.
    """
    sorted_words = sort_array(flatten(collect_list("words")))
    baskets = (
        item_words.repartition("basket")
        .groupBy("basket")
        .agg(count("*").alias("width"), sorted_words.alias("words"))
    )
    is_single_item = col("width") == 1
    position = col("place")
    word = col("word_no")
    words_to_explode = when(is_single_item, _append_null(col("words"))).otherwise(
        col("words")
    )
    is_run_start = (get("words", position + 1) == word) & ~get(
        "words", position - 1
    ).eqNullSafe(word)
    run_length = size("words") - position - array_position("backwards", word) + 1
    return (
        baskets.withColumn("backwards", reverse("words"))
        .select("*", posexplode(words_to_explode).alias("place", "word_no"))
        .filter(is_single_item | is_run_start)
        .select("width", "word_no", run_length.alias("count"))
    )


def _infer_categories_from_baskets(
    basket_items: DataFrame, products: DataFrame, name_categories: DataFrame
) -> DataFrame:
    """For each product not categorised by name, return its baskets' most frequent dominant category as `leader`."""
    unmatched_products = products.select("stock_code").join(
        name_categories, "stock_code", "left_anti"
    )
    unmatched_items = materialize(
        lookup_join(basket_items, unmatched_products, ["stock_code"], "left_semi")
    )
    co_purchases = materialize(
        lookup_join(
            basket_items,
            unmatched_items.select("basket").distinct(),
            ["basket"],
            "left_semi",
        )
    )
    co_purchases = lookup_join(
        co_purchases, name_categories.select("stock_code", "category"), ["stock_code"]
    )
    category_counts = co_purchases.groupBy("basket", "category").agg(
        count("*").alias("products")
    )
    top_categories = category_counts.groupBy("basket").agg(
        most_frequent("category", "products").alias("leader")
    )
    votes = (
        lookup_join(unmatched_items, top_categories, ["basket"])
        .groupBy("stock_code", "leader")
        .count()
    )
    return votes.groupBy("stock_code").agg(
        most_frequent("leader", "count").alias("leader")
    )
