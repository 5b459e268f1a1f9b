"""Recommendations of unpurchased products, based on category affinity and product popularity within each category.

Categories are inferred from product names and baskets. A product's score for a customer is

    product buyers * (customer's products in the category / category buyers + PRIOR_PRODUCTS / total buyers)

so every purchase contributes. The ranking within a category is the same for all customers. A customer's top
recommendations are therefore among the most popular unpurchased products, either overall or in categories they have
bought from. Scoring only these candidates gives the exact top-k without a customer-product cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.dates import truncate_to_day
from tillhouse.learning.categories import discover_categories
from tillhouse.model.lines import filter_has_stock_code, purchases
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import (
    with_running_aggregates,
    row_count,
    top_per_group,
    with_rank,
)
from tillhouse.sources.scratch import materialize

HOLDOUT_DAYS = 90
# Pseudo-count of products that smooths a customer's category affinity towards the global distribution.
PRIOR_PRODUCTS = 5
# Number of bits in the bitmap that tracks which top-ranked products a customer has purchased.
TOP_RANKS = 62
OFFER_KEY = ["customer_id", "stock_code"]


def split_purchases(
    silver: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split purchases with a timestamp and stock code into train and test sets, holding out the last `holdout_days`."""
    cutoff = silver.agg(
        date_sub(truncate_to_day(F.max("invoice_timestamp")), holdout_days)
    ).first()[0]
    is_history = truncate_to_day("invoice_timestamp") <= lit(cutoff).cast("date")
    return filter_has_stock_code(purchases(silver)).filter(
        is_history
    ), filter_has_stock_code(purchases(silver)).filter(~is_history)


class Recommender:
    """Recommends up to `top_k` products per customer in `history`, a table of clean purchase lines with stock codes.

    `products` holds the fitted model: each stock code's `category`, `buyers` and `category_buyers`.
    """

    def __init__(self, history: DataFrame, top_k: int = 10):
        self._offers = top_k
        history = materialize(
            history.select(
                *OFFER_KEY, "invoice_no", "product_description", "is_cancellation"
            )
        )
        name_counts = history.groupBy("stock_code", "product_description").count()
        names = name_counts.groupBy("stock_code").agg(
            most_frequent("product_description", "count").alias("product_name")
        )
        categories = discover_categories(history, names).select(
            "stock_code", "category"
        )

        self._owned = materialize(history.select(*OFFER_KEY).distinct())
        buyer_counts = self._owned.groupBy("stock_code").agg(count("*").alias("buyers"))
        categorised = materialize(buyer_counts.join(categories, "stock_code"))
        category_totals = categorised.groupBy("category").agg(
            F.sum("buyers").alias("category_buyers")
        )
        self.products = materialize(
            lookup_join(
                categorised, category_totals, ["category"], weight="category_buyers"
            )
        )
        self._popular = materialize(self._first_unbought([]))

    def recommend(self) -> DataFrame:
        """Return products with their `recommendation_rank`. Ties are broken by most buyers, then lowest stock code."""
        # If a customer has bought from a popular product's category, its candidates include that product or better ones.
        candidates = self._first_unbought(["category"]).unionByName(
            self._popular.withColumn("owned", lit(0))
        )
        # A customer has at most top_k * (top_k + 1) candidates, so one shuffle covers deduplication and ranking.
        grouped = candidates.repartition("customer_id").groupBy(
            *OFFER_KEY, "buyers", "category_buyers"
        )
        ranked = self._best(grouped.agg(F.max("owned").alias("owned")))
        return ranked.select("customer_id", "recommendation_rank", "stock_code")

    def quality(
        self, recommendations: DataFrame, later_purchases: DataFrame
    ) -> DataFrame:
        """Return one row counting hits in `later_purchases` for the recommendations and the popularity baseline."""
        return (
            recommendations.unionByName(self._popular, allowMissingColumns=True)
            .join(later_purchases.select(*OFFER_KEY).distinct(), OFFER_KEY)
            .agg(
                count("recommendation_rank").alias("hits"),
                count("buyers").alias("popular_hits"),
            )
        )

    def _score(self) -> Column:
        total_buyers = self.products.agg(F.sum("buyers")).scalar()
        return col("buyers") * (
            col("owned") / col("category_buyers") + PRIOR_PRODUCTS / total_buyers
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        sort_order = [desc("score"), desc("buyers"), col("stock_code")]
        scored = candidates.withColumn("score", self._score())
        return top_per_group(
            scored,
            "recommendation_rank",
            self._offers,
            sort_order,
            within=["customer_id"],
        )

    def _first_unbought(self, group_keys: list[str]) -> DataFrame:
        """Return each customer's most popular unpurchased products in every group they have bought from.

        Uses a bitmap of the top ranks to avoid a sort, unless the customer has purchased nearly all of those products.
        """
        ranking = materialize(
            with_rank(
                self.products, "place", [desc("buyers"), "stock_code"], group_keys
            )
        )
        keys = ["customer_id", *group_keys]
        rank = col("place")
        bitmap = col("taken")
        purchased = lookup_join(
            self._owned, ranking, ["stock_code"], weight="buyers"
        ).select(*keys, "place")
        rank_bit = call_function(
            "shiftleft", (rank <= TOP_RANKS).cast("long"), (rank - 1).cast("int")
        )
        profiles = materialize(
            purchased.groupBy(*keys).agg(
                count("*").alias("owned"), bit_or(rank_bit).alias("taken")
            )
        )

        is_saturated = bit_count(bitmap) + self._offers > TOP_RANKS
        unpurchased = profiles.filter(~is_saturated).withColumn(
            "places", lit(None).cast("array<long>")
        )
        if not (saturated := materialize(profiles.filter(is_saturated))).isEmpty():
            unpurchased = unpurchased.unionByName(
                self._free_places(
                    lookup_join(purchased, saturated, keys, weight="owned"), keys
                )
            )

        limit, min_score = lit(self._offers), lit(0.0)
        if group_keys:
            # Each higher-ranked category lowers the limit by one; the k-th category's best score is the lower bound.
            top_candidates = unpurchased.withColumn(
                "place",
                coalesce(col("places")[0], bit_count(bitmap.bitwiseXOR(bitmap + 1))),
            )
            customer_window = Window.partitionBy("customer_id")
            kth_score = when(
                col("recommendation_rank") == self._offers, col("score")
            ).otherwise(0.0)
            top_groups = self._best(
                lookup_join(top_candidates, ranking, [*group_keys, "place"])
            ).withColumn("floor", F.max(kth_score).over(customer_window))
            unpurchased = materialize(
                top_groups.select(*unpurchased.columns, "recommendation_rank", "floor")
            )
            limit = limit + 1 - col("recommendation_rank").cast("int")
            min_score = col("floor")
        unset_ranks = F.filter(
            sequence(lit(1), limit + bit_count(bitmap)),
            lambda pos: bit_get(bitmap, pos - 1) == 0,
        )
        candidate_ranks = F.slice(
            coalesce("places", unset_ranks.cast("array<long>")), 1, limit
        )
        unpurchased = unpurchased.select(
            *keys,
            "owned",
            min_score.alias("floor"),
            explode(candidate_ranks).alias("place"),
        )
        candidates = lookup_join(unpurchased, ranking, [*group_keys, "place"]).filter(
            self._score() >= col("floor")
        )
        return candidates.select(*OFFER_KEY, "owned", "buyers", "category_buyers")

    def _free_places(self, purchased: DataFrame, keys: list[str]) -> DataFrame:
        """Return the top unpurchased ranks per customer and group as `places`, including ranks beyond the bitmap.

        The n-th such rank is n plus the number of purchased products with fewer than n unpurchased ones ranked above.
        """
        numbered = with_running_aggregates(
            purchased, ["place"], {"owned_above": row_count()}, within=keys
        )
        unpurchased_above = col("place") - 1 - col("owned_above")
        ranks = array(
            *(count_if(unpurchased_above < n) + n for n in range(1, self._offers + 1))
        )
        return numbered.groupBy(*keys, "owned", "taken").agg(ranks.alias("places"))
