"""Customer segmentation by recency, frequency and monetary value (RFM).

Spend here is the dimension's lifetime spend, which excludes cancellations. Total segment revenue therefore
exceeds the net revenue reported in the KPIs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    least,
    lit,
    when,
    xxhash64,
)

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.dates import days_between
from tillhouse.functions.money import round_to
from tillhouse.model.lines import latest_date
from tillhouse.operators.ordering import top_per_group, with_tile
from tillhouse.sources.scratch import materialize

CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
AT_RISK = "At Risk"
LOST = "Lost Customers"
STANDARD = "Standard Buyers"
SEGMENTS = (CHAMPIONS, LOYAL, AT_RISK, LOST, STANDARD)

SCORE_COLUMNS = ("r_score", "f_score", "m_score")
# The monetary score is informational only, so jobs that need just the segment skip it.
SEGMENT_SCORE_COLUMNS = ("r_score", "f_score")
QUINTILES = 5


def get_ranking_metric(score: str) -> Column:
    """Return the metric underlying `score`, signed so that higher is better."""
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return metrics[score].cast("double")


def rfm_metrics(customers: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Compute recency, frequency and monetary value for customers with positive lifetime spend.

    Recency is measured in calendar days up to the day after the latest line in `fact`. The full customer dimension
    has the same latest date, so it is used when `fact` is omitted, avoiding a fact table scan.
    """
    if fact is None:
        fact = customers.select(col("last_order_timestamp").alias("invoice_timestamp"))
    return customers.filter(col("lifetime_spend") > 0).select(
        "customer_id",
        "country",
        (days_between("last_order_timestamp", latest_date(fact)) + 1).alias(
            "recency_days"
        ),
        col("total_orders").alias("frequency"),
        col("lifetime_spend").alias("monetary"),
    )


def rfm_scores(
    metrics: DataFrame,
    within: Sequence[str] = (),
    scores: Sequence[str] = SCORE_COLUMNS,
) -> DataFrame:
    """Add exact quintile scores from 1 (worst) to 5, across all customers or per `within` group.

    Ties are broken by customer ID, so the scores are deterministic. The metrics are unpivoted and ranked in a single
    distributed sort.
    """
    unpivoted = metrics.withColumns(
        {score: get_ranking_metric(score) for score in scores}
    ).unpivot(metrics.columns, list(scores), "score", "merit")
    sort_order = [asc_nulls_last("merit"), "customer_id"]
    ranked = with_tile(
        unpivoted,
        "quintile",
        QUINTILES,
        sort_order,
        [*within, "score"],
        few_groups=not within,
    )
    quintile_aggs = (
        F.max(when(col("score") == score, col("quintile"))).alias(score)
        for score in scores
    )
    # A customer's rows are in different partitions, so map-side aggregation would not reduce this shuffle.
    return (
        ranked.repartition("customer_id").groupBy(*metrics.columns).agg(*quintile_aggs)
    )


def with_segment(scores: DataFrame) -> DataFrame:
    """Add `customer_segment` based on the recency and frequency scores."""
    min_score = least("r_score", "f_score")
    lapsed_segment = when(col("f_score") >= 3, AT_RISK).otherwise(LOST)
    segment = (
        when(min_score >= 4, CHAMPIONS)
        .when(min_score == 3, LOYAL)
        .when(col("r_score") <= 2, lapsed_segment)
    )
    return scores.withColumn("customer_segment", segment.otherwise(STANDARD))


def rfm_segments(
    metrics: DataFrame,
    within: Sequence[str] = (),
    scores: Sequence[str] = SCORE_COLUMNS,
) -> DataFrame:
    """Add RFM scores and the customer segment to the output of `rfm_metrics`."""
    return with_segment(rfm_scores(metrics, within, scores))


def _aggregate_by_segment(segments: DataFrame, *extra_aggs: Column) -> DataFrame:
    totals = segments.groupBy("customer_segment").agg(
        count("*").alias("total_customers"),
        sum_money("monetary").alias("total_revenue"),
        *extra_aggs,
    )
    avg_spend = col("total_revenue") / col("total_customers")
    return totals.withColumn("avg_spend", avg_spend).orderBy(
        desc("total_revenue"), "customer_segment"
    )


def build_segment_report(segments: DataFrame) -> DataFrame:
    """Report each segment's size, revenue and average recency, orders and spend, sorted by revenue descending."""
    totals = _aggregate_by_segment(
        segments,
        round_to(avg("recency_days"), 1).alias("avg_recency_days"),
        round_to(avg("frequency"), 1).alias("avg_orders"),
    )
    return totals.select(
        "customer_segment",
        "total_customers",
        "avg_recency_days",
        "avg_orders",
        round_to("avg_spend", 2).alias("avg_lifetime_spend"),
        "total_revenue",
    )


def compute_segment_revenue(segments: DataFrame) -> DataFrame:
    """Compute customer count, average spend and revenue per segment, sorted by revenue descending."""
    return _aggregate_by_segment(segments).select(
        "customer_segment", "total_customers", "avg_spend", "total_revenue"
    )


def sample_by_segment(
    segments: DataFrame, per_segment: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample for plotting, uniform within each segment and weighted to represent its full size.

    Customers are selected by ID hash, so the sample is independent of row order and mostly stable across refreshes.
    """
    segments = materialize(segments.drop(*SCORE_COLUMNS))
    hash_order = [xxhash64(lit(seed), "customer_id"), "customer_id"]
    sampled = top_per_group(
        segments, "draw", per_segment, hash_order, ["customer_segment"]
    )
    weight = count("*") / least(count("*"), lit(per_segment))
    # Safe to broadcast: one row per segment, five at most.
    weights = broadcast(
        segments.groupBy("customer_segment").agg(weight.alias("sample_weight"))
    )
    return sampled.join(weights, "customer_segment").select(
        *segments.columns, "sample_weight"
    )
