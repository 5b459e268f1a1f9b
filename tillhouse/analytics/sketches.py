"""Approximate reports built on fixed-size, mergeable sketches, which avoid shuffling or sorting distinct values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillhouse.analytics.rfm import (
    QUINTILES,
    SCORE_COLUMNS,
    get_ranking_metric,
    with_segment,
)
from tillhouse.functions.aggregates import sum_cents
from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.functions.money import from_cents
from tillhouse.model.lines import (
    filter_has_stock_code,
    filter_has_timestamp,
    filter_has_invoice_no,
    purchases,
)

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_summaries(fact: DataFrame) -> DataFrame:
    """Build one row per day with exact net `cents` and HyperLogLog sketches of `orders` and `customers`."""
    # Hash first because the sketch skips empty strings, which are valid invoice numbers.
    invoice_hash = when(isnotnull("invoice_no"), xxhash64("invoice_no"))
    return (
        filter_has_timestamp(fact)
        .groupBy(truncate_to_day("invoice_timestamp").alias("day"))
        .agg(
            sum_cents("total_amount").alias("cents"),
            hll_sketch_agg(invoice_hash, HLL_PRECISION).alias("orders"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        )
    )


def _merged_kpi_aggs() -> list[Column]:
    return [
        from_cents(F.sum("cents")).alias("total_revenue"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    ]


def estimate_kpis_between(
    summaries: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Merge `build_daily_summaries` output into revenue and approximate order and customer counts for a date range."""
    return summaries.filter(col("day").between(start_date, end_date)).agg(
        *_merged_kpi_aggs()
    )


def build_kpi_rollup(summaries: DataFrame) -> DataFrame:
    """Roll up `build_daily_summaries` output into monthly, quarterly, yearly and overall KPIs."""
    period_starts = {
        grain: trunc("day", grain) for grain in ("month", "quarter", "year")
    }
    period_starts["total"] = lit(None).cast("date")
    periods = summaries.withColumns(period_starts).unpivot(
        summaries.columns, list(period_starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(*_merged_kpi_aggs())


def order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month, excluding cancellations."""
    orders = (
        filter_has_invoice_no(filter_has_timestamp(purchases(fact)))
        .groupBy("invoice_no")
        .agg(
            truncate_to_month(F.min("invoice_timestamp")).alias("invoice_month"),
            sum_cents("total_amount").alias("cents"),
        )
    )
    quantiles = percentile_approx(
        "cents", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy("invoice_month").agg(
        count("*").alias("order_count"),
        *(
            from_cents(quantiles[index]).alias(name)
            for index, name in enumerate(ORDER_VALUE_QUANTILES)
        ),
    )


def frequent_products(
    fact: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products on at least `share` of each quarter's purchase lines; none below `share - error` is reported.

    The frequent-items sketch has an error below 3.5 / (items tracked) of the line count. It is sized for
    `error / 2`, and the reporting threshold is `share - error / 2`.
    """
    max_items_tracked = math.ceil(7 / error)
    k = math.ceil(1 / (share - error))
    top_k = call_function(
        "approx_top_k", col("stock_code"), lit(k), lit(max_items_tracked)
    )
    return (
        filter_has_stock_code(filter_has_timestamp(purchases(fact)))
        .groupBy(
            trunc(truncate_to_day("invoice_timestamp"), "quarter").alias(
                "quarter_start"
            )
        )
        .agg(count("*").alias("quarter_lines"), top_k.alias("leaders"))
        .select(
            "quarter_start",
            inline("leaders").alias("stock_code", "approx_lines"),
            "quarter_lines",
        )
        .filter(col("approx_lines") >= (share - error / 2) * col("quarter_lines"))
    )


def threshold_scores(metrics: DataFrame) -> DataFrame:
    """Assign RFM scores and segments from approximate quintile thresholds, without a sort. Ties get the same score."""
    metrics = metrics.filter(isnotnull("recency_days"))
    probabilities = [index / QUINTILES for index in range(1, QUINTILES)]
    thresholds = [
        percentile_approx(
            get_ranking_metric(score), probabilities, QUANTILE_ACCURACY
        ).alias(score)
        for score in SCORE_COLUMNS
    ]

    def compute_score(score: str) -> Column:
        exceeded_flags = (
            (get_ranking_metric(score) > col("thresholds")[score][index]).cast("long")
            for index in range(len(probabilities))
        )
        return sum(exceeded_flags, lit(1))

    metrics_with_thresholds = metrics.withColumn(
        "thresholds", metrics.agg(struct(*thresholds)).scalar()
    )
    return with_segment(
        metrics_with_thresholds.withColumns(
            {score: compute_score(score) for score in SCORE_COLUMNS}
        ).drop("thresholds")
    )
