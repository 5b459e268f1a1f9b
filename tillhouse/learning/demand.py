"""Weekly demand forecasting per product, using exponential smoothing with a catalogue-wide seasonal index.

Most products have too few sales for an individual model, so parameters are pooled across the catalogue. The
half-life is selected by backtesting on the weeks before the cutoff, and seasonality comes from the previous year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    rint,
    sequence,
    try_divide,
    when,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import round_to
from tillhouse.model.lines import (
    filter_has_stock_code,
    filter_has_timestamp,
    latest_date,
)
from tillhouse.sources.scratch import materialize

WEEKS_PER_YEAR = 52
# Candidate half-lives, in weeks.
HALF_LIVES = (2, 4, 8, 16)
# Cap weekly units at this multiple of the product's median over weeks with sales, so bulk orders do not skew the level.
PEAK_LIMIT = 6


def forecast_demand(fact: DataFrame, weeks: int = 4, holdout: bool = True) -> DataFrame:
    """Return each product's `forecast_units`, net of returns, for `week_no` 1 to `weeks`.

    With `holdout`, forecast the last weeks of the data, excluding them from training, and also return the observed
    `actual_units`. Otherwise, forecast the weeks after the data ends.
    """
    cutoff = date_sub(latest_date(fact), 7 * weeks if holdout else 0)
    # Week 0 ends on the cutoff.
    weekly = materialize(
        filter_has_stock_code(filter_has_timestamp(fact))
        .withColumn("week_no", ceil(datediff("invoice_timestamp", cutoff) / 7))
        .groupBy("stock_code", "week_no")
        .agg(sum_or_zero("quantity").alias("units"), count("*").alias("lines"))
    )
    history = weekly.filter(col("week_no") <= 0)
    half_life = _select_half_life(history, weeks)
    seasonal_indices = lit(_compute_seasonal_indices(history, weeks, half_life))
    forecast = (
        _compute_smoothed_levels(history, last_week=0)
        .select(
            "stock_code",
            f"level_{half_life}",
            posexplode(seasonal_indices).alias("ahead", "season"),
        )
        .select(
            "stock_code",
            (col("ahead") + 1).cast("long").alias("week_no"),
            round_to(col(f"level_{half_life}") * col("season"), 3).alias(
                "forecast_units"
            ),
        )
    )
    if not holdout:
        return forecast
    actual = coalesce("units", lit(0)).alias("actual_units")
    return forecast.join(weekly, ["stock_code", "week_no"], "left").select(
        *forecast.columns, actual
    )


def demand_quality(forecast: DataFrame) -> DataFrame:
    """Evaluate a holdout forecast, returning one row with total and mean absolute error and forecast/actual totals."""
    error = F.abs(col("forecast_units") - col("actual_units"))
    return forecast.agg(
        F.sum(error).alias("absolute_error"),
        avg(error).alias("mean_absolute_error"),
        F.sum("forecast_units").alias("forecast_total"),
        F.sum("actual_units").alias("actual_total"),
    )


def _compute_smoothed_levels(history: DataFrame, last_week: int) -> DataFrame:
    """Compute smoothed weekly units per product and half-life, from the product's first week to `last_week`."""
    # Window partitions stay small, with at most one row per calendar week.
    median_units = percentile(when(col("units") > 0, col("units")), 0.5).over(
        Window.partitionBy("stock_code")
    )
    clipped = history.filter(col("week_no") <= last_week).select(
        "stock_code",
        (last_week - col("week_no")).alias("age"),
        greatest(least("units", PEAK_LIMIT * median_units), lit(0)).alias("units"),
    )

    def compute_level(half_life: int) -> Column:
        decay = 0.5 ** (1 / half_life)
        # Sum integer millionths so row order does not matter. Missing weeks still carry weight, as zero demand.
        weighted_sum = F.sum(rint(1e6 * col("units") * F.pow(decay, "age"))) / 1e6
        return weighted_sum * (1 - decay) / (1 - F.pow(decay, F.max("age") + 1))

    return clipped.groupBy("stock_code").agg(
        *(
            compute_level(half_life).alias(f"level_{half_life}")
            for half_life in HALF_LIVES
        )
    )


def _select_half_life(history: DataFrame, weeks: int) -> int:
    """Select the half-life with the lowest absolute error in a backtest on the last `weeks` of history."""
    backtest = _compute_smoothed_levels(history, last_week=-weeks).withColumn(
        "week_no", explode(sequence(lit(1 - weeks), lit(0)))
    )
    with_actuals = backtest.join(history, ["stock_code", "week_no"], "left").fillna(
        {"units": 0}
    )
    errors = (
        sum_or_zero(rint(1e3 * F.abs(col(f"level_{half_life}") - col("units"))))
        for half_life in HALF_LIVES
    )
    return min(zip(with_actuals.agg(*errors).first(), HALF_LIVES))[1]


def _compute_seasonal_indices(
    history: DataFrame, weeks: int, half_life: int
) -> list[float]:
    """Compute each forecast week's seasonal index from the same week last year, or 1 if there were no sales then.

    The index compares that week with the smoothed level a year before the cutoff, using line counts, which are robust
    to bulk orders. Because it is based on a single year, the ratio is damped by taking its square root.
    """
    totals = history.groupBy(lit("all").alias("stock_code"), "week_no").agg(
        F.sum("lines").alias("units")
    )
    level = (
        _compute_smoothed_levels(totals, last_week=-WEEKS_PER_YEAR)
        .select(f"level_{half_life}")
        .scalar()
    )
    forecast_week = col("week_no") + WEEKS_PER_YEAR
    ratios = dict(
        totals.filter(forecast_week.between(1, weeks))
        .select(forecast_week, try_divide("units", level))
        .collect()
    )
    return [(ratios.get(week_no) or 1.0) ** 0.5 for week_no in range(1, weeks + 1)]
