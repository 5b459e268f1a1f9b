"""Customer churn prediction and spend forecasting.

Both models train on point-in-time snapshots to avoid data leakage. Features use the history up to each snapshot
date, and labels come from the period after it. One snapshot is a year old, so training covers the same season.
With `holdout`, the last `horizon` days are excluded from the features and training data and used as the test set.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    least,
    lit,
    log1p,
    median,
    when,
)

from tillhouse.functions.aggregates import sum_money, sum_or_zero
from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import from_cents, ratio, round_to
from tillhouse.learning.evaluation import area_under_roc, correlation, with_mean_rank
from tillhouse.model.gold import spend_cents
from tillhouse.model.lines import filter_has_timestamp
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 90
DAYS_PER_YEAR = 365
RIDGE_PENALTY = 1e-3
# Coefficients are rounded to this many decimal places because further digits depend on task completion order.
COEFFICIENT_DECIMALS = 6


def predict_churn(
    fact: DataFrame, horizon: int = HORIZON_DAYS, holdout: bool = True
) -> DataFrame:
    """Predict each buyer's `churn_probability` (no purchase within `horizon` days) using logistic regression.

    With `holdout`, also return the observed outcome as `churned`.
    """
    snapshots = _build_snapshots(fact, horizon, holdout)
    churned = col("days_after") == 0
    probability = _fit_glm(snapshots, churned, "binomial", without_data=0.5)
    scored = _filter_current_snapshots(snapshots).select(
        "customer_id", probability.alias("churn_probability"), churned.alias("churned")
    )
    return scored if holdout else scored.drop("churned")


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Evaluate holdout churn predictions, returning one row with ROC AUC and the predicted and actual churn rates."""
    return with_mean_rank(predictions, "churn_probability", "rank").agg(
        count("*").alias("customers"),
        area_under_roc("rank", "churned").alias("area_under_roc"),
        avg("churn_probability").alias("predicted_share"),
        avg(col("churned").cast("int")).alias("churned_share"),
    )


def forecast_spend(
    fact: DataFrame, horizon: int = HORIZON_DAYS, holdout: bool = True
) -> DataFrame:
    """Return each buyer's `predicted_spend` over `horizon` days: expected purchase days times typical daily spend.

    Purchase days are predicted by Poisson regression. With `holdout`, also return the observed `actual_spend`.
    """
    snapshots = _build_snapshots(fact, horizon, holdout)
    purchase_days = least(
        _fit_glm(snapshots, col("days_after"), "poisson", without_data=1.0),
        lit(horizon),
    )
    # One mistyped order can dominate a customer's mean, so cap the mean at three times the median.
    daily_spend = from_cents(least(ratio("cents", "days"), 3 * col("median_cents")))
    scored = _filter_current_snapshots(snapshots).select(
        "customer_id",
        round_to(purchase_days * daily_spend, 2).alias("predicted_spend"),
        from_cents("cents_after").alias("actual_spend"),
    )
    return scored if holdout else scored.drop("actual_spend")


def spend_quality(forecast: DataFrame) -> DataFrame:
    """Evaluate a holdout spend forecast, returning one row with rank correlation, MAE and predicted/actual totals."""
    ranked = with_mean_rank(forecast, "predicted_spend", "predicted_rank")
    return with_mean_rank(ranked, "actual_spend", "actual_rank").agg(
        count("*").alias("customers"),
        correlation("predicted_rank", "actual_rank").alias("rank_correlation"),
        avg(F.abs(col("predicted_spend") - col("actual_spend"))).alias(
            "mean_absolute_error"
        ),
        sum_money("predicted_spend").alias("predicted_total"),
        sum_money("actual_spend").alias("actual_total"),
    )


def _build_snapshots(fact: DataFrame, horizon: int, holdout: bool) -> DataFrame:
    """Build point-in-time features and labels per buyer and snapshot date (`days_back` days before the cutoff)."""
    daily = materialize(
        filter_has_timestamp(fact)
        .groupBy("customer_id", truncate_to_day("invoice_timestamp").alias("day"))
        .agg(
            F.min("is_cancellation").alias("only_returns"),
            sum_or_zero(spend_cents()).alias("cents"),
        )
    )
    cutoff = date_sub(daily.agg(F.max("day")).scalar(), horizon if holdout else 0)
    snapshot_offsets = sorted(
        {0, horizon, 2 * horizon, 3 * horizon, max(horizon, DAYS_PER_YEAR)}
    )
    age = col("age")
    is_history = age >= 0

    def decayed_count(half_life: int) -> Column:
        # Sum integer millionths so the result is independent of row order.
        return F.sum(when(is_history, floor(1e6 * F.pow(0.5, age / half_life)))) / 1e6

    return materialize(
        daily.filter(~col("only_returns"))
        .withColumn("days_back", explode(lit(snapshot_offsets)))
        .withColumn("age", datediff(cutoff, "day") - col("days_back"))
        .filter(age >= -horizon)
        .groupBy("customer_id", "days_back")
        .agg(
            count_if(is_history).alias("days"),
            F.min(when(is_history, age)).alias("recency"),
            F.max(age).alias("tenure"),
            decayed_count(45).alias("short_momentum"),
            decayed_count(180).alias("long_momentum"),
            count_if(
                is_history & age.between(DAYS_PER_YEAR - horizon, DAYS_PER_YEAR - 1)
            ).alias("days_last_season"),
            F.sum(when(is_history, col("cents"))).alias("cents"),
            median(when(is_history, col("cents"))).alias("median_cents"),
            count_if(~is_history).alias("days_after"),
            sum_or_zero(when(~is_history, col("cents"))).alias("cents_after"),
        )
        .filter(col("days") > 0)
    )


def _filter_current_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(col("days_back") == 0)


def _build_features() -> dict[str, Column]:
    base_cols = (
        "days",
        "recency",
        "tenure",
        "short_momentum",
        "long_momentum",
        "days_last_season",
        "median_cents",
    )
    purchases_missed = col("recency") * col("days") / (col("tenure") + 30)
    return {name: log1p(name) for name in base_cols} | {
        "purchases_missed": log1p(purchases_missed)
    }


def _fit_glm(
    snapshots: DataFrame, label: Column, family: str, without_data: float
) -> Column:
    """Fit a GLM on the historical snapshots and return a column expression that scores any snapshot."""
    features = _build_features()
    training = snapshots.filter(col("days_back") > 0).select(
        label.cast("double").alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    variation_checks = (
        (F.min(name) < F.max(name)).alias(name) for name in training.columns
    )
    summary = training.agg(avg("label").alias("mean"), *variation_checks).first()
    varying_cols = [name for name in features if summary[name]]
    if not (summary["label"] and varying_cols):
        return lit(without_data if summary["mean"] is None else summary["mean"])

    regression = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY)
    model = regression.fit(
        VectorAssembler(inputCols=varying_cols, outputCol="features").transform(
            training
        )
    )
    terms = zip(
        [model.intercept, *model.coefficients],
        [lit(1.0), *(features[name] for name in varying_cols)],
    )
    linear_predictor = sum(
        value * round(float(weight), COEFFICIENT_DECIMALS) for weight, value in terms
    )
    return (
        1 / (1 + exp(-linear_predictor))
        if family == "binomial"
        else exp(linear_predictor)
    )
