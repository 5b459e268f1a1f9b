"""Machine learning queries. Predictive models use a time-based holdout, and persist and log their evaluation metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import (
    anomalies,
    categories,
    clusters,
    customer_outlook,
    demand,
    elasticity,
    recommendations,
)
from tillhouse.model.gold import dim_products, fact_sales
from tillhouse.plans.models import publish_predictions
from tillhouse.queries.inputs import clean_lines, facts, open_lakehouse, metrics_of


def customer_rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and spend."""
    return clusters.rfm_clusters(metrics_of(clean_lines(spark, data_dir)))


def customer_churn_prediction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each customer's predicted churn probability (no purchase in 90 days) and actual outcome."""
    predictions = customer_outlook.predict_churn(facts(spark, data_dir))
    return publish_predictions(
        open_lakehouse(spark, root),
        "churn",
        predictions,
        customer_outlook.churn_quality,
    )


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each customer's predicted and actual spend over a 90-day horizon."""
    forecast = customer_outlook.forecast_spend(facts(spark, data_dir))
    return publish_predictions(
        open_lakehouse(spark, root), "spend", forecast, customer_outlook.spend_quality
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recommend 10 products per customer, excluding those they have already purchased."""
    train_purchases, holdout_purchases = recommendations.split_purchases(
        clean_lines(spark, data_dir)
    )
    recommender = recommendations.Recommender(train_purchases)
    evaluate = partial(recommender.quality, later_purchases=holdout_purchases)
    return publish_predictions(
        open_lakehouse(spark, root),
        "recommendations",
        recommender.recommend(),
        evaluate,
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each product's predicted and actual units sold over a four-week horizon."""
    forecast = demand.forecast_demand(facts(spark, data_dir))
    return publish_predictions(
        open_lakehouse(spark, root), "demand", forecast, demand.demand_quality
    )


def product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return elasticity.price_elasticity(facts(spark, data_dir))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices by anomaly score relative to their customer and product baselines."""
    return anomalies.invoice_anomaly_scores(facts(spark, data_dir))


def product_category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a category for each product from product names and co-purchases."""
    lines = clean_lines(spark, data_dir)
    return categories.discover_categories(fact_sales(lines), dim_products(lines))
