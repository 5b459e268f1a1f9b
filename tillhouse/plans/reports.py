"""On-demand reports built from the current gold tables, including corrections and merged feed lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tillhouse.analytics import (
    baskets,
    cohorts,
    customers,
    kpis,
    migration,
    products,
    returns,
    rfm,
    sketches,
)
from tillhouse.learning import anomalies, categories, clusters, elasticity
from tillhouse.model import history, quality
from tillhouse.model.gold import StarSchema, audit
from tillhouse.plans.lakehouse import Lakehouse, read_star_schema

Report = Callable[[StarSchema], DataFrame]


def _fact_report(report_fn: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda gold: report_fn(gold.fact_sales)


def _rfm_report(report_fn: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda gold: report_fn(rfm.rfm_metrics(gold.dim_customers))


def segments(gold: StarSchema) -> DataFrame:
    """Return the RFM metrics and segment of each paying customer, without the monetary score."""
    return rfm.rfm_segments(
        rfm.rfm_metrics(gold.dim_customers), scores=rfm.SEGMENT_SCORE_COLUMNS
    )


REPORTS: dict[str, Report] = {
    "gold_audit": audit,
    "gold_integrity_checks": quality.integrity_checks,
    "price_outlier_lines": _fact_report(quality.price_outlier_lines),
    "sales_kpis": _fact_report(kpis.sales_kpis),
    "invoice_totals": _fact_report(kpis.invoice_totals),
    "monthly_kpi_trend": _fact_report(kpis.monthly_kpi_trend),
    "rolling_30_day_kpis": lambda gold: kpis.compute_rolling_kpis(
        gold.fact_sales, days=30
    ),
    "approx_order_value_quantiles": _fact_report(sketches.order_value_quantiles),
    "invoice_anomaly_scores": _fact_report(anomalies.invoice_anomaly_scores),
    "top_products": lambda gold: products.top_products(
        gold.fact_sales, gold.dim_products
    ),
    "top_products_by_units": lambda gold: products.top_products(
        gold.fact_sales, gold.dim_products, by="units_sold"
    ),
    "top_products_gross": lambda gold: products.top_products(
        gold.fact_sales, gold.dim_products, gross=True
    ),
    "top_products_by_segment": lambda gold: products.top_products_by_segment(
        gold.fact_sales, gold.dim_products, segments(gold)
    ),
    "product_abc_classes": _fact_report(products.abc_classes),
    "revenue_bridge": _fact_report(products.revenue_bridge),
    "product_price_history": _fact_report(history.product_price_history),
    "product_price_elasticity": _fact_report(elasticity.price_elasticity),
    "product_return_rates": lambda gold: returns.compute_product_return_rates(
        gold.fact_sales, gold.dim_products
    ),
    "returns_matched_to_purchases": _fact_report(returns.match_to_purchases),
    "excess_returns": _fact_report(returns.excess_returns),
    "product_pair_affinity": _fact_report(baskets.pair_affinity),
    "frequent_product_sets": _fact_report(baskets.frequent_sets),
    "approx_frequent_products": _fact_report(sketches.frequent_products),
    "product_category_discovery": lambda gold: categories.discover_categories(
        gold.fact_sales, gold.dim_products
    ),
    "rfm_metrics": lambda gold: rfm.rfm_metrics(gold.dim_customers),
    "rfm_scores": _rfm_report(rfm.rfm_scores),
    "rfm_segments": _rfm_report(rfm.rfm_segments),
    "rfm_segments_by_country": _rfm_report(
        lambda metrics: rfm.rfm_segments(metrics, within=["country"])
    ),
    "approx_rfm_scores": _rfm_report(sketches.threshold_scores),
    "customer_rfm_clusters": _rfm_report(clusters.rfm_clusters),
    "rfm_segment_report": lambda gold: rfm.build_segment_report(segments(gold)),
    "segment_revenue": lambda gold: rfm.compute_segment_revenue(segments(gold)),
    "rfm_scatter_sample": lambda gold: rfm.sample_by_segment(segments(gold)),
    "rfm_segment_migration": _fact_report(migration.segment_migration),
    "segment_mix_projection": lambda gold: migration.project_segment_mix(
        migration.segment_migration(gold.fact_sales)
    ),
    "customer_spend_concentration": lambda gold: customers.compute_spend_concentration(
        gold.dim_customers
    ),
    "customer_net_spend": _fact_report(returns.customer_net_spend),
    "customer_repurchase_gaps": _fact_report(customers.repurchase_gaps),
    "second_purchase_survival": _fact_report(customers.second_purchase_survival),
    "customer_cohorts": _fact_report(cohorts.customer_cohorts),
    "cohort_activity": _fact_report(cohorts.cohort_activity),
    "cohort_counts": lambda gold: cohorts.count_cohort_users(
        cohorts.cohort_activity(gold.fact_sales)
    ),
    "cohort_retention": _fact_report(cohorts.cohort_retention),
    "cohort_matrix": lambda gold: cohorts.cohort_matrix(
        cohorts.cohort_retention(gold.fact_sales)
    ),
    "cohort_summary_report": _fact_report(cohorts.cohort_summary),
    "cohort_retention_by_country": lambda gold: cohorts.compute_retention_by_country(
        gold.fact_sales, gold.dim_customers
    ),
    "cohort_revenue_curve": _fact_report(cohorts.revenue_curve),
    "customer_growth_accounting": _fact_report(cohorts.growth_accounting),
}


def build_report(lakehouse: Lakehouse, name: str) -> DataFrame:
    """Build one of the `REPORTS` using only the latest gold commit, or raise an error listing any missing tables."""
    if name not in REPORTS:
        raise ValueError(
            f"{name!r} is not among the reports that need only gold: {', '.join(REPORTS)}"
        )
    return REPORTS[name](read_star_schema(lakehouse.layer("gold")))


def unpivot_report(name: str, report: DataFrame, key: str | None) -> DataFrame:
    """Unpivot to one row per `report`, `item` (key or 'all') and `measure`, with a numeric `figure` or text `label`."""

    def build_cell(measure: str, is_string: bool):
        numeric_value, label = (
            (lit(None), col(measure)) if is_string else (col(measure), lit(None))
        )
        values = numeric_value.cast("double").alias("figure"), label.cast(
            "string"
        ).alias("label")
        return struct(lit(measure).alias("measure"), *values)

    cells = [
        build_cell(measure, dtype == "string")
        for measure, dtype in report.dtypes
        if measure != key
    ]
    item = col(key).cast("string") if key else lit("all")
    return report.select(
        lit(name).alias("report"), item.alias("item"), inline(array(*cells))
    )
