"""Build the dashboard tables. They are committed atomically, so readers never see a mix of gold versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tillhouse.analytics import cohorts, kpis, products, rfm
from tillhouse.plans.lakehouse import Lakehouse, read_star_schema
from tillhouse.sources.layers import Layer, Overwrite
from tillhouse.sources.scratch import materialize


def refresh_dashboard(lakehouse: Lakehouse) -> Layer:
    """Overwrite the dashboard tables from the latest gold commit and return the dashboard layer."""
    gold = lakehouse.layer("gold")
    star_schema = read_star_schema(gold)
    segments_df = materialize(
        rfm.rfm_segments(rfm.rfm_metrics(star_schema.dim_customers))
    )
    dashboard_tables = {
        "kpis": kpis.sales_kpis(star_schema.fact_sales),
        "customer_segments": segments_df,
        "segment_revenue": rfm.compute_segment_revenue(segments_df),
        "retention_matrix": cohorts.cohort_matrix(
            cohorts.cohort_retention(star_schema.fact_sales), label="M+{}"
        ),
        "top_products": products.top_products(
            star_schema.fact_sales, star_schema.dim_products
        ),
    }
    dashboard = lakehouse.layer("dashboard")
    dashboard.commit(
        {name: Overwrite(df) for name, df in dashboard_tables.items()},
        {"gold_version": gold.version},
        fresh=True,
    )
    return dashboard


def dashboard_figures(dashboard: Layer) -> DataFrame:
    """Return the published metrics in long format, with columns `panel`, `item`, `measure` and `figure`."""

    def unpivot_measures(
        panel: str, df: DataFrame, item: Column, measures: Sequence[str]
    ) -> DataFrame:
        measure_cols = (
            col(measure).cast("double").alias(measure) for measure in measures
        )
        labelled_df = df.select(
            lit(panel).alias("panel"), item.alias("item"), *measure_cols
        )
        return labelled_df.unpivot(
            ["panel", "item"], list(measures), "measure", "figure"
        )

    def unpivot_by_first_column(panel: str, table_name: str) -> DataFrame:
        df = dashboard.read(table_name)
        return unpivot_measures(panel, df, df[0], df.columns[1:])

    kpis_df = dashboard.read("kpis")
    panel_dfs = [
        unpivot_measures("kpis", kpis_df, lit("all"), kpis_df.columns),
        unpivot_by_first_column("segments", "segment_revenue"),
        unpivot_by_first_column("retention", "retention_matrix").filter(
            isnotnull("figure")
        ),
        unpivot_by_first_column("products", "top_products"),
    ]
    return reduce(DataFrame.unionByName, panel_dfs)
