"""Incremental load queries. Each builds a table from historical data and then applies updates to it.

Rerunning with the same `root` reuses the existing table and applies only the missing changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.model.silver import clean
from tillhouse.plans import dimensions, facts, refresh, reports, updates
from tillhouse.plans.export import export_gold
from tillhouse.queries.inputs import clean_lines, open_lakehouse, ensure_gold
from tillhouse.sources.landing import invoice_corrections, invoice_feed, invoice_lines

# Reports built from the persisted gold tables, mapped to their row key column.
REPORT_KEYS = {
    "sales_kpis": None,
    "rfm_segments": "customer_id",
    "cohort_matrix": "cohort",
    "top_products": "product_name",
    "product_return_rates": "stock_code",
}


def fact_sales_incremental_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the feed into the fact table in batches and return monthly totals."""
    gold = open_lakehouse(spark, root).layer("gold")
    facts.store_facts(gold, clean_lines(spark, data_dir))
    facts.backfill_feed(gold, invoice_feed(spark, data_dir))
    return facts.load_summary(gold.read(facts.FACTS))


def fact_sales_corrections_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge back-office corrections into the fact table and return the updated table."""
    gold = open_lakehouse(spark, root).layer("gold")
    facts.store_facts(gold, clean_lines(spark, data_dir))
    facts.merge_corrections(gold, invoice_corrections(spark, data_dir))
    return gold.read(facts.FACTS)


def dim_customers_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the feed into the customer dimension and return each row with its merge action."""
    gold = open_lakehouse(spark, root).layer("gold")
    dimensions.store_customers(gold, clean_lines(spark, data_dir))
    dimensions.merge_customers(gold, invoice_feed(spark, data_dir))
    return dimensions.with_merge_action(gold, dimensions.CUSTOMERS)


def dim_products_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the feed into the product dimension and return each row with its merge action."""
    gold = open_lakehouse(spark, root).layer("gold")
    dimensions.store_products(gold, clean_lines(spark, data_dir))
    dimensions.merge_products(gold, invoice_feed(spark, data_dir))
    return dimensions.with_merge_action(gold, dimensions.PRODUCTS)


def cohort_retention_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the retention table from the feed and return the changed cells."""
    gold = open_lakehouse(spark, root).layer("gold")
    refresh.store_retention(gold, clean_lines(spark, data_dir))
    refresh.refresh_retention(gold, clean(invoice_feed(spark, data_dir)))
    return refresh.latest_changes(gold, refresh.RETENTION_CHANGES)


def rfm_segment_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh RFM segments from the feed and return the customers whose segment changed."""
    gold = open_lakehouse(spark, root).layer("gold")
    dimensions.store_customers(gold, clean_lines(spark, data_dir))
    refresh.store_segments(gold)
    with gold.transaction():
        if (
            dimensions.merge_customers(gold, invoice_feed(spark, data_dir))
            or refresh.SEGMENT_CHANGES not in gold
        ):
            refresh.refresh_segments(gold)
    return refresh.latest_changes(gold, refresh.SEGMENT_CHANGES)


def dimensions_after_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply corrections and return the customer and product dimension rows with their change type."""
    lakehouse = ensure_gold(open_lakehouse(spark, root), invoice_lines(spark, data_dir))
    updates.apply_corrections(lakehouse, invoice_corrections(spark, data_dir))
    gold = lakehouse.layer("gold")
    customers = dimensions.with_row_change(gold, dimensions.CUSTOMERS).withColumn(
        "dimension", lit("customer")
    )
    products = dimensions.with_row_change(gold, dimensions.PRODUCTS).withColumn(
        "dimension", lit("product")
    )
    combined = customers.unionByName(products, allowMissingColumns=True)
    key_columns = ["dimension", "customer_id", "stock_code"]
    return combined.select(
        *key_columns, *combined.drop(*key_columns, "row_change").columns, "row_change"
    )


def reports_from_stored_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply corrections and the feed to gold, then return five reports unpivoted to one row per cell."""
    lakehouse = ensure_gold(
        open_lakehouse(spark, root), invoice_lines(spark, data_dir), for_feed=True
    )
    updates.apply_corrections(lakehouse, invoice_corrections(spark, data_dir))
    updates.apply_feed(lakehouse, invoice_feed(spark, data_dir), with_reports=False)
    unpivoted = (
        reports.unpivot_report(name, reports.build_report(lakehouse, name), key)
        for name, key in REPORT_KEYS.items()
    )
    return reduce(DataFrame.unionByName, unpivoted)


def gold_plain_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export gold as plain Parquet before and after corrections, and return totals for each export's paths."""
    lakehouse = ensure_gold(open_lakehouse(spark, root), invoice_lines(spark, data_dir))

    def run_export(export_no: int) -> DataFrame:
        return export_gold(lakehouse, f"{lakehouse.root}/export").select(
            lit(export_no).cast("long").alias("export_no"), "*"
        )

    first_export = run_export(1)
    updates.apply_corrections(lakehouse, invoice_corrections(spark, data_dir))
    return first_export.unionByName(run_export(2))
