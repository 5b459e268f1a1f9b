"""Erasure of inactive customers' ids from bronze, silver and gold, so that a rebuild cannot restore them."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    isnull,
    lit,
    when,
)

from tillhouse.functions.aggregates import sum_cents
from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import from_cents
from tillhouse.model import silver
from tillhouse.model.gold import CONTROL_COLUMNS
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.plans import facts, stages
from tillhouse.plans.lakehouse import LINES, Lakehouse
from tillhouse.sources import files
from tillhouse.sources.layers import Overwrite
from tillhouse.sources.scratch import get_checkpoint_dir

log = logging.getLogger(__name__)

INACTIVE_DAYS = 365
# Maps each table in the erasure report to its (layer, table name, amount column).
TABLES = {
    "bronze": ("bronze", LINES, None),
    "silver_clean": ("silver", LINES, "total_amount"),
    **{
        name: ("gold", name, amount_col) for name, amount_col in CONTROL_COLUMNS.items()
    },
}


class ErasureError(Exception):
    """Raised when an erasure cannot be started or completed."""


def inactive_customers(bronze: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Return customers whose latest dated raw line, at any price, is more than `days` before the latest valid line."""
    latest_date = truncate_to_day(F.max("invoicedate"))
    cutoff = (
        bronze.filter(silver.is_valid_line()).agg(date_sub(latest_date, days)).scalar()
    )
    last_seen = (
        bronze.filter(silver.has_customer())
        .groupBy(silver.customer_id())
        .agg(latest_date.alias("day"))
    )
    return last_seen.filter(col("day") < cutoff).select("customer_id")


def erase_inactive(lakehouse: Lakehouse, days: int = INACTIVE_DAYS) -> list[str]:
    """Nullify inactive customers' ids in bronze, rebuild silver and gold, and delete superseded table versions.

    All tables stay readable throughout, and calling again completes an interrupted erasure. Only versions written by
    this application are deleted. The folders of older versions are returned: they still contain the ids until the
    retention job deletes them. Reports, models and streams persisted from the old tables must be regenerated.
    """
    gold = lakehouse.layer("gold")
    if facts.LEDGER.name in gold or facts.VALID_CORRECTIONS in gold:
        raise ErasureError(
            "Gold holds feed lines or corrections that bronze lacks. Fold them into a rebuild first."
        )
    _nullify_bronze_customer_ids(lakehouse, days)
    bronze = lakehouse.layer("bronze")
    if not (erasure_id := bronze.notes.get("erasure")):
        return []

    deduplicate = "copies" in lakehouse.layer("silver").read(LINES).columns
    builders = {
        "silver": lambda: stages.build_silver(
            lakehouse, bronze.read(LINES), deduplicate
        ),
        "gold": lambda: stages.build_gold(lakehouse),
    }
    for name, build in builders.items():
        if lakehouse.layer(name).notes.get("erasure") != erasure_id:
            build()
            lakehouse.layer(name).commit({}, notes={"erasure": erasure_id})

    superseded = [
        folder
        for name in ("bronze", *builders)
        for folder in lakehouse.layer(name).superseded_folders()
    ]
    remaining = [folder for folder in superseded if not files.is_own(folder)]
    for folder in filter(files.is_own, superseded):
        files.remove_created_path(lakehouse.spark, folder)
    if remaining:
        log.warning(
            "%d folders of earlier runs still hold erased ids, such as %s",
            len(remaining),
            remaining[0],
        )
    return remaining


def erasure_report(lakehouse: Lakehouse) -> DataFrame:
    """Return each table's row count before the latest erasure and now, erased customer count and control total."""
    metrics_before = lakehouse.layer("bronze").notes.get("before_erasure")

    def get_previous_metric(metric: str) -> Column:
        if not metrics_before:
            return col(metric)
        return coalesce(
            *(
                when(col("table_name") == name, metrics_before[name][metric])
                for name in TABLES
            )
        ).cast("long")

    return _table_metrics(lakehouse).select(
        "table_name",
        get_previous_metric("rows").alias("rows_before"),
        col("rows").alias("rows_after"),
        (get_previous_metric("customers") - col("customers")).alias("customers_erased"),
        "control_total",
    )


def _nullify_bronze_customer_ids(lakehouse: Lakehouse, days: int) -> None:
    """Nullify inactive ids, staging them in a temp folder instead of a checkpoint to allow immediate deletion."""
    spark = lakehouse.spark
    bronze = lakehouse.layer("bronze")
    lines = bronze.read(LINES)
    temp_folder = files.create_temp_folder(spark, get_checkpoint_dir(spark))
    try:
        inactive_customers(lines, days).write.parquet(f"{temp_folder}/inactive")
        if (inactive := spark.read.parquet(f"{temp_folder}/inactive")).isEmpty():
            return
        id_filter = BloomFilter(inactive)
        keyed = lines.select("*", silver.customer_id())
        flagged = id_filter.candidates(keyed).join(
            inactive.withColumn("is_erased", lit(True)), "customer_id", "left"
        )
        nullified = flagged.withColumn(
            "customerid", when(isnull("is_erased"), col("customerid"))
        )
        updated_lines = (
            id_filter.others(keyed)
            .select(*lines.columns)
            .union(nullified.select(*lines.columns))
        )
        metrics_before = {
            row.table_name: row.asDict() for row in _table_metrics(lakehouse).collect()
        }
        bronze.commit(
            {LINES: Overwrite(updated_lines)},
            notes={"erasure": uuid.uuid4().hex, "before_erasure": metrics_before},
        )
    finally:
        files.remove_created_path(spark, temp_folder)


def _table_metrics(lakehouse: Lakehouse) -> DataFrame:
    def compute_metrics(
        name: str, layer: str, table: str, amount_col: str | None
    ) -> DataFrame:
        df = lakehouse.layer(layer).read(table)
        df = df.select(silver.customer_id()) if layer == "bronze" else df
        customer_count = (
            count_distinct("customer_id")
            if "customer_id" in df.columns
            else lit(None).cast("long")
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("rows"),
            customer_count.alias("customers"),
            (
                from_cents(sum_cents(amount_col))
                if amount_col
                else lit(None).cast("double")
            ).alias("control_total"),
        )

    return reduce(
        DataFrame.unionByName,
        (compute_metrics(name, *spec) for name, spec in TABLES.items()),
    )
