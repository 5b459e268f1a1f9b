"""Export of the gold tables as plain Parquet at fixed paths, for tools that cannot read this library's commits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.aggregates import sum_cents
from tillhouse.functions.money import from_cents
from tillhouse.model.gold import CONTROL_COLUMNS, fact_sales
from tillhouse.plans.lakehouse import Lakehouse, read_star_schema
from tillhouse.sources import files
from tillhouse.sources.layers import size_balanced_scans
from tillhouse.sources.scratch import materialize


def export_gold(lakehouse: Lakehouse, folder: str) -> DataFrame:
    """Export one commit's three gold tables to `folder/NAME` and return their columns, row counts and control totals.

    Overwrites any previous export by this application; a table is complete once its `_SUCCESS` marker is rewritten.
    Files from any other writer, including an earlier application, are never deleted: FileExistsError is raised before
    anything is written.
    """
    spark = lakehouse.spark
    gold = read_star_schema(lakehouse.layer("gold"))
    tables = gold._replace(fact_sales=fact_sales(gold.fact_sales))._asdict()
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in tables}
    existing_files = [
        file for path in paths.values() for file in _list_files(spark, path)
    ]
    if external_files := [file for file in existing_files if not files.is_own(file)]:
        raise FileExistsError(
            f"{external_files[0]} is not from this run. Clear {folder} or export to another folder."
        )

    for file in existing_files:
        files.remove_created_path(spark, file)
    for name, df in tables.items():
        with size_balanced_scans(spark):
            df.write.mode("append").parquet(paths[name])
        for file in _list_files(spark, paths[name]):
            files.note_as_own(file)
    totals = (
        _control_totals(name, spark.read.parquet(path)) for name, path in paths.items()
    )
    return materialize(reduce(DataFrame.unionByName, totals))


def _list_files(spark: SparkSession, path: str) -> list[str]:
    return [f"{path}/{name}" for name in files.list_names(spark, path)]


def _control_totals(name: str, exported: DataFrame) -> DataFrame:
    return exported.agg(
        lit(name).alias("table_name"),
        lit(",".join(exported.columns)).alias("column_names"),
        count("*").alias("row_count"),
        from_cents(sum_cents(CONTROL_COLUMNS[name])).alias("control_total"),
    )
