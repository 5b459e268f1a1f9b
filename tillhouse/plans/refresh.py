"""Refresh of the retention and segment tables, with change logs.

Each update appends its changes to a change log table in the same commit, tagged with that commit's `gold_version`.
Downstream consumers can therefore read the log at any time without missing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.analytics import cohorts, rfm
from tillhouse.model.lines import filter_has_timestamp
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.plans.dimensions import CUSTOMERS
from tillhouse.sources.layers import Append, TableWrite, Layer, Overwrite
from tillhouse.sources.scratch import materialize

RETENTION = "cohort_retention"
ACTIVE_MONTHS = "active_months"
SEGMENTS = "customer_segments"
RETENTION_CHANGES = "cohort_retention_changes"
SEGMENT_CHANGES = "customer_segment_changes"
CELL_KEY = ["cohort", "month_number"]


def retention_tables(lines: DataFrame) -> dict[str, TableWrite]:
    """Return the writes that overwrite the retention table and the per-customer active months used to refresh it."""
    months = materialize(cohorts.get_active_months(filter_has_timestamp(lines)))
    return {
        RETENTION: Overwrite(cohorts.with_retention_rate(_cell_counts(months))),
        ACTIVE_MONTHS: Overwrite(months),
    }


def store_retention(gold: Layer, lines: DataFrame) -> None:
    """Initialize the retention table from historical lines. No-op if the table exists."""
    if RETENTION not in gold:
        gold.commit(retention_tables(lines))


def refresh_retention(gold: Layer, lines: DataFrame) -> None:
    """Merge new cleaned lines into the retention table and log the changed cells with their old and new values.

    Counts change only for customers with a new active month: their old counts are subtracted and the new ones added.
    This also handles a late-arriving line that moves a customer to an earlier cohort.
    """
    incoming_months = materialize(
        cohorts.get_active_months(filter_has_timestamp(lines))
    )
    customers = incoming_months.select("customer_id").distinct()
    existing_months = materialize(
        lookup_join(gold.read(ACTIVE_MONTHS), customers, ["customer_id"], "left_semi")
    )
    added_months = materialize(
        incoming_months.join(existing_months, incoming_months.columns, "left_anti")
    )
    if RETENTION_CHANGES not in gold or not added_months.isEmpty():
        _recompute_retention(
            gold,
            existing_months,
            existing_months.unionByName(added_months),
            Append(added_months),
        )


def restate_retention(gold: Layer, affected_keys: BloomFilter, fact: DataFrame) -> None:
    """Recompute retention for the affected customers from the corrected `fact` table and log the changed cells."""
    existing = gold.read(ACTIVE_MONTHS)
    updated = materialize(
        cohorts.get_active_months(filter_has_timestamp(affected_keys.candidates(fact)))
    )
    _recompute_retention(
        gold,
        affected_keys.candidates(existing),
        updated,
        Overwrite(affected_keys.others(existing).unionByName(updated)),
    )


def latest_changes(gold: Layer, name: str) -> DataFrame:
    """Return the rows appended to `RETENTION_CHANGES` or `SEGMENT_CHANGES` by the latest update."""
    return (
        gold.read(name)
        .filter(col("gold_version") == gold.notes[name])
        .drop("gold_version")
    )


def _recompute_retention(
    gold: Layer, old_months: DataFrame, new_months: DataFrame, months_write: TableWrite
) -> None:
    before = gold.read(RETENTION)
    counts = (
        before.drop("retention_rate")
        .unionByName(
            _cell_counts(old_months).withColumn("active_users", -col("active_users"))
        )
        .unionByName(_cell_counts(new_months))
        .groupBy(*CELL_KEY)
        .agg(F.sum("active_users").alias("active_users"))
        .filter(col("active_users") > 0)
    )
    with gold.transaction():
        gold.commit(
            {
                RETENTION: Overwrite(cohorts.with_retention_rate(counts)),
                ACTIVE_MONTHS: months_write,
            }
        )
        _append_change_log(
            gold, RETENTION_CHANGES, _changed_cells(before, gold.read(RETENTION))
        )


def _append_change_log(gold: Layer, name: str, changes: DataFrame) -> None:
    version = gold.version + 1
    gold.commit(
        {name: Append(changes.withColumn("gold_version", lit(version)))},
        notes={name: version},
    )


def _changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select(
        *CELL_KEY, struct("active_users", "retention_rate").alias("old")
    )
    new = after.select(*CELL_KEY, struct("active_users", "retention_rate").alias("new"))
    return (
        old.join(new, CELL_KEY, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            *CELL_KEY,
            col("old.active_users").alias("old_active_users"),
            col("new.active_users").alias("new_active_users"),
            col("old.retention_rate").alias("old_retention_rate"),
            col("new.retention_rate").alias("new_retention_rate"),
        )
    )


def _cell_counts(months: DataFrame) -> DataFrame:
    return cohorts.count_cohort_users(cohorts.with_cohort(months))


def store_segments(gold: Layer) -> None:
    """Initialize the RFM scores and segments from the customer dimension. No-op if the table exists."""
    if SEGMENTS not in gold:
        _score(gold)


def refresh_segments(gold: Layer) -> None:
    """Recompute RFM scores after a customer dimension update and log the customers whose segment changed.

    Quintiles are relative, so all customers are rescored: a customer can change segment without a new purchase.
    """
    before = gold.read(SEGMENTS).select(
        "customer_id", col("customer_segment").alias("old_segment")
    )
    with gold.transaction():
        _score(gold)
        segment_changes = (
            gold.read(SEGMENTS)
            .withColumnRenamed("customer_segment", "new_segment")
            .join(before, "customer_id", "full")
            .filter(~col("old_segment").eqNullSafe(col("new_segment")))
            .select(
                "customer_id",
                "old_segment",
                "new_segment",
                "recency_days",
                "frequency",
                "monetary",
            )
        )
        _append_change_log(gold, SEGMENT_CHANGES, segment_changes)


def _score(gold: Layer) -> None:
    gold.commit(
        {
            SEGMENTS: Overwrite(
                rfm.rfm_segments(rfm.rfm_metrics(gold.read(CUSTOMERS.name)))
            )
        }
    )
