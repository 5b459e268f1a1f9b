"""Monthly customer segment transitions and projected segment sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from tillhouse.analytics.rfm import SEGMENT_SCORE_COLUMNS, SEGMENTS, rfm_segments
from tillhouse.functions.dates import (
    truncate_to_day,
    days_between,
    each_month,
    truncate_to_month,
)
from tillhouse.model.gold import spend_cents
from tillhouse.model.lines import filter_has_timestamp
from tillhouse.sources.scratch import materialize


def segment_migration(fact: DataFrame) -> DataFrame:
    """Count customers by month, previous month's segment and month-end segment.

    Segments are computed as of each month end. All months are ranked in one pass, as groups in a single
    distributed sort. Months with no lines have no segment changes, so they are forward-filled instead of ranked.
    """
    customer_snapshots = materialize(_build_monthly_snapshots(fact))
    # One row per calendar month that has lines.
    active_months = materialize(
        customer_snapshots.groupBy(col("month").alias("snapshot_month"))
        .agg(date_add(F.max("last_day"), 1).alias("snapshot_day"))
        .withColumn(
            "next_snapshot",
            lead("snapshot_month").over(Window.orderBy("snapshot_month")),
        )
    )
    all_snapshots = active_months.agg(
        collect_list(struct("snapshot_month", "snapshot_day"))
    ).scalar()
    applicable_snapshots = F.filter(
        "snapshots",
        lambda snapshot: (snapshot.snapshot_month >= col("month"))
        & (isnull("next_month") | (snapshot.snapshot_month < col("next_month"))),
    )
    metrics = (
        customer_snapshots.filter(col("spend_cents") > 0)
        .withColumn("snapshots", all_snapshots)
        .select("customer_id", "frequency", "last_day", inline(applicable_snapshots))
        .withColumn("recency_days", days_between("last_day", "snapshot_day"))
        .select("snapshot_month", "customer_id", "recency_days", "frequency")
    )

    # Cumulative spend never decreases, so a customer who is scored once is scored in every later month.
    previous_segment = lag("customer_segment").over(
        Window.partitionBy("customer_id").orderBy("snapshot_month")
    )
    transitions = (
        rfm_segments(metrics, ["snapshot_month"], SEGMENT_SCORE_COLUMNS)
        .withColumn("from_segment", previous_segment)
        .groupBy(
            "snapshot_month",
            "from_segment",
            col("customer_segment").alias("to_segment"),
        )
        .count()
    )
    return _fill_inactive_months(
        transitions.join(broadcast(active_months), "snapshot_month")
    )


def _build_monthly_snapshots(fact: DataFrame) -> DataFrame:
    """Return last active day, cumulative orders and spend, and next active month per customer and active month."""
    per_invoice = (
        filter_has_timestamp(fact)
        .groupBy(
            "customer_id",
            "invoice_no",
            truncate_to_month("invoice_timestamp").alias("month"),
        )
        .agg(
            F.max(truncate_to_day("invoice_timestamp")).alias("last_day"),
            F.sum(spend_cents()).alias("cents"),
        )
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    per_month = (
        per_invoice.withColumn(
            "is_new", isnotnull("invoice_no") & (col("month") == first_month)
        )
        .groupBy("customer_id", "month")
        .agg(
            F.max("last_day").alias("last_day"),
            F.sum("cents").alias("cents"),
            count_if("is_new").alias("orders"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return per_month.select(
        "customer_id",
        "month",
        "last_day",
        F.sum("orders").over(customer_window).alias("frequency"),
        F.sum("cents").over(customer_window).alias("spend_cents"),
        lead("month").over(customer_window).alias("next_month"),
    )


def _fill_inactive_months(transitions: DataFrame) -> DataFrame:
    fill_end_month = coalesce(add_months("next_snapshot", -1), col("snapshot_month"))
    from_segment = when(
        col("month") == col("snapshot_month"), col("from_segment")
    ).otherwise(col("to_segment"))
    return (
        transitions.withColumn(
            "month", explode(each_month(col("snapshot_month"), fill_end_month))
        )
        .groupBy(
            col("month").alias("snapshot_month"),
            from_segment.alias("from_segment"),
            "to_segment",
        )
        .agg(F.sum("count").alias("customer_count"))
    )


def project_segment_mix(migration: DataFrame, months: int = 12) -> DataFrame:
    """Project segment sizes for current customers over the next `months`, using historical monthly transition rates.

    Spark aggregates the history to at most 6 x 5 counts, so the Markov chain can be computed on the driver.
    """
    is_latest = col("snapshot_month") == F.max("snapshot_month").over(
        Window.partitionBy()
    )
    transition_totals = (
        migration.withColumn(
            "current", when(is_latest, col("customer_count")).otherwise(0)
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.sum("customer_count"), F.sum("current"))
    )
    transition_counts, segment_sizes = np.zeros(
        (len(SEGMENTS), len(SEGMENTS))
    ), np.zeros(len(SEGMENTS))
    for (
        from_segment,
        to_segment,
        total_count,
        current_count,
    ) in transition_totals.collect():
        segment_sizes[SEGMENTS.index(to_segment)] += current_count
        if from_segment is not None:
            transition_counts[
                SEGMENTS.index(from_segment), SEGMENTS.index(to_segment)
            ] = total_count
    # Treat a segment never observed as a transition source as an absorbing state.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for months_ahead in range(months + 1):
        rows += [
            {
                "months_ahead": months_ahead,
                "customer_segment": segment,
                "expected_customers": expected,
            }
            for segment, expected in zip(SEGMENTS, segment_sizes)
        ]
        segment_sizes = segment_sizes @ transition_matrix
    return migration.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
