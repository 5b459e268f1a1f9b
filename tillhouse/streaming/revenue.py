"""Streaming revenue metrics. Each micro-batch reads and writes only the affected totals and days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tillhouse.analytics.kpis import aggregate_to_order_grain, with_avg_order_value
from tillhouse.functions.aggregates import sum_cents, sum_or_zero
from tillhouse.functions.dates import (
    MINUTES_PER_DAY,
    truncate_to_day,
    truncate_to_hour,
    minutes_interval,
)
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.model.lines import filter_has_timestamp
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.sources.layers import TableWrite, Layer, Overwrite
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.dedup import (
    clean_feed,
    explode_distinct_markers,
    deduplicate_by_key,
)
from tillhouse.streaming.output import StreamOutput
from tillhouse.streaming.tables import KeyedTable, append_or_compact, read_batch_days

HOURLY_REVENUE = KeyedTable("hourly_revenue", ("hour_start", "country"))
SEGMENT_REVENUE = KeyedTable("segment_revenue", ("invoice_day", "customer_segment"))
HISTORY_KEYS = "history_keys"
SEGMENT_ORDERS = "segment_orders"
UNSCORED = "Unscored"
# Maps each distinct-count input column to its output alias.
DISTINCT_COUNT_ALIASES = {
    "invoice_no": "total_orders",
    "customer_id": "active_customers",
}
MARKER_COLUMNS = ("line_id", *DISTINCT_COUNT_ALIASES)
# Batches with more distinct buckets fall back to a full scan of the history keys, with the same result.
MAX_PROBED_BUCKETS = 500


def start_kpis(feed: DataFrame, output: StreamOutput, history: DataFrame) -> None:
    """Start publishing KPIs over the `history` fact table and the feed after each micro-batch.

    The first run reduces `history` to one row of totals and a table of its order, customer and feed line keys.
    The state store holds only keys from the feed. Keys new to the state store are anti-joined against that table
    to avoid double counting.
    """
    if "totals" not in (tables := output.tables()):
        _initialize_kpis(tables, history)
    lines = clean_feed(feed).select(
        "line_id", to_cents("total_amount").alias("cents"), *DISTINCT_COUNT_ALIASES
    )
    output.maintain(
        deduplicate_by_key(
            explode_distinct_markers(lines, [], list(DISTINCT_COUNT_ALIASES)),
            MARKER_COLUMNS,
        ),
        "append",
        _update_kpis,
    )


def _initialize_kpis(tables: Layer, history: DataFrame) -> None:
    line_id = col("line_id") if "line_id" in history.columns else lit(None).cast("long")
    partial_totals = materialize(
        aggregate_to_order_grain(history, line_id.alias("line_id"))
    )
    markers = _with_marker(
        partial_totals.groupingSets(
            [[name] for name in MARKER_COLUMNS], *MARKER_COLUMNS
        ).count()
    )
    with tables.transaction():
        tables.commit(
            {
                HISTORY_KEYS: Overwrite(
                    markers.select("bucket", "mark").orderBy("bucket")
                )
            }
        )
        total_cents = partial_totals.agg(F.sum("cents")).scalar().alias("cents")
        tables.commit(
            _build_kpi_writes(
                tables.read(HISTORY_KEYS)
                .select("mark.*")
                .agg(*_count_expressions())
                .select(total_cents, "*")
            )
        )


def _update_kpis(tables: Layer, batch: DataFrame) -> dict[str, TableWrite]:
    batch, history_keys = materialize(_with_marker(batch)), tables.read(HISTORY_KEYS)
    # The table is sorted by bucket, so predicate pushdown lets a small batch skip irrelevant Parquet pages.
    buckets = [
        row.bucket
        for row in batch.select("bucket").distinct().take(MAX_PROBED_BUCKETS + 1)
    ]
    history_keys = (
        history_keys.filter(col("bucket").isin(buckets))
        if len(buckets) <= MAX_PROBED_BUCKETS
        else history_keys
    )
    new_rows = batch.join(
        BloomFilter(batch.select("mark")).candidates(history_keys), "mark", "left_anti"
    )
    combined_totals = tables.read("totals").unionByName(
        new_rows.agg(F.sum("cents").alias("cents"), *_count_expressions())
    )
    return _build_kpi_writes(
        combined_totals.agg(
            *(F.sum(name).alias(name) for name in combined_totals.columns)
        )
    )


def _with_marker(df: DataFrame) -> DataFrame:
    """Add the `mark` join key and its hash `bucket`. Null struct fields compare equal, so the join is null-safe."""
    return df.withColumns(
        {"mark": struct(*MARKER_COLUMNS), "bucket": F.hash(*MARKER_COLUMNS)}
    )


def _count_expressions() -> list[Column]:
    return [
        count(column).alias(alias) for column, alias in DISTINCT_COUNT_ALIASES.items()
    ]


def _build_kpi_writes(totals: DataFrame) -> dict[str, TableWrite]:
    totals = materialize(totals)
    kpis = with_avg_order_value(
        totals.select(
            from_cents("cents").alias("total_revenue"), *DISTINCT_COUNT_ALIASES.values()
        )
    )
    return {"totals": Overwrite(totals), "kpis": Overwrite(kpis)}


def read_kpis(output: StreamOutput) -> DataFrame:
    """Return the current KPIs as a single row."""
    return output.tables().read("kpis")


def start_hourly(
    feed: DataFrame, output: StreamOutput, late_after_minutes: int = MINUTES_PER_DAY
) -> None:
    """Start aggregating line counts and revenue by invoice hour and country.

    Late lines are aggregated separately and also appended to `late_lines`. Lateness is based on `received_at`,
    so the result does not depend on processing time.
    """
    is_late = col("is_late")
    lines = filter_has_timestamp(clean_feed(feed)).withColumn(
        "is_late",
        col("received_at")
        > col("invoice_timestamp") + minutes_interval(late_after_minutes),
    )
    totals = (
        deduplicate_by_key(
            lines.select(
                "line_id",
                truncate_to_hour("invoice_timestamp").alias("hour_start"),
                "country",
                "total_amount",
                is_late,
            )
        )
        .groupBy(*HOURLY_REVENUE.key)
        .agg(
            count_if(~is_late).alias("on_time_lines"),
            from_cents(sum_cents(when(~is_late, col("total_amount")))).alias(
                "on_time_revenue"
            ),
            count_if(is_late).alias("late_lines"),
            from_cents(sum_cents(when(is_late, col("total_amount")))).alias(
                "late_revenue"
            ),
        )
    )
    output.maintain(totals, "update", HOURLY_REVENUE.upsert)
    output.append(
        "late_lines", deduplicate_by_key(lines.filter(is_late).drop("is_late"))
    )


def read_hourly(output: StreamOutput) -> DataFrame:
    """Return the current totals by hour and country."""
    return HOURLY_REVENUE.read(output.tables())


def read_late_lines(output: StreamOutput) -> DataFrame:
    """Return the cleaned lines that arrived late."""
    return output.appended("late_lines")


def start_by_segment(
    feed: DataFrame, output: StreamOutput, segments: DataFrame
) -> None:
    """Start aggregating revenue, orders and customers by day and segment, using a first-run snapshot of `segments`.

    Each micro-batch is aggregated to order grain before the segment join, which handles skewed customer keys per
    batch. Totals for the affected days are then recomputed from their stored orders.
    """
    segments = output.pin(
        "segments", segments.select("customer_id", "customer_segment")
    )

    def build_writes(tables: Layer, batch: DataFrame) -> dict[str, TableWrite]:
        batch_orders = combined_orders = materialize(
            with_segment(
                materialize(aggregate_to_order_grain(batch, "invoice_day")), segments
            )
        )
        if SEGMENT_ORDERS in tables:
            combined_orders = read_batch_days(
                tables, SEGMENT_ORDERS, batch_orders, "invoice_day"
            ).unionByName(batch_orders)
        totals = combined_orders.groupBy(*SEGMENT_REVENUE.key).agg(
            from_cents(sum_or_zero("cents")).alias("total_revenue"),
            *(
                count_distinct(column).alias(alias)
                for column, alias in DISTINCT_COUNT_ALIASES.items()
            ),
        )
        order_writes = append_or_compact(
            tables,
            SEGMENT_ORDERS,
            batch_orders,
            _aggregate_orders,
            by_month_of="invoice_day",
        )
        return SEGMENT_REVENUE.upsert(tables, totals) | order_writes

    lines = filter_has_timestamp(clean_feed(feed)).withColumn(
        "invoice_day", truncate_to_day("invoice_timestamp")
    )
    output.maintain(
        deduplicate_by_key(
            lines.select(
                "line_id", "invoice_day", "total_amount", *DISTINCT_COUNT_ALIASES
            )
        ),
        "append",
        build_writes,
    )


def with_segment(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Add `customer_segment`, defaulting to 'Unscored' for customers without a segment."""
    candidate_segments = BloomFilter(orders.select("customer_id")).candidates(segments)
    return lookup_join(orders, candidate_segments, ["customer_id"], "left").fillna(
        {"customer_segment": UNSCORED}
    )


def _aggregate_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*SEGMENT_REVENUE.key, *DISTINCT_COUNT_ALIASES).agg(
        F.sum("cents").alias("cents")
    )


def read_by_segment(output: StreamOutput) -> DataFrame:
    """Return the current totals by day and segment."""
    return SEGMENT_REVENUE.read(output.tables())
