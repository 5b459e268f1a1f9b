"""Incremental sessionization of each customer's invoice lines with a 30-minute inactivity gap.

Spark's session window requires a watermark to emit results, but this job accepts arbitrarily late data. Lines are
instead aggregated by customer, invoice and *slot*, a time bucket as wide as the gap. All lines in a slot belong to
one session, so a new line can only affect sessions in its own slot or the two adjacent ones. Only those sessions
are recomputed. Both tables are partitioned by month, and a micro-batch reads only the partitions around its lines.
Each session is stored in every month it spans so that partition pruning does not miss one that started earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import (
    each_month,
    minutes_interval,
    truncate_to_month,
    time_bucket,
)
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.model.lines import filter_has_timestamp
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.sources.layers import TableWrite, Layer, get_month_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.dedup import clean_feed, deduplicate_by_key
from tillhouse.streaming.output import StreamOutput
from tillhouse.streaming.tables import KeyedTable, append_or_compact

GAP_MINUTES = 30
SESSIONS = KeyedTable(
    "order_sessions",
    ("customer_id", "session_start", "stored_in"),
    by_month_of="stored_in",
)
SLOTS_TABLE = "order_slots"
SLOT_KEY = ["customer_id", "slot"]


def start_sessions(feed: DataFrame, output: StreamOutput) -> None:
    """Start maintaining the session table, replacing sessions that new lines extend or merge."""
    lines = filter_has_timestamp(clean_feed(feed)).select(
        "line_id", "customer_id", "invoice_no", "invoice_timestamp", "total_amount"
    )
    lines_with_slot = deduplicate_by_key(lines).select(
        "customer_id",
        time_bucket("invoice_timestamp", GAP_MINUTES).alias("slot"),
        "invoice_no",
        col("invoice_timestamp").alias("first"),
        col("invoice_timestamp").alias("last"),
        lit(1).alias("lines"),
        to_cents("total_amount").alias("cents"),
    )
    output.maintain(lines_with_slot, "append", _build_session_writes)


def read_sessions(output: StreamOutput) -> DataFrame:
    """Return the current sessions, including open ones, with order count, line count and net revenue."""
    return (
        SESSIONS.read(output.tables())
        .filter(col("stored_in") == truncate_to_month("session_start"))
        .drop("stored_in")
    )


def _build_session_writes(tables: Layer, batch: DataFrame) -> dict[str, TableWrite]:
    batch_slots = affected_slots = materialize(_aggregate_slots(batch))
    stale_sessions = None
    if SESSIONS.name in tables:
        adjacent_sessions = materialize(_read_adjacent_sessions(tables, batch_slots))
        stale_sessions = _explode_by_month(adjacent_sessions)
        slot_keys = _explode_session_slots(adjacent_sessions).select(*SLOT_KEY)
        candidate_slots = BloomFilter(slot_keys).candidates(
            tables.read(SLOTS_TABLE, get_month_partitions(stale_sessions, "stored_in"))
        )
        affected_slots = materialize(
            lookup_join(
                materialize(candidate_slots), slot_keys, SLOT_KEY, "left_semi"
            ).unionByName(batch_slots)
        )
    session_writes = SESSIONS.upsert(
        tables, _explode_by_month(_sessionize(affected_slots)), remove=stale_sessions
    )
    return session_writes | append_or_compact(
        tables, SLOTS_TABLE, batch_slots, _aggregate_slots, by_month_of="first"
    )


def _read_adjacent_sessions(tables: Layer, batch_slots: DataFrame) -> DataFrame:
    """Read the stored sessions that overlap or are adjacent to any slot in `batch_slots`."""
    gap_bounds = array(
        col("first") - minutes_interval(GAP_MINUTES),
        col("first") + minutes_interval(GAP_MINUTES),
    )
    months = get_month_partitions(
        batch_slots.select(explode(gap_bounds).alias("moment")), "moment"
    )
    candidate_sessions = materialize(
        SESSIONS.read(
            tables, months, only=BloomFilter(batch_slots.select("customer_id"))
        )
    )
    adjacent_slots = explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")
    matched_sessions = _explode_session_slots(candidate_sessions).join(
        batch_slots.select("customer_id", adjacent_slots).distinct(),
        SLOT_KEY,
        "left_semi",
    )
    return matched_sessions.drop("slot").distinct()


def _explode_by_month(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "stored_in",
        explode(
            each_month(
                truncate_to_month("session_start"), truncate_to_month("session_end")
            )
        ),
    )


def _aggregate_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy(*SLOT_KEY, "invoice_no").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("lines").alias("lines"),
        sum_or_zero("cents").alias("cents"),
    )


def _explode_session_slots(sessions: DataFrame) -> DataFrame:
    """Return one row per session and slot. A session has lines in every slot it spans, so no slot is empty."""
    slot_range = sequence(
        time_bucket("session_start", GAP_MINUTES),
        time_bucket("session_end", GAP_MINUTES),
    )
    return sessions.select(
        "customer_id", "session_start", "session_end", explode(slot_range).alias("slot")
    )


def _sessionize(slots: DataFrame) -> DataFrame:
    # The window processes at most 48 rows per customer per day, regardless of the number of lines.
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = col("first") <= lag("last").over(
        customer_window
    ) + minutes_interval(GAP_MINUTES)
    session_starts = (
        slots.groupBy(*SLOT_KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens_at", when(is_same_session, None).otherwise(col("first")))
        .select(
            *SLOT_KEY, F.max("opens_at").over(customer_window).alias("session_start")
        )
    )
    return (
        lookup_join(slots, session_starts, SLOT_KEY)
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            count_distinct("invoice_no").alias("order_count"),
            F.sum("lines").alias("line_count"),
            from_cents(F.sum("cents")).alias("net_revenue"),
        )
    )
