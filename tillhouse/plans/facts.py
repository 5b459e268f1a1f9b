"""Incremental fact table updates. New lines are appended; corrections rewrite only the affected month partitions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tillhouse.functions.aggregates import sum_cents
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import from_cents
from tillhouse.model import corrections as model
from tillhouse.model.gold import FACT_COLUMNS, fact_sales
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.operators.ordering import with_tile
from tillhouse.plans.ledger import Ledger
from tillhouse.sources.layers import (
    Append,
    Layer,
    Overwrite,
    OverwriteMonths,
    size_balanced_scans,
    gather_excess_months,
    gather_months,
    get_month_partitions,
    get_max_unsorted_months,
)
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

FACTS = "fact_sales"
FACT_TIME = "invoice_timestamp"
LEDGER = Ledger("fact_ledger")
VALID_CORRECTIONS = "valid_corrections"
INVALID_CORRECTIONS = "invalid_corrections"


def store_facts(gold: Layer, silver: DataFrame) -> None:
    """Initialize the fact table from historical lines, partitioned by month. No-op if the table exists."""
    if FACTS not in gold:
        gold.commit(
            {
                FACTS: Overwrite(
                    gather_excess_months(fact_sales(silver), FACT_TIME), FACT_TIME
                )
            }
        )


def append_facts(gold: Layer, feed: DataFrame, load_id: str | None = None) -> DataFrame:
    """Append and return the unprocessed feed lines, and mark `load_id` as finished.

    Each line keeps its `line_id` and is written to its invoice month's partition, however late it arrives.
    """
    lines = LEDGER.new_lines(
        gold.require(FACTS), feed, without=["product_description", "country"]
    )
    metadata = (
        {"finished_loads": sorted({*gold.notes.get("finished_loads", []), load_id})}
        if load_id
        else {}
    )
    if metadata or not lines.isEmpty():
        new_facts = gather_months(lines.select(*FACT_COLUMNS, "line_id"), FACT_TIME)
        gold.commit(
            {FACTS: Append(new_facts, FACT_TIME), **LEDGER.entry(lines)}, metadata
        )
    return lines


def backfill_feed(gold: Layer, feed: DataFrame, loads: int = 2) -> None:
    """Backfill the feed in `loads` equal-sized batches, in arrival order, skipping completed batches.

    A batch is identified by a checksum of its line ids, so it is reprocessed if it has gained lines since it last ran.
    """
    arrival_key = struct("received_at", "line_id")
    batched_ids = with_tile(
        feed.select("received_at", "line_id").distinct(),
        "load",
        loads,
        ["received_at", "line_id"],
    )
    checksum = concat_ws(
        ":", count("*"), F.sum(xxhash64("line_id").cast("decimal(38)"))
    )
    bounds = F.min(arrival_key).alias("first"), F.max(arrival_key).alias("last")
    batches = materialize(
        batched_ids.groupBy("load").agg(checksum.alias("load_id"), *bounds)
    )
    for load_number, load_id in sorted(batches.select("load", "load_id").collect()):
        if load_id in gold.notes.get("finished_loads", []):
            log.info("Load %d of %d was finished earlier", load_number, loads)
        else:
            first, last = (
                batches.filter(col("load") == load_number).select(bound).scalar()
                for bound in ("first", "last")
            )
            append_facts(gold, feed.filter(arrival_key.between(first, last)), load_id)
            log.info("Load %d of %d is finished", load_number, loads)


def load_summary(fact: DataFrame) -> DataFrame:
    """Summarize the fact table by month: historical and feed line counts, order count and net revenue."""
    is_from_feed = isnotnull("line_id") if "line_id" in fact.columns else lit(False)
    return fact.groupBy(truncate_to_month(FACT_TIME).alias("invoice_month")).agg(
        count_if(~is_from_feed).alias("history_lines"),
        count_if(is_from_feed).alias("added_lines"),
        count_distinct("invoice_no").alias("total_orders"),
        from_cents(sum_cents("total_amount")).alias("total_revenue"),
    )


def merge_corrections(gold: Layer, corrections: DataFrame) -> DataFrame | None:
    """Apply the latest correction for each invoice and stock code, and quarantine invalid corrections.

    Inserted lines are tagged with their `correction_id`. Corrections are persisted, so one that is redelivered, or
    arrives after a newer one for the same line, has no effect. Only candidate lines for correction are shuffled.
    Returns the deleted and inserted lines, or None if there are no new corrections.
    """
    gold.require(FACTS)
    all_corrections = corrections.withColumn("is_new", lit(True))
    if VALID_CORRECTIONS in gold:
        processed = gold.read(VALID_CORRECTIONS).unionByName(
            gold.read(INVALID_CORRECTIONS)
        )
        corrections = materialize(
            corrections.join(processed, "correction_id", "left_anti")
        )
        if corrections.isEmpty():
            return None
        all_corrections = corrections.withColumn("is_new", lit(True)).unionByName(
            processed, allowMissingColumns=True
        )

    corrections_to_apply = materialize(
        model.latest_corrections(all_corrections).filter("is_new")
    )
    target_keys = model.target_keys(corrections_to_apply)
    key_filter = BloomFilter(target_keys)
    with size_balanced_scans(gold.spark):
        candidates = materialize(key_filter.candidates(gold.read(FACTS)))
    flagged = materialize(
        lookup_join(
            candidates,
            target_keys.withColumn("is_removed", lit(True)),
            model.TARGET_KEY,
            "left",
        )
    )
    inserted = model.added_lines(corrections_to_apply).select(
        *FACT_COLUMNS, "correction_id"
    )
    changed = fact_sales(flagged.filter("is_removed")).unionByName(fact_sales(inserted))
    months = get_month_partitions(
        flagged.select(FACT_TIME).unionByName(inserted.select(FACT_TIME)), FACT_TIME
    )

    retained = flagged.filter(isnull("is_removed")).drop("is_removed")
    repartitioned = gather_months(
        retained.unionByName(inserted, allowMissingColumns=True), FACT_TIME
    )
    existing = gold.read(FACTS, months)
    if len(months) > get_max_unsorted_months(gold.spark):
        with size_balanced_scans(gold.spark):
            existing = gather_excess_months(existing, FACT_TIME)
    rewritten = key_filter.others(existing).unionByName(
        repartitioned, allowMissingColumns=True
    )
    with size_balanced_scans(gold.spark):
        gold.commit(
            {
                FACTS: OverwriteMonths(rewritten, FACT_TIME, months),
                VALID_CORRECTIONS: Append(corrections.filter(model.is_valid())),
                INVALID_CORRECTIONS: Append(corrections.filter(~model.is_valid())),
            }
        )
    log.info("Corrections rewrote %d months", len(months))
    return changed
