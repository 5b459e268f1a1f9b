"""Incremental updates that keep the gold tables consistent with each other between full rebuilds.

Each update becomes visible to readers in a single gold commit. Updates are idempotent, so a failed call can simply be
retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.model import corrections as model
from tillhouse.model.gold import StarSchema
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.plans import dimensions, facts, refresh
from tillhouse.plans.lakehouse import LINES, Lakehouse
from tillhouse.plans.ledger import Ledger
from tillhouse.sources.layers import Layer
from tillhouse.sources.scratch import materialize

# Each batch adds a directory to every table and month partition it touches. Above this count, compact them into one.
COMPACTION_THRESHOLD = 32
# Silver keeps full feed rows because the fact table lacks the text columns needed to build the dimensions.
FEED_LINES = Ledger("feed_lines", whole_lines=True)

Selection = Callable[[DataFrame], DataFrame]


def apply_feed(
    lakehouse: Lakehouse, feed: DataFrame, with_reports: bool = True
) -> None:
    """Load one feed batch into silver, the fact table and the dimensions.

    Also refresh the retention and segment tables if they exist. `with_reports` creates them first if they are missing.
    """
    silver = lakehouse.layer("silver").require(LINES)
    gold = lakehouse.layer("gold").require(*StarSchema._fields)
    if not (new_lines := FEED_LINES.new_lines(silver, feed)).isEmpty():
        silver.commit(FEED_LINES.entry(new_lines))
        silver.compact(COMPACTION_THRESHOLD)
    with gold.transaction():
        if (
            dimensions.CUSTOMERS.tallies not in gold
            or dimensions.PRODUCTS.tallies not in gold
        ):
            history = _make_fact_line_selector(silver, gold)(lambda df: df)
            dimensions.store_customers(gold, history)
            dimensions.store_products(gold, history)
        if with_reports:
            refresh.store_retention(gold, gold.read(facts.FACTS))
            refresh.store_segments(gold)
        if (new_facts := facts.append_facts(gold, feed)).isEmpty():
            return
        dimensions.merge_customers(gold, feed)
        dimensions.merge_products(gold, feed)
        if refresh.RETENTION in gold:
            refresh.refresh_retention(gold, new_facts)
        _finalize_update(gold)


def apply_corrections(lakehouse: Lakehouse, corrections: DataFrame) -> None:
    """Merge corrections into the fact table and recompute the affected customer and product dimension rows.

    Also refresh the retention and segment tables if they exist.
    """
    silver = lakehouse.layer("silver").require(LINES)
    gold = lakehouse.layer("gold").require(*StarSchema._fields)
    with gold.transaction():
        if (changed_lines := facts.merge_corrections(gold, corrections)) is None:
            return
        customer_filter, product_filter = (
            BloomFilter(changed_lines.select(key))
            for key in ("customer_id", "stock_code")
        )
        select_lines = _make_fact_line_selector(silver, gold)
        dimensions.restate_customers(
            gold, customer_filter, select_lines(customer_filter.candidates)
        )
        dimensions.restate_products(
            gold, product_filter, select_lines(product_filter.candidates)
        )
        if refresh.RETENTION in gold:
            refresh.restate_retention(gold, customer_filter, gold.read(facts.FACTS))
        _finalize_update(gold)


def _finalize_update(gold: Layer) -> None:
    if refresh.SEGMENTS in gold:
        refresh.refresh_segments(gold)
    gold.compact(COMPACTION_THRESHOLD)


def _make_fact_line_selector(
    silver: Layer, gold: Layer
) -> Callable[[Selection], DataFrame]:
    """Return a function that selects the current fact lines matching a row filter, with description and country."""
    history, fact = silver.read(LINES).drop("copies"), gold.read(facts.FACTS)
    incremental_sources = (
        {"line_id": silver.read(FEED_LINES.name)} if "line_id" in fact.columns else {}
    )
    if facts.VALID_CORRECTIONS in gold:
        applied = gold.read(facts.VALID_CORRECTIONS)
        target_keys, incremental_sources["correction_id"] = model.target_keys(
            applied
        ).distinct(), model.added_lines(applied)
        target_filter = BloomFilter(target_keys)
        false_positives = lookup_join(
            materialize(target_filter.candidates(history)),
            target_keys,
            model.TARGET_KEY,
            "left_anti",
        )
        history = target_filter.others(history).unionByName(false_positives)

    def select_lines(row_filter: Selection) -> DataFrame:
        result = row_filter(history)
        for id_column, lines in incremental_sources.items():
            current_lines = row_filter(lines).join(
                row_filter(fact).select(id_column).dropna(), id_column, "left_semi"
            )
            result = result.unionByName(current_lines.select(*history.columns))
        return result

    return select_lines
