"""Incremental updates of the dimension tables from new and corrected lines, equivalent to a full rebuild.

A most frequent country or a rounded mean cannot be updated incrementally, so each dimension is stored with the partial
aggregates (tallies) it is derived from. A merge appends to the aggregates and recomputes only the keys in the feed; it
never scans historical lines. The dimension, its aggregates and the merged line ids are written in a single commit, so
merges are atomic and idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, struct, when

from tillhouse.model import gold as model
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.plans.ledger import Ledger
from tillhouse.sources.layers import Append, TableWrite, Layer, Overwrite
from tillhouse.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
DELETED = "deleted"
CHANGED = "changed"
UNCHANGED = "unchanged"
# Tracks each customer's invoice numbers, so that an invoice spanning multiple loads is counted only once.
CUSTOMER_INVOICES = "dim_customers_invoices"
CUSTOMER_INVOICE_KEY = ["customer_id", "invoice_no"]


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its auxiliary tables, and the functions that derive it from partial aggregates."""

    name: str
    key: str
    add_tallies: Callable[[DataFrame], DataFrame]
    from_tallies: Callable[[DataFrame], DataFrame]

    @property
    def tallies(self) -> str:
        """Name of the partial aggregates table, which every merge appends to."""
        return f"{self.name}_tallies"

    @property
    def actions(self) -> str:
        """Name of the table of keys inserted or updated by the latest merge."""
        return f"{self.name}_actions"

    @property
    def restated(self) -> str:
        """Name of the table of keys inserted, deleted or changed by the latest corrections."""
        return f"{self.name}_restated"

    @property
    def ledger(self) -> Ledger:
        """Ledger of the feed lines already merged into this dimension."""
        return Ledger(f"{self.name}_ledger")


CUSTOMERS = Dimension(
    "dim_customers",
    "customer_id",
    model.add_customer_tallies,
    model.customers_from_tallies,
)
PRODUCTS = Dimension(
    "dim_products", "stock_code", model.add_product_tallies, model.products_from_tallies
)


def customer_tables(silver: DataFrame) -> dict[str, TableWrite]:
    """Return the writes that overwrite the customer dimension and the state tables needed for incremental merges."""
    aggregates = materialize(model.customer_tallies(silver))
    invoices = aggregates.select(*CUSTOMER_INVOICE_KEY).dropna()
    return _replace_changes(CUSTOMERS, model.add_customer_tallies(aggregates)) | {
        CUSTOMER_INVOICES: Overwrite(invoices)
    }


def product_tables(silver: DataFrame) -> dict[str, TableWrite]:
    """Return the writes that overwrite the product dimension and the aggregates needed for incremental merges."""
    return _replace_changes(PRODUCTS, materialize(model.product_aggregates(silver)))


def store_customers(gold: Layer, silver: DataFrame) -> None:
    """Initialize the customer dimension and its merge state from historical lines. No-op if already initialized."""
    if CUSTOMERS.tallies not in gold:
        gold.commit(customer_tables(silver))


def store_products(gold: Layer, silver: DataFrame) -> None:
    """Initialize the product dimension and its merge state from historical lines. No-op if already initialized."""
    if PRODUCTS.tallies not in gold:
        gold.commit(product_tables(silver))


def merge_customers(gold: Layer, feed: DataFrame) -> bool:
    """Upsert customers from unprocessed feed lines. Return False if there are no such lines."""
    gold.require(CUSTOMERS.name, CUSTOMERS.tallies, CUSTOMER_INVOICES)
    lines = CUSTOMERS.ledger.new_lines(
        gold, feed, without=["stock_code", "product_description"]
    )
    if lines.isEmpty():
        return False
    # Semi-join the large stored invoice table against the feed's invoices, not the reverse, to avoid shuffling it.
    feed_invoices = lines.select(*CUSTOMER_INVOICE_KEY).distinct()
    existing_invoices = lookup_join(
        gold.read(CUSTOMER_INVOICES), feed_invoices, CUSTOMER_INVOICE_KEY, "left_semi"
    )
    aggregates = materialize(
        model.customer_tallies(lines).join(
            existing_invoices, CUSTOMER_INVOICE_KEY, "left_anti"
        )
    )
    invoice_writes = {
        CUSTOMER_INVOICES: Append(aggregates.select(*CUSTOMER_INVOICE_KEY).dropna())
    }
    gold.commit(
        _merge_changes(gold, CUSTOMERS, aggregates)
        | invoice_writes
        | CUSTOMERS.ledger.entry(lines)
    )
    return True


def merge_products(gold: Layer, feed: DataFrame) -> None:
    """Upsert products from unprocessed feed lines."""
    gold.require(PRODUCTS.name, PRODUCTS.tallies)
    lines = PRODUCTS.ledger.new_lines(gold, feed, without=["invoice_no", "country"])
    if lines.isEmpty():
        return
    aggregates = materialize(model.product_aggregates(lines))
    gold.commit(
        _merge_changes(gold, PRODUCTS, aggregates) | PRODUCTS.ledger.entry(lines)
    )


def restate_customers(
    gold: Layer, affected_keys: BloomFilter, lines: DataFrame
) -> None:
    """Recompute the affected customers from all their `lines`, as a first order cannot be retracted incrementally."""
    aggregates = materialize(model.customer_tallies(lines))
    invoices = aggregates.select(*CUSTOMER_INVOICE_KEY).dropna()
    _restate(
        gold,
        CUSTOMERS,
        affected_keys,
        model.add_customer_tallies(aggregates),
        {CUSTOMER_INVOICES: invoices},
    )


def restate_products(gold: Layer, affected_keys: BloomFilter, lines: DataFrame) -> None:
    """Recompute the affected products from all their `lines`."""
    _restate(
        gold, PRODUCTS, affected_keys, materialize(model.product_aggregates(lines)), {}
    )


def with_row_change(gold: Layer, dimension: Dimension) -> DataFrame:
    """Return the dimension and its deleted keys, with the change type from the latest corrections as `row_change`."""
    df = gold.read(dimension.name)
    changes = _with_null_safe_key(gold.read(dimension.restated), dimension).drop(
        dimension.key
    )
    joined = _with_null_safe_key(df, dimension).join(changes, "_key", "full")
    return joined.select(
        "_key.*",
        *df.columns[1:],
        coalesce("row_change", lit(UNCHANGED)).alias("row_change"),
    )


def with_merge_action(gold: Layer, dimension: Dimension) -> DataFrame:
    """Return the dimension with each row's `merge_action` from the latest merge: 'inserted', 'updated' or 'kept'."""
    df = gold.read(dimension.name)
    if dimension.actions not in gold:
        return df.withColumn("merge_action", lit(KEPT))
    actions = _with_null_safe_key(gold.read(dimension.actions), dimension).drop(
        dimension.key
    )
    return (
        _with_null_safe_key(df, dimension)
        .join(actions, "_key", "left")
        .drop("_key")
        .fillna({"merge_action": KEPT})
    )


def _replace_changes(
    dimension: Dimension, aggregates: DataFrame
) -> dict[str, TableWrite]:
    return {
        dimension.name: Overwrite(dimension.from_tallies(aggregates)),
        dimension.tallies: Overwrite(aggregates),
    }


def _merge_changes(
    gold: Layer, dimension: Dimension, aggregates: DataFrame
) -> dict[str, TableWrite]:
    """Return the writes that merge `aggregates` into a dimension. Unaffected rows are copied, not recomputed."""
    affected_keys = _with_null_safe_key(aggregates, dimension).select("_key").distinct()
    existing = lookup_join(
        _with_null_safe_key(gold.read(dimension.tallies), dimension),
        affected_keys,
        ["_key"],
        "left_semi",
    )
    combined = dimension.add_tallies(
        existing.unionByName(aggregates, allowMissingColumns=True)
    )
    upserts = materialize(
        _with_null_safe_key(dimension.from_tallies(combined), dimension)
    )

    target = _with_null_safe_key(gold.read(dimension.name), dimension)
    actions = upserts.join(
        target.select("_key", lit(UPDATED).alias("merge_action")), "_key", "left"
    )
    return {
        dimension.name: Overwrite(
            target.join(upserts, "_key", "left_anti").unionByName(upserts).drop("_key")
        ),
        dimension.actions: Overwrite(
            actions.select(dimension.key, "merge_action").fillna(
                {"merge_action": INSERTED}
            )
        ),
        dimension.tallies: Append(dimension.add_tallies(aggregates)),
    }


def _restate(
    gold: Layer,
    dimension: Dimension,
    affected_keys: BloomFilter,
    aggregates: DataFrame,
    aux_tables: dict[str, DataFrame],
) -> None:
    """Replace the rows for the affected keys in the dimension and in any of its auxiliary tables that exist."""

    def pack_row(df: DataFrame, alias: str) -> DataFrame:
        return _with_null_safe_key(df, dimension).select(
            "_key", struct(*df.columns).alias(alias)
        )

    before = affected_keys.candidates(gold.read(dimension.name))
    after = dimension.from_tallies(aggregates)
    diff = (
        pack_row(before, "old")
        .join(pack_row(after, "new"), "_key", "full")
        .filter("NOT old <=> new")
    )
    row_change = (
        when(isnull("old"), INSERTED).when(isnull("new"), DELETED).otherwise(CHANGED)
    )
    writes = {
        name: Overwrite(affected_keys.others(gold.read(name)).unionByName(df))
        for name, df in {
            dimension.name: after,
            dimension.tallies: aggregates,
            **aux_tables,
        }.items()
        if name in gold
    }
    gold.commit(
        writes
        | {
            dimension.restated: Overwrite(
                diff.select("_key.*", row_change.alias("row_change"))
            )
        }
    )


def _with_null_safe_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add a struct-wrapped join key. Structs compare nulls as equal, so a null stock code matches itself."""
    return df.withColumn("_key", struct(dimension.key))
