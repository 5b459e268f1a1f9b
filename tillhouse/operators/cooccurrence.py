"""Exact top-k item co-occurrence counts for baskets of any size, without generating a row per pair.

Nearly all baskets are *narrow* and use the stripes pattern (Lin and Dyer, "Data-Intensive Text Processing with
MapReduce", 2010). Items are hash-partitioned into groups, and each basket is shuffled as one array to every group that
owns one of its items. Each group counts the arrays in NumPy and returns only the top partners of the items it owns.
The replicated arrays dominate the shuffle, so their IDs are delta-encoded to one or two bytes each.

This is quadratic in basket size, so *wide* baskets are handled separately. The number of wide baskets containing an
item, its *slack*, is an upper bound on what they can add to any of its counts. Partners within the slack of the top k
are kept as candidates, and their exact counts are completed using bitmaps of the wide baskets.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_per_group, with_rank
from tillhouse.sources.scratch import materialize

# Maximum number of rows in a narrow basket.
NARROW_BASKET = 10_000
# Approximate maximum number of items across the arrays shuffled to one group.
ITEMS_PER_GROUP = 8_000_000
# Target rows per block when splitting wide baskets to search for partners.
ROWS_PER_BLOCK = 200_000
# Approximate cost of sorting one partner, relative to zeroing and reading one counter.
SORT_COST_FACTOR = 32


class _BasketStats(NamedTuple):
    """Total and wide basket counts, plus the maximum size, row count and pair count of the narrow baskets."""

    total: int
    wide: int
    largest: float
    lines: float
    pairs: float


def top_cooccurring_items(
    basket_items_df: DataFrame, limit: int, min_shared: int, narrow: int = NARROW_BASKET
) -> DataFrame:
    """Return each item's top `limit` partners sharing at least `min_shared` baskets, given (`basket`, `item`) rows.

    Columns: `item`, `rank`, `partner`, `shared`, and the counts `item_baskets`, `partner_baskets` and `all_baskets`.
    Duplicate rows count once, and ties are broken by ascending partner. `narrow` affects performance, not the result.
    """
    sizes_df = materialize(basket_items_df.groupBy("basket").count())
    stats = _compute_basket_stats(sizes_df, narrow)
    if stats.wide:
        wide_ids_df = sizes_df.filter(col("count") > narrow).withColumn(
            "wide_no", monotonically_increasing_id()
        )
        basket_items_df = lookup_join(
            basket_items_df, wide_ids_df, ["basket"], "left", weight="count"
        )
    items_df = _assign_item_ids(
        basket_items_df, min_shared, count_distinct("wide_no") if stats.wide else lit(0)
    )
    basket_items_df = lookup_join(basket_items_df, items_df, ["item"], weight="lines")

    narrow_df = (
        basket_items_df.filter(isnull("wide_no")) if stats.wide else basket_items_df
    )
    counts_df = _sum_pair_counts(
        _count_cooccurrences(*_build_stripes(narrow_df, stats), limit, min_shared)
    )
    if stats.wide:
        wide_df = materialize(
            basket_items_df.select("wide_no", "id", "wide_count").dropna().distinct()
        )
        counts_df = _add_wide_basket_counts(counts_df, wide_df, limit, min_shared)

    # The count of an item paired with itself is its total basket count.
    is_self_pair = col("id") == col("other")
    counts_df = materialize(counts_df.filter(col("shared") >= min_shared))
    item_counts_df = materialize(
        counts_df.filter(is_self_pair)
        .join(items_df, "id")
        .select("id", "item", "shared")
    )
    top_pairs_df = _best(counts_df, limit).join(
        item_counts_df.toDF("id", "item", "item_baskets"), "id"
    )
    return (
        lookup_join(
            top_pairs_df,
            item_counts_df.toDF("other", "partner", "partner_baskets"),
            ["other"],
        )
        .select("item", "rank", "partner", "shared", "item_baskets", "partner_baskets")
        .withColumn("all_baskets", lit(stats.total))
    )


def _compute_basket_stats(sizes_df: DataFrame, narrow: int) -> _BasketStats:
    is_wide = col("count") > narrow
    size = when(~is_wide, col("count").cast("double"))
    totals = sizes_df.agg(
        count("*"), count_if(is_wide), F.max(size), F.sum(size), F.sum(size * size)
    ).first()
    return _BasketStats(*(total or 0 for total in totals))


def _assign_item_ids(
    basket_items_df: DataFrame, min_shared: int, wide_count: Column
) -> DataFrame:
    """Assign sequential IDs, in item order, to items with enough `lines`. IDs are much cheaper than strings."""
    counts_df = basket_items_df.groupBy("item").agg(
        count("*").alias("lines"), wide_count.alias("wide_count")
    )
    return materialize(
        with_rank(counts_df.filter(col("lines") >= min_shared), "id", ["item"])
    )


def _delta_encode(ids: Column) -> Column:
    """Encode sorted, distinct IDs as varint deltas, seven bits per byte. The high bit marks a delta's first byte."""

    def encode(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy()
        list_offsets = id_lists.offsets.to_numpy()
        list_offsets = list_offsets - list_offsets[0]
        deltas = np.diff(values, prepend=0)
        deltas[list_offsets[:-1]] = values[list_offsets[:-1]]
        widths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), deltas, side="right")
        starts = np.concatenate([[0], np.cumsum(widths)])
        data = np.empty(starts[-1], np.uint8)
        data[starts[:-1]] = deltas & 127 | 128
        for byte_index in range(1, widths.max(initial=0)):
            indices = np.flatnonzero(widths > byte_index)
            data[starts[indices] + byte_index] = deltas[indices] >> 7 * byte_index & 127
        buffers = [None, pa.py_buffer(starts[list_offsets]), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
            pa.binary()
        )

    return arrow_udf(encode, "binary")(sort_array(array_distinct(ids)))


def _build_stripes(
    basket_items_df: DataFrame, stats: _BasketStats
) -> tuple[DataFrame, int]:
    """Return the stripes for the narrow baskets and the number of groups.

    Each (basket, `group`) has one stripe, with the group's items as `owners` and all basket items as `partners`.
    """
    # The items shuffled are bounded by the pair count across all groups, and by the row count for any one group.
    min_groups = (
        math.ceil(stats.pairs / ITEMS_PER_GROUP) if stats.lines > ITEMS_PER_GROUP else 1
    )
    num_groups = max(
        min_groups, basket_items_df.sparkSession.sparkContext.defaultParallelism
    )
    # Three upper bounds on the total size of an item's baskets; the second is the Cauchy-Schwarz inequality.
    max_load = least(
        col("lines") * stats.largest, sqrt(col("lines") * stats.pairs), lit(stats.lines)
    )
    # Salt hot items across groups. Each split has only partial counts, so raise its slack to disable pruning.
    num_splits = ceil(max_load / ITEMS_PER_GROUP)
    slack = when(num_splits > 1, col("lines")).otherwise(col("wide_count"))
    group_id = pmod(
        xxhash64("id", pmod(xxhash64("basket"), num_splits)), lit(num_groups)
    ).cast("int")

    baskets_df = basket_items_df.groupBy("basket").agg(
        collect_list(struct("id", slack.alias("slack"), group_id.alias("group"))).alias(
            "items"
        )
    )
    owners = F.filter("items", lambda item: item["group"] == col("group"))
    stripes_df = (
        baskets_df.withColumn("partners", _delta_encode(col("items.id")))
        .withColumn("group", explode(array_distinct("items.group")))
        .select(
            "group",
            transform(owners, lambda item: item.dropFields("group")).alias("owners"),
            "partners",
        )
    )
    return stripes_df, num_groups


def _count_cooccurrences(
    stripes_df: DataFrame, num_groups: int, limit: int, min_shared: int
) -> DataFrame:
    """Count the stripes `shared` by each owner (`id`) with itself and with each top-k candidate (`other`)."""

    def decode(encoded: pa.Array) -> pa.ListArray:
        _, offsets_buffer, data = encoded.cast(pa.large_binary()).buffers()
        byte_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(encoded) + 1, 8 * encoded.offset
        )
        data = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]]
        starts = np.flatnonzero(data > 127)
        widths = np.diff(starts, append=len(data))
        deltas = (data[starts] & 127).astype(np.int64)
        for byte_index in range(1, widths.max()):
            indices = np.flatnonzero(widths > byte_index)
            deltas[indices] |= (
                data[starts[indices] + byte_index].astype(np.int64) << 7 * byte_index
            )
        list_offsets = np.searchsorted(starts, byte_offsets - byte_offsets[0])
        # Reset the cumulative sum at each list boundary.
        deltas[list_offsets[1:-1]] -= np.add.reduceat(deltas, list_offsets[:-1])[:-1]
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), np.cumsum(deltas, out=deltas)
        )

    def count_codes(
        codes: np.ndarray, cardinality: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(codes) * SORT_COST_FACTOR < cardinality:
            return np.unique(codes, return_counts=True)
        counts = np.bincount(codes)
        unique_codes = np.flatnonzero(counts > 0)
        return unique_codes, counts[unique_codes]

    def count_group(group: pa.Table) -> pa.Table:
        partners = decode(group["partners"].combine_chunks())
        owners = group["owners"].combine_chunks()
        ids = partners.values.unique().sort()
        partner_codes = pa.ListArray.from_arrays(
            partners.offsets, pc.index_in(partners.values, ids)
        )
        ids = ids.to_numpy()
        partner_codes = partner_codes.to_numpy(zero_copy_only=False)
        owner_rows = pa.Table.from_struct_array(owners.flatten()).append_column(
            "row", owners.value_parent_indices()
        )
        by_owner = owner_rows.group_by(["id", "slack"], use_threads=False).aggregate(
            [("row", "distinct")]
        )
        results = []
        for owner_id, slack, rows in zip(
            by_owner["id"].to_numpy(),
            by_owner["slack"].to_numpy(),
            by_owner["row_distinct"],
        ):
            unique_codes, counts = count_codes(
                np.concatenate(partner_codes[rows.values.to_numpy()]), len(ids)
            )
            partner_ids = ids[unique_codes]
            top_indices = np.flatnonzero(
                (counts + slack >= min_shared) & (partner_ids != owner_id)
            )
            if len(top_indices) > limit:
                top_indices = top_indices[
                    counts[top_indices] + slack
                    >= np.partition(counts[top_indices], -limit)[-limit]
                ]
            if not slack:
                top_indices = top_indices[
                    np.argsort(-counts[top_indices], kind="stable")[:limit]
                ]
            results += [
                [[owner_id], [owner_id], [len(rows)]],
                [
                    np.full(len(top_indices), owner_id),
                    partner_ids[top_indices],
                    counts[top_indices],
                ],
            ]
        return pa.table(list(np.hstack(results)), names=["id", "other", "shared"])

    # Use one partition per group. A task with several groups would have to sort them, spilling to disk if there are many.
    partitioned_df = stripes_df.repartitionById(num_groups, "group")
    return partitioned_df.groupBy("group").applyInArrow(
        count_group, "id long, other long, shared long"
    )


def _sum_pair_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("id", "other").agg(F.sum("shared").alias("shared"))


def _best(counts_df: DataFrame, limit: int) -> DataFrame:
    partners_df = counts_df.filter(col("id") != col("other"))
    return top_per_group(
        partners_df, "rank", limit, [desc("shared"), "other"], within=["id"]
    )


def _add_wide_basket_counts(
    counts_df: DataFrame, wide_df: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Add wide-basket counts to the narrow-basket counts, including partners that co-occur only in wide baskets."""
    frequent_df = wide_df.filter(col("wide_count") >= min_shared)
    if rows := frequent_df.count():
        wide_pairs_df = _best(
            _count_cooccurrences(
                *_build_block_stripes(frequent_df, rows, limit), limit, min_shared
            ),
            limit,
        ).select("id", "other")
        wide_pairs_df = wide_pairs_df.union(frequent_df.select("id", "id")).withColumn(
            "shared", lit(0)
        )
        counts_df = _sum_pair_counts(counts_df.unionByName(wide_pairs_df))
    counts_df = materialize(counts_df)

    # Store one row per item and 64-bit word, so the work is spread across tasks for any number of wide baskets.
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("wide_no") % 64).cast("int")
    )
    bitmaps_df = materialize(
        wide_df.groupBy("id", shiftright("wide_no", 6).alias("word")).agg(
            bit_or(bit).alias("bits")
        )
    )
    joined_df = lookup_join(counts_df, bitmaps_df, ["id"], "left")
    joined_df = lookup_join(
        joined_df,
        bitmaps_df.toDF("other", "word", "other_bits"),
        ["other", "word"],
        "left",
    )
    overlap = sum_or_zero(bit_count(col("bits").bitwiseAND(col("other_bits"))))
    return joined_df.groupBy("id", "other").agg(
        (F.max("shared") + overlap).alias("shared")
    )


def _build_block_stripes(
    wide_df: DataFrame, rows: int, limit: int
) -> tuple[DataFrame, int]:
    """Return wide-basket stripes, with one `group` per (owner block, partner block), and the number of groups."""
    # Items in identical sets of wide baskets tie as partners, so only those with the smallest IDs can reach the top k.
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "wide_no")) for seed in (1, 2)))
    fingerprints_df = wide_df.groupBy("id").agg(fingerprint.alias("fingerprint"))
    eligible_df = lookup_join(
        wide_df,
        top_per_group(
            fingerprints_df, "place", limit + 1, ["id"], ["fingerprint"]
        ).select("id"),
        ["id"],
    )

    num_blocks = max(
        math.ceil(rows / ROWS_PER_BLOCK),
        math.isqrt(4 * wide_df.sparkSession.sparkContext.defaultParallelism),
    )

    def build_blocks(
        df: DataFrame, agg_expr: Column, block_col: str, other_block_col: str
    ) -> DataFrame:
        blocks_df = df.groupBy(
            "wide_no", pmod(xxhash64("id"), lit(num_blocks)).alias(block_col)
        ).agg(agg_expr)
        return blocks_df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )

    owners_df = build_blocks(
        wide_df,
        collect_list(struct("id", lit(0).alias("slack"))).alias("owners"),
        "row",
        "column",
    )
    partners_df = build_blocks(
        eligible_df,
        _delta_encode(collect_list("id")).alias("partners"),
        "column",
        "row",
    )
    block_pairs_df = owners_df.join(
        partners_df.hint("merge"), ["wide_no", "row", "column"]
    )
    group_id = (col("row") * num_blocks + col("column")).cast("int")
    return (
        block_pairs_df.select(group_id.alias("group"), "owners", "partners"),
        num_blocks * num_blocks,
    )
