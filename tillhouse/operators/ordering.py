"""Exact ranks, running totals and lag values for groups of any size.

A Spark window sorts each group in a single task, or the whole table if it has no partition columns. These operators
instead range-partition the rows into evenly sized slices. Each slice is sorted independently, and the contribution
of the other slices is computed from one summary row per slice and group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import as_column
from tillhouse.operators.joins import SPLITS_PER_TASK, lookup_join, shuffle_partitions
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


MergeableAggregates = Mapping[str, MergeableAggregate]


def total(value: Column | str) -> MergeableAggregate:
    """Return a sum aggregate that yields 0 over no rows."""
    return MergeableAggregate(
        as_column(value),
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def row_count() -> MergeableAggregate:
    """Return a row count aggregate."""
    return total(lit(1))


def largest(value: Column | str) -> MergeableAggregate:
    """Return a max aggregate that ignores nulls. Acts like `lag` on a struct whose first field is the sort key."""
    return MergeableAggregate(as_column(value), F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    before: MergeableAggregates,
    overall: MergeableAggregates | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group (`before`) and over the whole group (`overall`).

    `order_by` must be unique within a group. Nulls in the `within` columns form their own groups. Range partitioning
    adds a shuffle, so it is used only for groups that would fill a sizeable fraction of a task; the rest use a window.
    """
    overall = overall or {}
    if not within:
        return _aggregate_by_slice(df, order_by, before, overall, within)
    df = materialize(df)
    key_hash = xxhash64(*within)
    # The threshold is a fixed fraction of the row count, which bounds the number of hot keys to broadcast.
    skew_threshold = df.count() / (
        SPLITS_PER_TASK * shuffle_partitions(df.sparkSession)
    )
    hot_keys_df = materialize(
        df.groupBy(key_hash.alias("_large"))
        .count()
        .filter(col("count") > max(skew_threshold, 1))
        .drop("count")
    )
    if hot_keys_df.isEmpty():
        return _aggregate_by_window(df, order_by, before, overall, within)
    hot_df, cold_df = (
        df.join(broadcast(hot_keys_df), key_hash == col("_large"), how)
        for how in ("left_semi", "left_anti")
    )
    hot_result_df = _aggregate_by_slice(hot_df, order_by, before, overall, within)
    return hot_result_df.unionByName(
        _aggregate_by_window(cold_df, order_by, before, overall, within)
    )


def _aggregate_by_window(
    df: DataFrame,
    order_by: Sequence[Column | str],
    before: MergeableAggregates,
    overall: MergeableAggregates,
    within: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*within)
    preceding_rows = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_cols = {
        name: agg.merge(lit(None), agg.aggregate(agg.value).over(preceding_rows))
        for name, agg in before.items()
    }
    return df.withColumns(
        running_cols
        | {
            name: agg.aggregate(agg.value).over(group_window)
            for name, agg in overall.items()
        }
    )


def _aggregate_by_slice(
    df: DataFrame,
    order_by: Sequence[Column | str],
    before: MergeableAggregates,
    overall: MergeableAggregates,
    within: Sequence[str],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both branches of the plan the same partitions.
    sliced_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sliced_df = sliced_df.withColumn("_part", struct("_slice", *within))

    summaries_df = sliced_df.groupBy("_part").agg(
        *(
            agg.aggregate(agg.value).alias(name)
            for name, agg in {**before, **overall}.items()
        )
    )
    # Each group has at most one summary row per shuffle partition.
    group_window = Window.partitionBy(*(f"_part.{name}" for name in within))
    preceding_slices = group_window.orderBy("_part._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_slice_aggs_df = summaries_df.select(
        "_part",
        *(
            agg.aggregate(col(name)).over(preceding_slices).alias(name)
            for name, agg in before.items()
        ),
        *(
            agg.aggregate(col(name)).over(group_window).alias(name)
            for name, agg in overall.items()
        ),
    )

    preceding_rows = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {
        name: agg.merge(col(name), agg.aggregate(agg.value).over(preceding_rows))
        for name, agg in before.items()
    }
    return (
        sliced_df.join(cross_slice_aggs_df, "_part")
        .withColumns(running_cols)
        .drop("_part", "_slice")
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    size: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add a 1-based `row_number` per group as `rank_col`. `size` optionally names a column for the group's row count.

    `order_by` must be unique within a group. Rows are shuffled once: each rank is the row's position in its sorted
    slice plus an offset. The number of offsets is at most the number of slices plus groups. Set `few_groups` only if
    the group count does not grow with the data, as it broadcasts the offsets without checking their size.
    """
    index_cols = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    sliced_df = materialize(df.orderBy(*within, *order_by).withColumns(index_cols))
    sliced_df = sliced_df.withColumn("_part", struct("_slice", *within))

    summaries_df = sliced_df.groupBy("_part").agg(
        count("*").alias("rows"), F.max("_row").alias("last_row")
    )
    # Each group has at most one summary row per shuffle partition.
    group_window = Window.partitionBy(*(f"_part.{column}" for column in within))
    offsets_df = summaries_df.select(
        "_part",
        (F.sum("rows").over(group_window.orderBy("last_row")) - col("last_row")).alias(
            "_offset"
        ),
        F.sum("rows").over(group_window).alias("_size"),
    )
    new_cols = [
        (col("_row") + col("_offset")).alias(rank_col),
        *([col("_size").alias(size)] if size else []),
    ]
    can_broadcast = few_groups or not within
    joined_df = (
        sliced_df.join(broadcast(offsets_df), "_part")
        if can_broadcast
        else lookup_join(sliced_df, offsets_df, ["_part"])
    )
    return joined_df.select(*df.columns, *new_cols)


def with_tile(
    df: DataFrame,
    tile_col: str,
    num_tiles: int,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add `ntile(num_tiles)` as `tile_col`. Tiles are numbered from 1, and the first tiles take any remainder."""
    row_index = col("_rank") - 1
    remainder = col("_rows") % num_tiles
    base_size = _integer_divide(col("_rows"), lit(num_tiles))
    in_large_tile = row_index < remainder * (base_size + 1)
    tile_index = when(
        in_large_tile, _integer_divide(row_index, base_size + 1)
    ).otherwise(_integer_divide(row_index - remainder, base_size))
    ranked_df = with_rank(
        df, "_rank", order_by, within, size="_rows", few_groups=few_groups
    )
    return ranked_df.withColumn(tile_col, tile_index + 1).drop("_rank", "_rows")


def top_per_group(
    df: DataFrame,
    rank_col: str,
    limit: int,
    order_by: Sequence[Column],
    within: Sequence[str],
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based rank in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a large group is never sent to one task in full.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return (
        df.withColumn(rank_col, rank)
        .filter(col(rank_col) <= limit)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
