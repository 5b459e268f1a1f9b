"""Find which members of a group are connected by a pairwise predicate, without materialising all pairs.

Each task processes a tile of bounded size and emits only its spanning forest. A group larger than a tile is split
into partitions, with a few anchor members replicated to each. This connects a large group of near-duplicates in
linear time. Members left outside the largest component (the core) are then compared with every partition, so no
connection is missed. That would be quadratic for groups with many non-core members, so those groups are passed to a
caller-supplied fallback instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.runtime import map_batches, materialize
from tillhouse.operators.joins import lookup_join

NUM_ANCHORS = 8
MAX_UNMATCHED_BLOCKS = 4
_LINKS_PER_BATCH = 50_000

# Takes a tile's payloads and returns a matcher: (member index, candidate indices) -> boolean mask of matches.
PairMatcherFactory = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]


def build_spanning_edges(
    members_df: DataFrame,
    test: PairMatcherFactory,
    fallback_linker: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`node`, `root`) that connect exactly the members that `test` connects within each group.

    `members_df` has `group`, `node` and the `payload` to compare, plus the group's `size`, its `first` node and the
    number of task-sized partitions it needs (`parts`). If given, `fallback_linker` builds the edges for groups whose
    non-core members fill more than `MAX_UNMATCHED_BLOCKS` blocks.
    """
    members_df = materialize(
        members_df.select("group", "node", "payload", "size", "first", "parts")
    )
    is_split = col("parts") > 1
    is_anchor = is_split & (
        (col("node") == col("first")) | (_hash_bucket("size", seed=1) < NUM_ANCHORS)
    )
    tile_ids = when(is_anchor, _index_sequence(col("parts"))).otherwise(
        array(_hash_bucket("parts"))
    )
    edges_df = materialize(
        _link_tiles(
            members_df.withColumn("tile", explode(tile_ids)), test, leading=is_anchor
        )
    )
    split_members_df = members_df.filter(is_split)
    if split_members_df.isEmpty():
        return edges_df.drop("group")

    unresolved_df = _with_core_membership(split_members_df, edges_df)
    needs_fallback = (col("stray_blocks") > MAX_UNMATCHED_BLOCKS) & lit(
        fallback_linker is not None
    )
    extra_edges_df = _link_tiles(
        _build_non_core_tiles(unresolved_df.filter(~needs_fallback)),
        test,
        leading=col("in_core"),
    )
    edges_df = edges_df.union(extra_edges_df).drop("group")
    fallback_df = unresolved_df.filter(needs_fallback)
    return (
        edges_df
        if fallback_df.isEmpty()
        else edges_df.union(fallback_linker(fallback_df))
    )


def spanning_forest(
    count: int, matcher: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield (member, root) for each non-root member, where the root is the first member of its component.

    Once visited, a member is no longer a candidate in later comparisons.
    """
    unvisited = np.arange(count)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = matcher(frontier.pop(), unvisited)
            for member in unvisited[is_match].tolist():
                frontier.append(member)
                yield member, root
            unvisited = unvisited[~is_match]


def _with_core_membership(
    split_members_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Keep groups that have non-core members, adding an `in_core` flag and the core and non-core block counts."""
    roots_df = edges_df.groupBy("group", "node").agg(F.min("root").alias("root"))
    labelled_df = materialize(
        split_members_df.join(roots_df, ["group", "node"], "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    components_df = labelled_df.groupBy("group", "size", "root").count()
    cores_df = components_df.groupBy("group", "size").agg(
        F.max(struct("count", "root")).alias("core")
    )
    n_core = col("core.count")
    n_non_core = col("size") - col("core.count")
    return lookup_join(
        labelled_df, cores_df.filter(n_non_core > 0), ["group", "size"]
    ).withColumns(
        {
            "in_core": col("root") == col("core.root"),
            "core_blocks": ceil(col("parts") * n_core / col("size")),
            "stray_blocks": ceil(col("parts") * n_non_core / col("size")),
        }
    )


def _build_non_core_tiles(rows: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks where at least one is non-core. Non-core blocks are numbered first."""
    in_core = col("in_core")
    n_non_core_blocks = col("stray_blocks")
    n_core_blocks = col("core_blocks")
    block = when(in_core, n_non_core_blocks + _hash_bucket(n_core_blocks)).otherwise(
        _hash_bucket(n_non_core_blocks)
    )
    partner_blocks = array_remove(
        _index_sequence(
            when(in_core, n_non_core_blocks).otherwise(
                n_non_core_blocks + n_core_blocks
            )
        ),
        block,
    )
    paired_df = rows.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    return paired_df.withColumn(
        "tile", shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    )


def _link_tiles(
    tiled: DataFrame, test: PairMatcherFactory, leading: Column
) -> DataFrame:
    """Return each tile's spanning forest edges. Members flagged by `leading` sort first, so they become the roots."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (group, _), tile_rows in groupby(rows, itemgetter(0, 1)):
            _, _, nodes, payloads = zip(*tile_rows)
            for member, root in spanning_forest(len(nodes), test(list(payloads))):
                yield {"group": group, "node": nodes[member], "root": nodes[root]}

    def generate_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[dict]]:
        edges = generate_edges(batches)
        while batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield batch

    members_df = tiled.select(
        "group", "tile", "node", "payload", leading.alias("leads")
    )
    sorted_df = members_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", desc("leads"), "node"
    )
    return map_batches(
        sorted_df.drop("leads"),
        generate_edge_batches,
        "group long, node long, root long",
    )


def _hash_bucket(n_buckets: Column | str, seed: int = 0) -> Column:
    return pmod(xxhash64("node", lit(seed)), n_buckets)


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
