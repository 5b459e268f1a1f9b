"""Connected components using alternating large-star and small-star passes.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014).
The number of passes grows with the logarithm of a component's size rather than with its diameter,
and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    The `node` column excludes roots and nodes that have only self-loops.
    """
    src_col, dst_col = raw_edges_df.columns
    edges_df = materialize(
        raw_edges_df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    # Iterate until every component is a star, i.e. every node with a smaller neighbour has degree 1.
    while not (inner_nodes_df := materialize(_inner_nodes(edges_df))).isEmpty():
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df, inner_nodes_df)))
        )
    return edges_df.toDF("node", "root")


def _inner_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes that are greater than their `lowest` neighbour and have a `degree` above 1."""
    endpoints_df = edges_df.select(explode(array("low", "high")).alias("node"), "low")
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )
    return nodes_df.filter((col("lowest") < col("node")) & (col("degree") > 1))


def _large_star(edges_df: DataFrame, inner_nodes_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges_df.withColumnRenamed("low", "node"), inner_nodes_df, ["node"], "left"
    )
    return joined_df.select("high", coalesce("lowest", "node").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    nodes_df = edges_df.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )
    joined_df = lookup_join(edges_df, nodes_df, ["high"], weight="degree")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()
