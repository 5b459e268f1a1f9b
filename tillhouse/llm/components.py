"""Connected components of document links, using alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014). A
large cluster of duplicates converges to a single star, so each node's edges are salted across tasks to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
)

from tillhouse.llm.runtime import materialize
from tillhouse.operators.joins import shuffle_partitions


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no output row. Each iteration is materialized, so losing an executor never recomputes earlier iterations.
    """
    src, dst = links.columns
    oriented = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(oriented.filter(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("neighbour") > col("centre")
    )
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("centre", "smallest").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("neighbour") == col("smallest"), col("centre")).otherwise(
        col("neighbour")
    )
    smaller_neighbours = _with_min_neighbour(edges.toDF("centre", "neighbour"))
    return smaller_neighbours.select(
        node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("smallest"), count("*").alias("degree"))
    )
    return nodes.filter(
        (col("smallest") < col("centre")) & (col("degree") > 1)
    ).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each centre's minimum neighbour as `smallest`. Pre-aggregation limits each window to one row per salt."""
    salted = edges.withColumn(
        "salt", pmod(xxhash64("neighbour"), lit(shuffle_partitions(edges.sparkSession)))
    )
    min_per_salt = salted.groupBy("centre", "salt").agg(
        F.min("neighbour").alias("smallest")
    )
    min_per_centre = min_per_salt.withColumn(
        "smallest", F.min("smallest").over(Window.partitionBy("centre"))
    )
    return salted.join(min_per_centre, ["centre", "salt"])
