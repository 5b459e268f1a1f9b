"""Deduplicate and count mostly distinct rows, using constant memory per task regardless of input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, when, xxhash64

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.operators.joins import KEY_SAMPLE_FRACTION
from tillhouse.sources.scratch import materialize

ROWS_PER_TASK = 500_000
# A row is hot if its occurrence count exceeds this fraction of ROWS_PER_TASK.
HOT_SHARE_THRESHOLD = 0.2


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows with their occurrence counts in `count_col`.

    A plain groupBy pre-aggregates each input partition in a hash table, which saves nothing when duplicates are rare.
    Here only hot rows are pre-aggregated; the rest are counted after a shuffle whose partition count scales with their
    volume. Sampling determines the hot rows and the partition count, and affects load balancing but not the result.
    """

    def count_duplicates(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy("_digest", *df.columns)
            .agg(count("*").alias(count_col))
            .drop("_digest")
        )

    row_hash = xxhash64(*df.columns).alias("_digest")
    sample_counts_df = materialize(
        df.sample(KEY_SAMPLE_FRACTION, seed=0).groupBy(row_hash).count()
    )
    is_hot = col("count") > HOT_SHARE_THRESHOLD * ROWS_PER_TASK * KEY_SAMPLE_FRACTION
    num_hot_hashes, num_cold_rows = sample_counts_df.agg(
        count_if(is_hot), sum_or_zero(when(~is_hot, col("count")))
    ).first()
    num_partitions = max(
        math.ceil(num_cold_rows / KEY_SAMPLE_FRACTION / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # Spark normalises floating-point grouping keys, so repartitioning by the original columns would shuffle twice.
    hashed_df = df.select(row_hash, "*")
    if not num_hot_hashes:
        return count_duplicates(hashed_df.repartition(num_partitions, "_digest"))
    hot_hashes_df = broadcast(sample_counts_df.filter(is_hot).select("_digest"))
    hot_df, cold_df = (
        hashed_df.join(hot_hashes_df, "_digest", how)
        for how in ("left_semi", "left_anti")
    )
    return count_duplicates(cold_df.repartition(num_partitions, "_digest")).unionByName(
        count_duplicates(hot_df)
    )
