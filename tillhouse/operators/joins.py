"""Many-to-one joins that handle skewed join keys and lookup tables of any size."""

from __future__ import annotations

import re
import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.sources.scratch import materialize

# Higher than Spark's default because table sizes are measured here rather than estimated.
DEFAULT_BROADCAST_LIMIT = "64m"
# A key is hot if it has more than 1 / SHARE_RESOLUTION of the rows, so there are always fewer hot keys than this.
SHARE_RESOLUTION = 4096
# Splits are hash-partitioned, so a few per task are needed to balance the load. More would only increase replication.
SPLITS_PER_TASK = 4
KEY_SAMPLE_FRACTION = 0.02
_UNIT_SHIFTS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}
_SIZE_CACHE: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key; `how` is inner, left, left_semi or left_anti.

    `lookup_df` is materialized once and measured. If it fits within `broadcast_limit`, it is broadcast to avoid
    shuffling `df`. Otherwise this falls back to `salted_join`.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df not in _SIZE_CACHE:
        _SIZE_CACHE[lookup_df] = measure_bytes(lookup_df)
    if _SIZE_CACHE[lookup_df] <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, weight)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Run a shuffle-based `lookup_join`, salting each hot key in proportion to its frequency.

    Key frequencies affect load balancing but not the result. They are estimated by an extra pass that samples `df`.
    If `lookup_df` contains every potential hot key and has a column with each key's row count, pass that column as
    `weight` to skip sampling. The salt is derived from row values, so select only the required columns first.
    """
    on, lookup_df = list(on), materialize(lookup_df)
    keys_df = (
        lookup_df if weight else df.select(*on).sample(KEY_SAMPLE_FRACTION, seed=0)
    )
    hot_keys_df = broadcast(
        _find_hot_keys(keys_df, on, col(weight) if weight else lit(1))
    )

    def with_split_counts(input_df: DataFrame) -> DataFrame:
        # Joining on the hash also handles a hot null key and keeps the broadcast rows fixed-width.
        hashed_df = input_df.withColumn("_key_hash", xxhash64(*on))
        return (
            hashed_df.join(hot_keys_df, "_key_hash", "left")
            .drop("_key_hash")
            .fillna({"_splits": 1})
        )

    # Row values spread a partition's rows; the partition ID spreads exact duplicates. The salt must be deterministic
    # across task retries, so exclude arrays, maps and floats, whose ordering or rounding can depend on input order.
    salt_cols = (
        col(f"`{name}`")
        for name, dtype in df.dtypes
        if not re.search("array<|map<|double|float", dtype)
    )
    salted_df = with_split_counts(df).withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *salt_cols), col("_splits"))
    )
    replicated_df = with_split_counts(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_splits") - 1))
    )
    return (
        salted_df.drop("_splits")
        .join(replicated_df.drop("_splits").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, using the session's setting if present. Negative means disabled."""
    threshold = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT)
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) << _UNIT_SHIFTS[unit]


def measure_bytes(df: DataFrame) -> int:
    """Scan `df` and return the in-memory size of its values in bytes."""
    return df.agg(sum_or_zero(_value_bytes(struct(*df.columns), df.schema))).collect()[
        0
    ][0]


def _value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _value_bytes(x, data_type.elementType),
            ),
            slot_bytes,
        )
    return slot_bytes


def _find_hot_keys(keys_df: DataFrame, on: list[str], weight: Column) -> DataFrame:
    """Return each hot key's hash and required number of `_splits`, in fewer than `SHARE_RESOLUTION` rows."""
    weights_df = materialize(
        keys_df.groupBy(xxhash64(*on).alias("_key_hash")).agg(
            F.sum(weight).alias("weight")
        )
    )
    scaled_weight = (
        try_divide(col("weight"), weights_df.agg(F.sum("weight")).scalar())
        * SHARE_RESOLUTION
    )
    max_splits = SPLITS_PER_TASK * shuffle_partitions(weights_df.sparkSession)
    splits_df = weights_df.select(
        "_key_hash",
        least(ceil(scaled_weight), lit(max_splits)).cast("int").alias("_splits"),
    )
    return materialize(splits_df.filter(col("_splits") > 1))
