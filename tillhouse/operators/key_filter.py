"""A Bloom filter that separates possible key matches from definite non-matches without shuffling the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

# Maximum number of (word index, bitmask) rows in the filter, regardless of the key count.
NUM_WORDS = 1 << 21
BITS_PER_KEY = 4
# Above this key count, the false positive rate exceeds one third.
KEY_CAPACITY = 24 * NUM_WORDS


class BloomFilter:
    """A null-safe blocked Bloom filter built from the rows of `keys_df`.

    Rows with the same key always get the same result. The false positive rate is about 1% at ten million keys
    and rises with the key count. There are no false negatives.
    """

    def __init__(self, keys_df: DataFrame, num_words: int = NUM_WORDS):
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        self._digest = xxhash64(*keys_df.columns, *map(isnull, keys_df.columns)).alias(
            "_digest"
        )
        # Spark does no subexpression elimination in filters, so hash the key once into a column instead of once per bit.
        key_hash = col("_digest")
        bit_positions = (
            shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63)
            for i in range(BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
            for position in bit_positions
        )
        self._word = pmod(key_hash, lit(num_words))
        self._mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        keys_by_word = keys_df.select(self._digest).groupBy(self._word.alias("_word"))
        self._bits = materialize(keys_by_word.agg(bit_or(self._mask).alias("_bits")))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._where(df, self._may_match())

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by `candidates`, preserving their partitioning."""
        return self._where(df, ~self._may_match())

    def _may_match(self) -> Column:
        return col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        hashed_df = df.select("*", self._digest).withColumn("_word", self._word)
        return (
            hashed_df.join(broadcast(self._bits), "_word", "left")
            .filter(condition)
            .drop("_digest", "_word", "_bits")
        )
