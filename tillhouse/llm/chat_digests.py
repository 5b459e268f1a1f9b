"""Checksums of formatted conversations, for auditing training examples against their source."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    isnull,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tillhouse.llm.runtime import map_batches, materialize

_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_HASH_COLUMNS = ("turns_sha256", "loss_sha256")


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Return one checksum row per conversation from `chat_trees.read_conversations`, independent of how it was split.

    The columns are `conv_id`, `n_turns`, `turns_sha256` (over each role and text, each followed by a newline),
    `loss_chars` and `loss_sha256` (over the text selected by the loss mask), and `formatted_chars`. Partial SHA-256
    digests cannot be merged, so the parts of a split conversation stream through one task in order. Unsplit
    conversations are hashed without a shuffle.
    """
    is_unsplit = isnull("part")

    def hash_if_unsplit(text: Column) -> Column:
        return when(is_unsplit, sha2(text, 256)).otherwise(text)

    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    rows = materialize(
        parts.select(
            "conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            hash_if_unsplit(array_join(serialized_turns, "")).alias("turns_sha256"),
            length("loss_text").cast("long").alias("loss_chars"),
            hash_if_unsplit(col("loss_text")).alias("loss_sha256"),
            length("formatted").cast("long").alias("formatted_chars"),
        )
    )
    sorted_parts = (
        rows.filter(~is_unsplit)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        rows.filter(is_unsplit)
        .drop("part")
        .unionByName(map_batches(sorted_parts, _digest_sorted_batches, _DIGESTS_SCHEMA))
    )


def _digest_sorted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts, hashers = Counter(), {name: hashlib.sha256() for name in _HASH_COLUMNS}
        for part in parts:
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        yield [
            {
                "conv_id": conv_id,
                **counts,
                **{name: hasher.hexdigest() for name, hasher in hashers.items()},
            }
        ]
