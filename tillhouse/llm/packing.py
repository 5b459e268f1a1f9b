"""Pack documents into fixed-length sequences using shortest-pack-first histogram packing.

See Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without Cross-contamination" (2021). The packing
plan is built from the histogram of piece lengths, so its size depends only on the sequence length, not on the corpus.
Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    transform,
)

from tillhouse.llm.columns import doc_id, text_or_empty
from tillhouse.llm.runtime import map_batches, materialize
from tillhouse.llm.tokens import pack_ids, broadcast_encoder
from tillhouse.llm.words import sizes_to_offsets
from tillhouse.operators.ordering import with_rank

SEQUENCE_LENGTH = 1024
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences of `used` tokens each, stored as `runs` of (piece length, piece count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> PackingPattern:
        """Return a pattern for `count` sequences with `repeats` more pieces, which must be no longer than earlier ones."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return PackingPattern(self.used + length * repeats, tuple(runs.items()), count)


def split_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into full-length pieces and at most one shorter piece.

    Returns `doc_id`, the piece's `start` in the document, `length`, `doc_tokens`, and `ids` as little-endian uint32
    bytes. Null or empty text produces only `end_id`. Each row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for doc_ids, ids, offsets in encoder.value.encode_documents(batches, end_id):
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // sequence_length)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = (
                np.arange(len(doc_indices))
                - sizes_to_offsets(piece_counts)[doc_indices]
            ) * sequence_length
            lengths = np.minimum(token_counts[doc_indices] - starts, sequence_length)
            yield {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": pack_ids(ids, sizes_to_offsets(lengths)),
            }

    return map_batches(
        docs.select(doc_id(), text_or_empty()), split_batches, _PIECE_SCHEMA
    )


def plan_patterns(
    histogram: Mapping[int, int], sequence_length: int = SEQUENCE_LENGTH
) -> list[PackingPattern]:
    """Build the packing plan by assigning pieces, longest first, to the shortest sequences with enough capacity.

    Pieces that fit no existing sequence start new ones, with as many pieces per sequence as fit. This is equivalent
    to placing them one at a time. Each distinct length adds at most three patterns.
    """
    if not all(length and 0 < length <= sequence_length for length in histogram):
        raise ValueError(f"Pieces must have 1 to {sequence_length} tokens.")
    pattern_heap: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while (
            remaining
            and pattern_heap
            and pattern_heap[0].used + length <= sequence_length
        ):
            pattern = heapq.heappop(pattern_heap)
            n_placed = min(remaining, pattern.count)
            heapq.heappush(pattern_heap, pattern.extended(length, 1, n_placed))
            if n_placed < pattern.count:
                heapq.heappush(
                    pattern_heap, pattern._replace(count=pattern.count - n_placed)
                )
            remaining -= n_placed
        max_repeats = sequence_length // length
        for repeats, count in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and count:
                heapq.heappush(
                    pattern_heap,
                    PackingPattern(0, (), 0).extended(length, repeats, count),
                )
    return sorted(pattern_heap, reverse=True)


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece from `split_documents` a `sequence_id` and an `offset` within it, both contiguous from 0.

    Only `doc_id`, `start` and `length` are required. Other columns pass through, and any existing assignment is
    overwritten. Pieces of equal length are ranked by document and start with a range-partitioned sort, which avoids
    skew by spreading even the most common length across all tasks. Duplicate pieces each get their own slot.
    """
    row_struct = struct("*").alias("row")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("piece"), row_struct
        )
    )
    keys = indexed.select("piece", "row.doc_id", "row.start", "row.length")
    histogram = dict(
        keys.groupBy(least("length", lit(sequence_length + 1))).count().collect()
    )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, sequence_length))
    )

    ranked = with_rank(
        keys, "rank", ["doc_id", "start", "piece"], ["length"], few_groups=True
    )
    with_slots = ranked.join(broadcast(slots), "length").filter(
        expr("rank BETWEEN first_rank AND last_rank")
    )
    slot_index = col("rank") - col("first_rank")
    assignments = with_slots.select(
        "piece",
        (
            col("first_sequence") + call_function("div", slot_index, col("repeats"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("repeats") * col("length")).alias(
            "offset"
        ),
    )
    return indexed.join(assignments, "piece").select("row.*", "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with `ids` padded to full length, `n_tokens` excluding padding, and `pieces`.

    The piece offsets mark where a trainer should reset position ids and attention masks.
    """
    parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    return sequences.select(
        "sequence_id",
        rpad(ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        "n_tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each run of each pattern."""
    rows = []
    last_rank_by_length = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            previous_rank = last_rank_by_length.get(length, 0)
            last_rank_by_length[length] = previous_rank + repeats * pattern.count
            rows.append(
                (
                    length,
                    previous_rank + 1,
                    last_rank_by_length[length],
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            offset += length * repeats
        first_sequence += pattern.count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
