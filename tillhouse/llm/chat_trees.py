"""Pack chat training examples into prefix trees, so conversations share the tokens of their common leading turns.

Sorting conversations by their turns gives the depth-first order of their prefix tree, and each task packs its partition
into trees of bounded size. A system prompt shared by a third of all conversations is therefore spread across many
tasks, and is emitted once per tree.

A tree has `input_ids`, `position_ids` and `loss_mask`, one entry per token; `nodes`, one per turn; and
`conversations`, each with the index of its last node. A node covers the token range [`start`, `end`). Its tokens
attend causally to one another, and to the half-open intervals in `ancestors`.

A conversation far longer than any context window is split into parts at turn boundaries, so no task has to hold all of
it in memory. Each part is a separate example whose position ids start at 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.chat_template import parse_turns, format_turn_parts, unescape
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.runtime import bounded_ranges, map_batches, materialize
from tillhouse.llm.tokens import Encoder, broadcast_encoder
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_running_aggregates, total

MAX_TREE_TOKENS = 8192
MAX_TREE_CONVERSATIONS = 1024
PART_BYTES = 1 << 20
LOSS_ROLE = "assistant"
_TREES_SCHEMA = (
    "input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<parent: int, start: int, end: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: long, part: long, node: int>>"
)
_DECODED_SCHEMA = "conv_id long, part long, turns array<struct<role: string, text: string>>, loss_text string, formatted string"
_MARKER_BYTES = len("".join(format_turn_parts("", "")))
_CHARS_PER_BATCH = 1 << 20


class _Turn(NamedTuple):
    content: tuple[str, str]
    ids: np.ndarray
    loss_mask: np.ndarray


@dataclass
class _Tree:
    """A prefix tree built in depth-first order. `path` holds the node indices of the last conversation added."""

    turns: list[_Turn] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    tokens: int = 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        pairs = enumerate(zip(self.path, turns))
        mismatch_depths = (
            depth
            for depth, (node, turn) in pairs
            if self.turns[node].content != turn.content
        )
        return next(mismatch_depths, min(len(self.path), len(turns)))

    def takes(self, turns: list[_Turn], max_tokens: int) -> bool:
        prefix_length = self.shared_turns(turns)
        new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
        has_capacity = len(self.conversations) < MAX_TREE_CONVERSATIONS and (
            not new_tokens or self.tokens + new_tokens <= max_tokens
        )
        return not self.nodes or (prefix_length > 0 and has_capacity)

    def add(self, key: dict, turns: list[_Turn]) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            parent = self.path[-1] if self.path else None
            ancestors = (
                [] if parent is None else _get_attention_intervals(self.nodes[parent])
            )
            end = self.tokens + len(turn.ids)
            self.path.append(len(self.nodes))
            self.nodes.append(
                {
                    "parent": parent,
                    "start": self.tokens,
                    "end": end,
                    "ancestors": ancestors,
                }
            )
            self.turns.append(turn)
            self.tokens = end
        self.conversations.append({**key, "node": self.path[-1]})

    def row(self) -> dict:
        offsets = (
            sum(span["end"] - span["start"] for span in node["ancestors"])
            for node in self.nodes
        )
        positions = [
            offset + np.arange(len(turn.ids), dtype=np.int32)
            for offset, turn in zip(offsets, self.turns)
        ]
        return {
            "input_ids": np.concatenate([turn.ids for turn in self.turns]).astype(
                np.int32
            ),
            "position_ids": np.concatenate(positions),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def build_prefix_trees(
    turns: DataFrame,
    vocabulary: str,
    max_tokens: int = MAX_TREE_TOKENS,
    loss_on_turn_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build prefix trees from (`conv_id`, `turn`, `role`, `text`) rows. The vocabulary must decode losslessly.

    The loss mask covers assistant text, plus its end markers if `loss_on_turn_end` is set. A null role or text is
    treated as empty. Every row is a turn: null turn numbers sort last, and ties are broken by role and text. Rows with
    a null `conv_id` are dropped because they cannot be grouped into conversations.

    A conversation that exceeds `max_tokens` gets its own tree. One that exceeds `part_bytes` is split, and each turn's
    `part` is its byte offset integer-divided by `part_bytes`; otherwise `part` is null. Individual turns are never
    split. Tree boundaries depend on the partitioning. Other columns are ignored, and empty input produces no trees.
    """
    encoder = broadcast_encoder(turns.sparkSession, vocabulary)
    # Materialize so the sort samples only the paths and the text is never in two shuffles at once.
    conversations = materialize(
        _assign_turns_to_parts(turns, part_bytes)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list("turn")).alias("turns"), F.sum("size").alias("size")
        )
        .withColumn(
            "path",
            transform("turns", lambda turn: xxhash64(turn["role"], turn["text"])),
        )
    )
    sorted_conversations = conversations.orderBy("path", "conv_id", "part").drop("path")

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        tree = _Tree()
        for batch in (
            batch[rows]
            for batch in batches
            for rows in bounded_ranges(batch["size"].to_numpy())
        ):
            completed_trees = []
            for key, conversation in _tokenize_conversations(
                batch, encoder.value, loss_on_turn_end
            ):
                if not tree.takes(conversation, max_tokens):
                    completed_trees.append(tree.row())
                    tree = _Tree()
                tree.add(key, conversation)
            yield completed_trees
        if tree.nodes:
            yield [tree.row()]

    return map_batches(sorted_conversations, build_trees, _TREES_SCHEMA)


def read_conversations(trees: DataFrame, vocabulary: str) -> DataFrame:
    """Decode each conversation from the tokens that its last node attends to.

    Returns `conv_id`, `part`, `turns`, the unescaped `loss_text` selected by the loss mask, and the `formatted` text.
    A split conversation has one row per part.
    """
    encoder = broadcast_encoder(trees.sparkSession, vocabulary)

    def decode_tree(tree: pa.StructScalar) -> Iterator[dict]:
        decode = encoder.value.decode
        input_ids, loss_mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("input_ids", "loss_mask")
        )
        for conversation in tree["conversations"].as_py():
            spans = _get_attention_intervals(
                tree["nodes"][conversation["node"]].as_py()
            )
            token_indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            runs = np.split(
                input_ids[token_indices],
                np.flatnonzero(np.diff(loss_mask[token_indices], prepend=False)),
            )
            formatted = decode(input_ids[token_indices])
            yield {
                "conv_id": conversation["conv_id"],
                "part": conversation["part"],
                "turns": parse_turns(formatted),
                "loss_text": "".join(unescape(decode(run)) for run in runs[1::2]),
                "formatted": formatted,
            }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        rows, buffered_chars = [], 0
        for row in (
            row
            for batch in batches
            for tree in batch.to_struct_array()
            for row in decode_tree(tree)
        ):
            rows.append(row)
            buffered_chars += len(row["formatted"])
            if buffered_chars >= _CHARS_PER_BATCH:
                yield rows
                rows, buffered_chars = [], 0
        yield rows

    return map_batches(
        trees.select("input_ids", "loss_mask", "nodes", "conversations"),
        decode_batches,
        _DECODED_SCHEMA,
    )


def _assign_turns_to_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return each `turn` with its `conv_id`, `size` and `part`. Oversized conversations get offsets from a range sort."""
    turn = struct(
        col("turn").isNull().alias("is_last"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    rows = turns.select(col("conv_id").cast("long"), turn.alias("turn")).filter(
        col("conv_id").isNotNull()
    )
    rows = rows.withColumn(
        "size", octet_length("turn.role") + octet_length("turn.text") + _MARKER_BYTES
    )
    oversized = materialize(
        rows.groupBy("conv_id")
        .agg(F.sum("size").alias("bytes"))
        .filter(col("bytes") > part_bytes)
    )
    if oversized.isEmpty():
        return rows.withColumn("part", lit(None).cast("long"))

    joined = lookup_join(rows, oversized, ["conv_id"], "left", weight="bytes")
    to_split = materialize(
        joined.filter(isnotnull("bytes")).withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    with_offsets = with_running_aggregates(
        to_split, ["turn", "copy"], {"before": total("size")}, within=["conv_id"]
    )
    parts = with_offsets.select(
        *rows.columns,
        call_function("div", col("before"), lit(part_bytes)).alias("part"),
    )
    return parts.unionByName(
        joined.filter(isnull("bytes")).drop("bytes"), allowMissingColumns=True
    )


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    *earlier, last = node["ancestors"] or [
        {"start": node["start"], "end": node["start"]}
    ]
    if last["end"] == node["start"]:
        return [*earlier, {"start": last["start"], "end": node["end"]}]
    return [*earlier, last, {"start": node["start"], "end": node["end"]}]


def _tokenize_conversations(
    batch: pa.RecordBatch, encoder: Encoder, loss_on_turn_end: bool
) -> Iterator[tuple[dict, list[_Turn]]]:
    conversations = [
        [(turn["role"], turn["text"]) for turn in turns]
        for turns in batch["turns"].to_pylist()
    ]
    unique_contents = list(
        dict.fromkeys(content for contents in conversations for content in contents)
    )
    ids, offsets = encoder.encode(
        pa.array(
            [
                part
                for content in unique_contents
                for part in format_turn_parts(*content)
            ]
        )
    )
    turns = {}
    for index, content in enumerate(unique_contents):
        start, body_start, body_end, end = offsets[3 * index : 3 * index + 4]
        loss_mask = np.zeros(end - start, bool)
        loss_mask[
            body_start - start : (end if loss_on_turn_end else body_end) - start
        ] = (content[0] == LOSS_ROLE)
        turns[content] = _Turn(content, ids[start:end], loss_mask)
    for key, contents in zip(
        batch.select(["conv_id", "part"]).to_pylist(), conversations
    ):
        yield key, [turns[content] for content in contents]
