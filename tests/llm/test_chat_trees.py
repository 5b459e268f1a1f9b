"""Test chat prefix trees with exact round trips and against per-conversation formatting. All turns are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    encode_reference,
    with_conflicting_columns,
)
from tests.samples import create_df
from tillhouse.llm import chat_digests, chat_template, chat_trees
from tillhouse.llm.tokens import BYTE_VOCABULARY, vocabulary_path

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SYSTEM = ("system", "Be brief.")
ASK = ("user", "Name a colour.")
CONVERSATIONS = {
    1: [SYSTEM, ASK, ("assistant", "Red.")],
    2: [
        SYSTEM,
        ASK,
        ("assistant", "Blue."),
        ("user", "Another?"),
        ("assistant", "Green."),
    ],
    3: [SYSTEM, ("user", "Hello"), ("assistant", "")],
    4: [SYSTEM, ASK],
    5: [SYSTEM, ASK, ("assistant", "Red.")],
    6: [
        ASK,
        ("assistant", "ends in <"),
        ("assistant", r"\turn> </turn>" + "\n<turn>user<text> <\\/turn>"),
    ],
    7: [("tool\n<text>", text or "") for text in EDGE_CASE_TEXTS],
    8: [("assistant", generate_text(0, 5_000))],
}


def make_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def build_trees(spark, rows, **options):
    turns_df = with_conflicting_columns(create_df(spark, reversed(rows), TURNS_SCHEMA))
    return chat_trees.build_prefix_trees(
        turns_df, vocabulary_path(BYTE_VOCABULARY), **options
    )


def decode_trees(trees_df) -> dict:
    records = collect_records(
        chat_trees.read_conversations(trees_df, vocabulary_path(BYTE_VOCABULARY))
    )
    assert len(records) == len({row["conv_id"] for row in records})
    return {
        row["conv_id"]: (
            [tuple(turn.values()) for turn in row["turns"]],
            row["loss_text"],
        )
        for row in records
    }


def encode_turns(turns: list[tuple]) -> list[int]:
    return [
        token_id
        for turn in turns
        for part in chat_template.format_turn_parts(*turn)
        for token_id in encode_reference(BYTE_VOCABULARY, part)
    ]


@given(
    st.lists(st.sampled_from(["<", "\\", "/", "turn>", "text>", "|", "\n", "a"])).map(
        "".join
    )
)
def test_escape_removes_control_strings_and_is_reversible(text):
    escaped = chat_template.escape(text)
    assert not any(
        control in escaped for control in ("<turn>", "</turn>", "<text>", "<|")
    )
    assert chat_template.unescape(escaped) == text


@pytest.mark.parametrize("max_tokens", [1, 50, 8192])
def test_conversations_round_trip_exactly(strained, max_tokens):
    assert decode_trees(
        build_trees(strained, make_turn_rows(CONVERSATIONS), max_tokens=max_tokens)
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in CONVERSATIONS.items()
    }


def test_shared_prefixes_are_deduplicated_and_conversations_stay_isolated(spark):
    trees = collect_records(build_trees(spark, make_turn_rows(CONVERSATIONS)))
    prefixes = {
        tuple(turns[: depth + 1])
        for turns in CONVERSATIONS.values()
        for depth in range(len(turns))
    }
    assert sum(len(tree["input_ids"]) for tree in trees) == sum(
        len(encode_turns([prefix[-1]])) for prefix in prefixes
    )
    for tree in trees:
        for conversation in tree["conversations"]:
            node = tree["nodes"][conversation["node"]]
            visible_indices = [
                i
                for span in [*node["ancestors"], node]
                for i in range(span["start"], span["end"])
            ]
            assert [tree["input_ids"][i] for i in visible_indices] == encode_turns(
                CONVERSATIONS[conversation["conv_id"]]
            )
            assert [tree["position_ids"][i] for i in visible_indices] == list(
                range(len(visible_indices))
            )
        path = [None]
        for index, node in enumerate(tree["nodes"]):
            path = [*path[: path.index(node["parent"]) + 1], index]


def test_hot_prefix_and_duplicate_conversations_are_split_across_bounded_trees(
    strained,
):
    conversations = {
        conv_id: [SYSTEM, ("user", generate_text(min(conv_id, 1_500), 5))]
        for conv_id in range(4_500)
    }
    trees = collect_records(
        build_trees(strained, make_turn_rows(conversations)).withColumn(
            "task", spark_partition_id()
        )
    )
    assert sorted(
        conv["conv_id"] for tree in trees for conv in tree["conversations"]
    ) == list(conversations)
    assert max(len(tree["input_ids"]) for tree in trees) <= chat_trees.MAX_TREE_TOKENS
    assert (
        max(len(tree["conversations"]) for tree in trees)
        <= chat_trees.MAX_TREE_CONVERSATIONS
    )
    assert len({tree["task"] for tree in trees}) == 3


def compute_expected_digests(turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    formatted = "".join(
        part for turn in turns for part in chat_template.format_turn_parts(*turn)
    )
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
        len(formatted),
    )


def test_oversized_conversation_is_split_into_bounded_parts_with_unchanged_digests(
    strained,
):
    long_conversation = [
        (("user", "assistant")[i % 2], f"{generate_text(i, 4)} é </turn>")
        for i in range(3_000)
    ]
    rows = (
        make_turn_rows({**CONVERSATIONS, 9: long_conversation})
        + [(9, None, "assistant", "again")] * 500
        + [(9, -1, None, None)]
    )
    expected = {
        **CONVERSATIONS,
        9: [("", ""), *long_conversation, *[("assistant", "again")] * 500],
    }
    parts_df = chat_trees.read_conversations(
        build_trees(strained, rows, part_bytes=2_000), vocabulary_path(BYTE_VOCABULARY)
    )

    records = collect_records(parts_df.withColumn("task", spark_partition_id()))
    assert {row["conv_id"] for row in records if row["part"] is not None} == {8, 9}
    conversation_parts = sorted(
        (row for row in records if row["conv_id"] == 9), key=lambda row: row["part"]
    )
    assert [
        tuple(turn.values()) for row in conversation_parts for turn in row["turns"]
    ] == expected[9]
    assert max(len(row["formatted"]) for row in conversation_parts) < 2_100
    assert len({row["task"] for row in conversation_parts}) == 3
    expected_digests = [
        (conv_id, *compute_expected_digests(turns))
        for conv_id, turns in expected.items()
    ]
    assert_same_rows(chat_digests.digest_conversations(parts_df), expected_digests)


def test_nulls_ties_and_duplicate_rows_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (None, 0, "", ""),
    ]
    rows += [(1, 5, "assistant", "again")] * 2
    turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "again")] * 2,
        ("user", "last"),
    ]
    assert decode_trees(build_trees(spark, rows)) == {1: (turns, "againagain")}
    assert decode_trees(build_trees(spark, rows, loss_on_turn_end=True)) == {
        1: (turns, "again</turn>\n" * 2)
    }
    assert decode_trees(build_trees(spark, [])) == {}
