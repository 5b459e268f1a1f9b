"""Test sequence packing against a sequential bin-packing reference and by reconstructing the documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    encode_reference,
    unpack_token_ids,
)
from tests.samples import create_df
from tillhouse.llm import packing
from tillhouse.llm.tokens import BYTE_VOCABULARY, vocabulary_path


def compute_reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        loads.sort()
        if loads and loads[0] + length <= capacity:
            loads[0] += length
        else:
            loads.append(length)
    return sorted(loads)


@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_sequential_packing(lengths):
    patterns = packing.plan_patterns(Counter(lengths), 24)
    sequences = [
        list(Counter(dict(pattern.runs)).elements())
        for pattern in patterns
        for _ in range(pattern.count)
    ]
    assert sorted(map(sum, sequences)) == compute_reference_bin_loads(lengths, 24)
    assert sorted(sum(sequences, [])) == sorted(lengths)


def test_large_corpus_plan_has_few_patterns_and_high_packing_efficiency():
    patterns = packing.plan_patterns(
        {length: 10**9 + 10**6 * (1024 - length) for length in range(1, 1025)}
    )
    assert len(patterns) <= 3 * 1024
    assert sum(
        pattern.used * pattern.count for pattern in patterns
    ) > 0.995 * 1024 * sum(pattern.count for pattern in patterns)


@pytest.mark.parametrize("length", [None, 0, 25])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 24 tokens"):
        packing.plan_patterns({length: 1}, 24)


def test_pieces_are_assigned_to_sequences_by_rank(any_session):
    rows = [(1, 0, 3), (2, 0, 7), (3, 0, 3), (3, 0, 3), (4, 0, 10)]
    pieces_df = create_df(any_session, rows, "doc_id long, start long, length long")
    expected = [
        (1, 0, 3, 1, 7),
        (2, 0, 7, 1, 0),
        (3, 0, 3, 2, 0),
        (3, 0, 3, 2, 3),
        (4, 0, 10, 0, 0),
    ]
    assert_same_rows(packing.pack_pieces(pieces_df, 10), expected)


def test_sequences_contain_every_token_exactly_once(strained):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 3_000),
                *(generate_text(seed, seed) for seed in range(80)),
            ]
        )
    )
    pieces_df = packing.split_documents(
        create_documents_df(strained, texts.items()),
        vocabulary_path(BYTE_VOCABULARY),
        0,
        64,
    )
    sequences = collect_records(
        packing.assemble_sequences(packing.pack_pieces(pieces_df, 64), 50_256, 64)
    )

    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence["ids"]), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            pieces_by_doc[piece["doc_id"]].append(
                (piece["start"], ids[piece["offset"] : offset])
            )
        assert ids[offset:] == [50_256] * (64 - sequence["n_tokens"])
    reconstructed = {
        doc_id: [token_id for _, ids in sorted(pieces) for token_id in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: encode_reference(BYTE_VOCABULARY, text) + [0]
        for doc_id, text in texts.items()
    }
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.97 * 64 * len(
        sequences
    )
