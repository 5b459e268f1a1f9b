"""Tests for tokenization, the rANS codec and token files, using round trips and the reference tokenizer."""

from __future__ import annotations

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    encode_reference,
    tokenizer,
    unpack_token_ids,
)
from tillhouse.llm import rans, token_files, tokens
from tillhouse.llm.tokens import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    Encoder,
    vocabulary_path,
)

FRAGMENTS = [
    *" \n\t\r.,!'sAb1é×Σ茶\x85\xa0\u2003\u3000\u0301",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def named_encoder(request):
    return request.param, Encoder(tokenizer(request.param).to_str())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6)
)
def test_piecewise_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    assert encode_texts(encoder, texts) == [
        encode_reference(name, text) for text in texts
    ]


def test_decode_matches_reference_tokenizer_for_all_ids(named_encoder):
    name, encoder = named_encoder
    shuffled_ids = np.random.default_rng(0).permutation(
        tokenizer(name).get_vocab_size()
    )
    for ids in [
        *np.array_split(shuffled_ids, 500),
        *(np.array(encode_reference(name, text), int) for text in EDGE_CASE_TEXTS),
    ]:
        assert encoder.decode(ids) == tokenizer(name).decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_encoding_is_unchanged_when_cache_is_full(named_encoder, monkeypatch):
    name, encoder = named_encoder
    monkeypatch.setattr(tokens, "MEMO_BYTES", 500)
    for text in (generate_text(1, 200), generate_text(2, 200), generate_text(1, 200)):
        assert encode_texts(encoder, [text]) == [encode_reference(name, text)]


def test_falls_back_to_full_text_encoding_with_add_prefix_space():
    tokenizer_config = json.loads(tokenizer(BYTE_VOCABULARY).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(tokenizer_config))
    assert encode_texts(encoder, ["Well, well.\nWell"]) == [
        encoder.tokenizer.encode("Well, well.\nWell").ids
    ]


def generate_skewed_ids(count: int) -> tuple[np.ndarray, rans.FrequencyTable]:
    ids = (np.random.default_rng(count).zipf(1.3, count) % 70_000).astype(np.uint32)
    return ids, rans.FrequencyTable.from_counts(np.bincount(ids))


@pytest.mark.parametrize(
    "count", [0, 1, 33, rans.SEGMENT_IDS + 1, rans.BLOCK_IDS, 2 * rans.BLOCK_IDS + 7]
)
def test_blocks_of_any_length_round_trip(count):
    ids, freq_table = generate_skewed_ids(count)
    assert np.array_equal(
        rans.decode(
            rans.encode(ids, freq_table),
            rans.FrequencyTable.from_bytes(freq_table.to_bytes()),
        ),
        ids,
    )


def test_blocks_compress_near_entropy_and_decode_independently():
    ids, freq_table = generate_skewed_ids(3 * rans.BLOCK_IDS)
    blocks = rans.encode(ids, freq_table)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        8 * sum(map(len, blocks)) < 1.03 * -(counts * np.log2(counts / len(ids))).sum()
    )
    assert np.array_equal(
        rans.decode(blocks[1:2], freq_table), ids[rans.BLOCK_IDS : 2 * rans.BLOCK_IDS]
    )


def test_encode_rejects_zero_frequency_id():
    with pytest.raises(ValueError, match="no slot"):
        rans.encode(np.array([1]), rans.FrequencyTable.from_counts(np.array([5, 0, 5])))


def test_detects_shard_corruption_at_any_offset():
    ids, freq_table = generate_skewed_ids(500)
    shard = token_files.encode_shard(
        pa.array([7, None]), ids, np.array([0, 200, 500]), freq_table
    )
    # Simulate corruption by flipping one bit at each byte offset.
    corrupted_shards = [
        shard[:offset] + bytes([shard[offset] ^ 1]) + shard[offset + 1 :]
        for offset in range(len(shard))
    ]
    for content in [*corrupted_shards, shard[:-4], shard[:20], b""]:
        with pytest.raises(rans.CorruptTokens):
            token_files.decode_shard(content, freq_table)
    with pytest.raises(rans.CorruptTokens, match="another frequency table"):
        token_files.decode_shard(shard, generate_skewed_ids(400)[1])


def test_token_files_contain_all_documents_in_id_order(strained, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(seed, 60) for seed in range(40)),
    ]
    rows = [
        (None, "no id"),
        *zip(range(-5, 10**12, 10**9), texts),
        (10**13, "twice"),
        (10**13, "twice"),
    ]
    output_dir = tmp_path / "a corpus"
    vocab_path = vocabulary_path(WORD_VOCABULARY)
    token_files.write_token_files(
        create_documents_df(strained, reversed(rows)),
        str(output_dir),
        vocab_path,
        2,
        shard_tokens=900,
    )

    expected = [encode_reference(WORD_VOCABULARY, text) + [2] for _, text in rows]
    freq_table = rans.FrequencyTable.from_bytes(
        (output_dir / "frequencies.bin").read_bytes()
    )
    shard_paths = sorted((output_dir / "shards").iterdir())
    ids_per_shard = [
        token_files.decode_shard(path.read_bytes(), freq_table)[1]
        for path in shard_paths
    ]
    assert np.concatenate(ids_per_shard).tolist() == sum(expected, [])

    (output_dir / "shards" / "left-by-a-lost-executor.rans").write_bytes(b"unfinished")
    actual = collect_rows(
        token_files.read_token_files(strained, str(output_dir)).orderBy("start")
    )
    start_offsets = accumulate(map(len, expected), initial=0)
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, start_offsets, expected)
    ]

    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            create_documents_df(strained, rows), str(output_dir), vocab_path, 2
        )
    shard_paths[1].write_bytes(shard_paths[1].read_bytes()[:-1])
    with pytest.raises(PySparkException, match="CorruptTokens"):
        token_files.read_token_files(strained, str(output_dir)).collect()
