"""Static range asymmetric numeral system (rANS) coding of token ids.

See Duda, "Asymmetric numeral systems" (2013) and Giesen, "Interleaved entropy coders" (2014). Ids are split into blocks
that depend only on the shared frequency table. Within a block, `LANES` interleaved coders share one stream of 32-bit
words. Each checkpoint stores the coder states and the stream offset, so the segments between checkpoints can be
decoded in parallel. All numbers are little-endian. Block layout:

    uint32 CRC-32 of the rest of the block | uint32 id count | uint32 CRC-32 of the ids as uint32
    uint32 word offset of each segment | uint64 state of each segment and lane | uint32 words
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tillhouse.llm.words import sizes_to_offsets

PRECISION = 20
LANES = 32
SEGMENT_STEPS = 512
SEGMENTS = 4
SEGMENT_IDS = LANES * SEGMENT_STEPS
BLOCK_IDS = SEGMENT_IDS * SEGMENTS
_SLOTS = 1 << PRECISION
_LOWEST_STATE = 1 << 31
_BLOCK_HEADER = struct.Struct("<II")
_STATES_OFFSET = _BLOCK_HEADER.size + 4 * SEGMENTS
_WORDS_OFFSET = _STATES_OFFSET + 8 * SEGMENTS * LANES


class CorruptTokens(ValueError):
    """Raised when stored tokens fail checksum validation."""


def add_checksum(payload: bytes) -> bytes:
    """Prefix the payload with its CRC-32."""
    return zlib.crc32(payload).to_bytes(4, "little") + payload


def verify_and_strip_checksum(data: bytes, description: str) -> bytes:
    """Verify the CRC-32 prefix and return the payload. Raises CorruptTokens on a mismatch."""
    if len(data) < 4 or int.from_bytes(data[:4], "little") != zlib.crc32(data[4:]):
        raise CorruptTokens(f"The checksum of {description} is wrong.")
    return data[4:]


class FrequencyTable:
    """Quantized token frequencies: how many of the 2 ** `PRECISION` slots are allocated to each id."""

    def __init__(self, frequencies: np.ndarray):
        self.size = len(frequencies)
        # An extra id pads the last block. It spans all slots, so encoding it leaves the state unchanged.
        self.frequencies = np.append(frequencies, _SLOTS).astype(np.uint64)
        self.starts = np.append(sizes_to_offsets(frequencies)[:-1], 0).astype(np.uint64)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate one slot to each observed id and distribute the rest proportionally by largest remainder."""
        present = counts > 0
        if present.sum() > _SLOTS:
            raise ValueError(f"At most {_SLOTS} different ids can be coded.")
        if not present.any():
            return cls(np.array([_SLOTS]))
        quotas = counts / counts.sum() * (_SLOTS - present.sum())
        frequencies = present + np.floor(quotas).astype(np.int64)
        by_remainder = np.argsort(np.where(present, -(quotas % 1), 1), kind="stable")
        frequencies[by_remainder[: _SLOTS - frequencies.sum()]] += 1
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        """Deserialize a table written by `to_bytes`."""
        return cls(
            np.frombuffer(verify_and_strip_checksum(data, "the frequency table"), "<u4")
        )

    def to_bytes(self) -> bytes:
        """Serialize the table as a CRC-32 followed by one uint32 frequency per id."""
        return add_checksum(self.frequencies[:-1].astype("<u4").tobytes())

    @cached_property
    def checksum(self) -> int:
        """CRC-32 that identifies this table in the files encoded with it."""
        return int.from_bytes(self.to_bytes()[:4], "little")

    @cached_property
    def owners(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(self.size, dtype=np.min_scalar_type(self.size))
        return np.repeat(ids, self.frequencies[:-1].astype(np.int64))


def encode(ids: np.ndarray, table: FrequencyTable) -> list[bytes]:
    """Encode the ids into blocks of `BLOCK_IDS`. Encoding runs in reverse, vectorized across all lanes and blocks."""
    if len(ids) and (ids.max() >= table.size or not (table.frequencies > 0)[ids].all()):
        raise ValueError("An id has no slot in the frequency table.")
    n_blocks = -(-len(ids) // BLOCK_IDS)
    n_steps = SEGMENTS * SEGMENT_STEPS
    padded = np.full(n_blocks * BLOCK_IDS, table.size, "<u4")
    padded[: len(ids)] = ids
    grid = padded.reshape(n_blocks, n_steps, LANES)
    words = np.empty(grid.shape, "<u4")
    emit_mask = np.empty(grid.shape, bool)
    checkpoints = np.empty((n_blocks, SEGMENTS, LANES), "<u8")
    states = np.full((n_blocks, LANES), _LOWEST_STATE, np.uint64)
    for step in reversed(range(n_steps)):
        symbols = grid[:, step].astype(np.intp)
        frequency = table.frequencies[symbols]
        emit_mask[:, step] = needs_renorm = states >= frequency << (63 - PRECISION)
        words[:, step] = states
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), frequency
        )
        states = (quotient << PRECISION) + remainder + table.starts[symbols]
        if step % SEGMENT_STEPS == 0:
            checkpoints[:, step // SEGMENT_STEPS] = states

    blocks = []
    for block in range(n_blocks):
        block_tokens = padded[
            block * BLOCK_IDS : min(len(ids), (block + 1) * BLOCK_IDS)
        ]
        segment_offsets = sizes_to_offsets(
            emit_mask[block].reshape(SEGMENTS, -1).sum(axis=1)
        )[:-1].astype("<u4")
        body = (
            segment_offsets.tobytes()
            + checkpoints[block].tobytes()
            + words[block][emit_mask[block]].tobytes()
        )
        blocks.append(
            add_checksum(
                _BLOCK_HEADER.pack(len(block_tokens), zlib.crc32(block_tokens)) + body
            )
        )
    return blocks


def decode(blocks: Sequence[bytes], table: FrequencyTable) -> np.ndarray:
    """Decode any selection of blocks to token ids, in the order given. Each segment starts from its own checkpoint."""
    if not blocks:
        return np.empty(0, "<u4")
    blocks = [verify_and_strip_checksum(block, "a block") for block in blocks]
    sizes, checksums = zip(*(_BLOCK_HEADER.unpack_from(block) for block in blocks))
    streams = [np.frombuffer(block, "<u4", offset=_WORDS_OFFSET) for block in blocks]
    segment_offsets = np.array(
        [np.frombuffer(block, "<u4", SEGMENTS, _BLOCK_HEADER.size) for block in blocks]
    )
    states = np.array(
        [
            np.frombuffer(block, "<u8", SEGMENTS * LANES, _STATES_OFFSET)
            for block in blocks
        ]
    )
    global_offsets = (
        segment_offsets
        + sizes_to_offsets([len(stream) for stream in streams])[:-1, None]
    )

    words = np.concatenate([*streams, np.zeros(1, "<u4")])
    grid = _decode_segments(
        states.reshape(-1, LANES), global_offsets.reshape(-1, 1), words, table
    )
    decoded = [
        ids[:size] for ids, size in zip(grid.reshape(len(blocks), BLOCK_IDS), sizes)
    ]
    if tuple(zlib.crc32(ids) for ids in decoded) != checksums:
        raise CorruptTokens("The decoded ids do not match their checksum.")
    return np.concatenate(decoded)


def _decode_segments(
    states: np.ndarray, offsets: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Decode all segments in lockstep. Output past a block's last id is undefined but cannot affect earlier ids."""
    grid = np.empty((len(states), SEGMENT_STEPS, LANES), "<u4")
    last_read = offsets - 1
    for step in range(SEGMENT_STEPS):
        slots = states & (_SLOTS - 1)
        grid[:, step] = symbols = table.owners[slots.view(np.int64)].astype(np.intp)
        states = (
            table.frequencies[symbols] * (states >> PRECISION)
            + slots
            - table.starts[symbols]
        )
        needs_renorm = states < _LOWEST_STATE
        read_offsets = last_read + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(read_offsets, mode="clip"), states
        )
        last_read = read_offsets[:, -1:]
    return grid
