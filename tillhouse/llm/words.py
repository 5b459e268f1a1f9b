"""Split batches of texts on ASCII whitespace and hash words and word n-grams, using flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.runtime import BATCH_BYTES, bounded_ranges

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch in order, each with its parent text index, `vocabulary` index and 64-bit hash."""

    owners: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split non-null texts into words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(words), 0)
        text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        encoded = words.filter(is_nonempty).dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        codes = encoded.indices.to_numpy()
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return cls(text_indices, codes, hashes[codes], encoded.dictionary, offsets)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash for each sliding window of `window_size` words, indexed by start position."""
    window_count = max(len(hashes) - window_size + 1, 0)
    mixed = np.zeros(window_count, np.uint64)
    for offset in range(window_size):
        mixed += hashes[offset : offset + window_count]
        mixed *= _ODD_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to keep intermediate arrays small."""
    for batch in batches:
        for row_range in bounded_ranges(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_range]
