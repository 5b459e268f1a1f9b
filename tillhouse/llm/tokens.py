"""Cached tokenization using a `tokenizers` vocabulary file.

Most words in a corpus are repeats, so texts are pre-split at boundaries where the tokenizer would split anyway, and
only pieces missing from the worker's cache are tokenized. The ids are identical to those from tokenizing the full text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders

from tillhouse.llm.runtime import bounded_ranges
from tillhouse.llm.words import text_batches, text_bytes

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
MEMO_BYTES = 48 << 20
TEXT_BATCH_BYTES = 4 << 20
_PIECE_BATCH_BYTES = 32 << 10
_ID_LIST_TYPE = pa.large_list(pa.uint32())
_PROBE_TEXT = "It's 12 o'clock,  isn't it?\nYes.\n\nÉté: naïve ΟΔΟΣ words!\nA\nb;\tc d... e.g. x.y,z 1234 end.\n"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _byte_mask(
    bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1))
)
# UTF-8 lead bytes C2 and E1 to E3 are excluded because they can start a Unicode whitespace character.
_WORD_START = _LETTER | _byte_mask(
    b"0123456789" + bytes(range(0xC3, 0xE1)) + bytes(range(0xE4, 0xF5))
)
_WORD_END = _byte_mask(b".,;:!?\n")
_VISIBLE = _byte_mask(bytes(range(0x21, 0x7F)))


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, vocabulary: str) -> Broadcast[Encoder]:
    """Broadcast an encoder built from a local vocabulary file. Each worker reuses its encoder across tasks."""
    with open(vocabulary, encoding="utf-8") as source:
        return spark.sparkContext.broadcast(Encoder(source.read()))


class Encoder:
    """Tokenizer wrapper that adds no special tokens and caches up to `MEMO_BYTES` of text pieces and their ids."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded by default because Spark already runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        content, offsets = text_bytes(texts)
        split_points = (
            _find_split_points(content, offsets)
            if self._splits_at_words
            else np.unique(offsets)
        )
        pieces = _pieces(content, split_points).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def encode_documents(
        self, batches: Iterator[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, token ids and document offsets of each batch, appending `end_id` to each text."""
        for batch in text_batches(batches, TEXT_BATCH_BYTES):
            ids, offsets = self.encode(batch["text"])
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], end_id
            ), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        if self._spellings is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return b"".join(self._spellings[ids].tolist()).decode(errors="replace")

    @cached_property
    def _spellings(self) -> np.ndarray | None:
        """The id-to-bytes lookup table for a byte-level vocabulary (where decoding is context-independent), or None."""
        if not isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            return None
        # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest, in order, to U+0100 and up.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        char_to_byte = {
            chr(
                256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte
            ): byte
            for byte in range(256)
        }
        vocabulary = self.tokenizer.get_vocab()
        token_bytes = np.full(max(vocabulary.values()) + 1, b"", object)
        for token, token_id in vocabulary.items():
            byte_values = list(map(char_to_byte.get, token))
            token_bytes[token_id] = (
                token.encode() if None in byte_values else bytes(byte_values)
            )
        return token_bytes

    @cached_property
    def _splits_at_words(self) -> bool:
        """Whether pre-splitting is safe. A tokenizer that adds a prefix or merges across splits needs whole texts."""
        content, offsets = text_bytes(pa.array([_PROBE_TEXT]))
        piece_ids = self._tokenize(
            _pieces(content, _find_split_points(content, offsets))
        )
        return (
            piece_ids.flatten().to_pylist()
            == self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def _recall(self, unique_pieces: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached_pieces = unique_pieces.take(misses)
        self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(uncached_pieces)])
        ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Evict the newer half of the cache, since frequent pieces tend to be cached early.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return ids

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for row_range in bounded_ranges(
            pc.binary_length(pieces).to_numpy(), _PIECE_BATCH_BYTES
        ):
            texts = pieces[row_range].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)


def _find_split_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, before a word's leading space, after a word, and after a single newline."""
    starts_word = np.append(_WORD_START[content], False)
    starts_word[offsets] = False
    split_mask = np.zeros(len(content) + 1, bool)
    split_mask[:-1] = (content == ord(" ")) & starts_word[1:]
    split_mask[1:-1] |= _LETTER[content[:-1]] & _WORD_END[content[1:]]
    newlines = np.flatnonzero(content[1:] == ord("\n")) + 1
    split_mask[newlines + 1] |= (
        _VISIBLE[content[newlines - 1]] & starts_word[newlines + 1]
    )
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)


def _pieces(content: np.ndarray, split_points: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(content)
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray, dtype: str = "<u4") -> pa.Array:
    """Pack token ids into one binary value per offset range."""
    packed = np.ascontiguousarray(ids, dtype)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * packed.itemsize),
        pa.py_buffer(packed),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
