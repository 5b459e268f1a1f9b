"""Read and write a tokenized corpus as compressed binary shards.

The output directory contains `frequencies.bin`, the frequency table shared by all blocks; `shards`, files of whole
documents whose names sort in document order; and `manifest`, a Parquet table of the shards and their token offsets.
The manifest is written last and readers only load the shards it lists, so files left by a failed task attempt are
ignored. Shard layout:

    8 bytes "THRANS01" | uint32 index size in bytes | index | blocks as described in `rans`

    index: uint32 CRC-32 of the rest | uint32 frequency table checksum | uint32 document count | uint32 block count
           int64 id, int64 token count and uint8 null flag per document | uint32 size in bytes per block
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from tillhouse.llm import rans
from tillhouse.llm.columns import doc_id, text_or_empty
from tillhouse.llm.runtime import bounded_ranges, map_batches, materialize
from tillhouse.llm.tokens import pack_ids, broadcast_encoder
from tillhouse.llm.words import sizes_to_offsets, text_bytes
from tillhouse.operators.joins import shuffle_partitions
from tillhouse.operators.ordering import with_running_aggregates, total
from tillhouse.sources import files

MAGIC = b"THRANS01"
SHARD_TOKENS = 1 << 22
_FILE_HEADER = struct.Struct("<8sI")
_INDEX_HEADER = struct.Struct("<III")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("tokens", "<i8"), ("is_null", "?")])


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to `output_dir` in ascending `doc_id` order.

    Texts are tokenized once, and the frequency table is built from the full corpus. A null or empty text is encoded
    as just `end_id`. Every row is written: null ids sort first, and rows with duplicate ids are ordered by a hash of
    their tokens. A document longer than `shard_tokens` gets its own shard. Other columns are ignored, and empty input
    produces a corpus with no shards. Executors write through PyArrow, so it must support the target file system.
    Raises FileExistsError if `output_dir` already contains a corpus.
    """
    spark = docs.sparkSession
    output_dir = output_dir.rstrip("/")
    if files.exists(spark, f"{output_dir}/frequencies.bin"):
        raise FileExistsError(output_dir)
    encoder = broadcast_encoder(spark, vocabulary_path)
    vocab_size = max(encoder.value.tokenizer.get_vocab_size(), end_id + 1)
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for doc_ids, ids, offsets in encoder.value.encode_documents(batches, end_id):
            yield {"doc_id": doc_ids, "ids": pack_ids(ids, offsets, dtype)}

    tokenized = map_batches(
        docs.select(doc_id(), text_or_empty()), tokenize, "doc_id long, ids binary"
    )
    tokenized = materialize(
        tokenized.withColumns(
            {"tie": xxhash64("ids"), "copy": monotonically_increasing_id()}
        )
    )
    freq_table = rans.FrequencyTable.from_counts(
        _count_ids(tokenized, vocab_size, dtype)
    )
    files.create_file_atomically(
        spark, f"{output_dir}/frequencies.bin", freq_table.to_bytes()
    )

    sort_keys = ["doc_id", "tie", "copy"]
    sorted_docs = (
        tokenized.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids")
    )
    shards = materialize(
        _write_shards(
            sorted_docs,
            files.qualify_path(spark, f"{output_dir}/shards"),
            freq_table,
            dtype,
            shard_tokens,
        )
    )
    with_running_aggregates(
        shards, ["shard"], {"start": total("n_tokens")}
    ).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the shards in parallel into `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32 bytes).

    `start` is the document's token offset in the corpus. A corrupt file fails the job with `rans.CorruptTokens`.
    """
    input_dir = input_dir.rstrip("/")
    freq_table = rans.FrequencyTable.from_bytes(
        files.read_bytes(spark, f"{input_dir}/frequencies.bin")
    )
    shards_uri = files.qualify_path(spark, f"{input_dir}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, path = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{entry['shard']}") as source:
                doc_ids, ids, offsets = decode_shard(source.read(), freq_table)
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_ids(ids, offsets),
            }

    manifest = spark.read.parquet(f"{input_dir}/manifest").repartition(
        shuffle_partitions(spark)
    )
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_shard(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    freq_table: rans.FrequencyTable,
) -> bytes:
    """Serialize tokenized documents to the binary shard format."""
    blocks = rans.encode(ids, freq_table)
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["tokens"] = np.diff(offsets)
    documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    block_sizes = np.array([len(block) for block in blocks], "<u4")
    index_header = _INDEX_HEADER.pack(freq_table.checksum, len(documents), len(blocks))
    index = rans.add_checksum(
        index_header + documents.tobytes() + block_sizes.tobytes()
    )
    return b"".join([_FILE_HEADER.pack(MAGIC, len(index)), index, *blocks])


def decode_shard(
    content: bytes, freq_table: rans.FrequencyTable
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a shard into document ids, token ids and per-document token offsets."""
    if len(content) < _FILE_HEADER.size or not content.startswith(MAGIC):
        raise rans.CorruptTokens("The file is not a token shard.")
    blocks_start = _FILE_HEADER.size + _FILE_HEADER.unpack_from(content)[1]
    index = rans.verify_and_strip_checksum(
        content[_FILE_HEADER.size : blocks_start], "a shard's index"
    )
    checksum, document_count, block_count = _INDEX_HEADER.unpack_from(index)
    if checksum != freq_table.checksum:
        raise rans.CorruptTokens("The shard was coded with another frequency table.")
    documents = np.frombuffer(
        index, _DOCUMENT_DTYPE, document_count, _INDEX_HEADER.size
    )
    block_offsets = blocks_start + sizes_to_offsets(
        np.frombuffer(index, "<u4", block_count, _INDEX_HEADER.size + documents.nbytes)
    )
    ids = rans.decode(
        [content[start:end] for start, end in zip(block_offsets, block_offsets[1:])],
        freq_table,
    )
    return (
        pa.array(documents["doc_id"].copy(), mask=documents["is_null"].copy()),
        ids,
        sizes_to_offsets(documents["tokens"]),
    )


def _count_ids(tokenized: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates, and the driver collects one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = text_bytes(batch["ids"])[0].view(dtype)
            for start in range(0, len(ids), SHARD_TOKENS):
                counts += np.bincount(
                    ids[start : start + SHARD_TOKENS], minlength=vocab_size
                )
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        tokenized.select("ids"), count_partition, "id long, count long"
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, count in partial_counts.groupBy("id").agg(F.sum("count")).collect():
        counts[token_id] = count
    return counts


def _write_shards(
    sorted_docs: DataFrame,
    shards_uri: str,
    freq_table: rans.FrequencyTable,
    dtype: str,
    shard_tokens: int,
) -> DataFrame:
    bytes_per_token = np.dtype(dtype).itemsize

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        task = TaskContext.get()
        fs, path = FileSystem.from_uri(shards_uri)
        fs.create_dir(path)
        for shard_number, documents in enumerate(
            _rebatch(batches, shard_tokens * bytes_per_token)
        ):
            content, offsets = text_bytes(documents["ids"])
            filename = f"{task.partitionId():07d}-{shard_number:06d}-{task.taskAttemptId()}.rans"
            with fs.open_output_stream(f"{path}/{filename}") as sink:
                sink.write(
                    encode_shard(
                        documents["doc_id"],
                        content.view(dtype),
                        offsets // bytes_per_token,
                        freq_table,
                    )
                )
            yield [
                {
                    "shard": filename,
                    "n_documents": len(documents),
                    "n_tokens": len(content) // bytes_per_token,
                }
            ]

    return map_batches(
        sorted_docs, write_partition, "shard string, n_documents long, n_tokens long"
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches holding up to `max_bytes` of token ids."""
    remainder: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*remainder, batch])
        *full_ranges, last_range = bounded_ranges(
            np.diff(text_bytes(combined["ids"])[1]), max_bytes
        )
        yield from (combined[row_range] for row_range in full_ranges)
        remainder = [combined[last_range]]
    yield from remainder
