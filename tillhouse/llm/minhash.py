"""Near-duplicate detection with MinHash.

1. Compute each document's signature: the minima of its shingles under many universal hash functions (Broder, 1997).
   Documents with identical shingle sets are represented by the first of them in later steps.
2. Assign documents that match on a whole signature band to the same LSH bucket. Within a bucket, merge documents
   with sufficiently similar full signatures into candidate groups.
3. Within each candidate group, verify edges against the full shingle sets and return their connected components.

A passage shared by many documents produces an oversized bucket or candidate group of documents that are not
near-duplicates. These are regrouped by prefix filtering on their rarest shingles, which misses no match (Xiao, Wang,
Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).

Texts are shuffled only in step 3, and no step materialises all pairs of a bucket or candidate group. With the default
parameters, the false negative rate is below one in a million at the threshold, and far lower for more similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import ROW_KEY, to_keyed_rows, row_key, text_or_empty
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.linking import build_spanning_edges
from tillhouse.llm.runtime import map_batches, materialize
from tillhouse.llm.words import Words, text_batches, window_hashes
from tillhouse.operators.joins import lookup_join, salted_join

_SIGNATURE_SCHEMA = "row_id long, text_hash long, n_shingles long, n_bytes long, fingerprint binary, signature binary"
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and LSH parameters. The `part_*` settings limit task size and never affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 4
    miss_rate: float = 1e-7
    part_signatures: int = 1024
    part_texts: int = 256
    part_bytes: int = 4 << 20

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        If a text has fewer than `shingle_words` words, they form a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        hashes = window_hashes(words.hashes, self.shingle_words)
        for start, end in zip(words.offsets, words.offsets[1:]):
            if end - start >= self.shingle_words:
                shingles = np.sort(hashes[start : end - self.shingle_words + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
            else:
                yield window_hashes(words.hashes[start:end], max(end - start, 1))

    def signer(self) -> Callable[[np.ndarray], bytes]:
        """Return a function that computes the MinHash signature of a shingle set.

        The signature keeps 16 bits of each minimum under multiply-add-shift hashing (Dietzfelbinger, 1996).
        """
        n_hashes = self.bands * self.band_rows
        coefficients = [
            xxhash.xxh3_64_intdigest(b"minhash", seed) for seed in range(2 * n_hashes)
        ]
        multipliers, addends = np.array(coefficients, np.uint64).reshape(2, n_hashes, 1)

        def compute_signature(shingles: np.ndarray) -> bytes:
            keys = shingles & 0xFFFFFFFF
            minima = np.full(n_hashes, 2**64 - 1, np.uint64)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashes = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
                hashes += addends
                np.minimum(minima, hashes.min(axis=1), out=minima)
            return (minima >> 32).astype("<u2").tobytes()

        return compute_signature

    def least_agreement(self) -> int:
        """Return the minimum number of signature values that must match.

        A pair at the similarity threshold falls below this number with probability at most `miss_rate`.
        """
        n_hashes = self.bands * self.band_rows
        p_match = Fraction(str(self.threshold))
        probabilities = (
            math.comb(n_hashes, k) * p_match**k * (1 - p_match) ** (n_hashes - k)
            for k in range(n_hashes)
        )
        return sum(
            cumulative <= self.miss_rate for cumulative in accumulate(probabilities)
        )


def near_duplicates(docs: DataFrame, search: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates and return one row per `doc_id` with `n_shingles`, `component_id` and `kept`.

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard similarity of
    their shingle sets is at least the threshold. `component_id` is the smallest id in the connected component, and
    that document is kept. Null or blank texts match nothing. Rows with the same id count as one document, using the
    text with the smallest hash. Rows with a null id are excluded. Long texts are not truncated, other columns are
    ignored, and empty input returns no rows.
    """
    return _find_components(docs, search).select(
        col("row_id").alias("doc_id"),
        "n_shingles",
        "component_id",
        (col("row_id") == col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, search: MinHash = MinHash()) -> DataFrame:
    """Return one full row for each document that `near_duplicates` keeps, plus all rows with a null id."""
    retained_keys_df = materialize(
        _find_components(docs, search)
        .filter(col("row_id") == col("component_id"))
        .select(*ROW_KEY)
    )
    retained_df = to_keyed_rows(docs.filter(col("doc_id").isNotNull())).join(
        retained_keys_df, ROW_KEY, "left_semi"
    )
    return (
        _deduplicate(retained_df)
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _find_components(docs: DataFrame, search: MinHash) -> DataFrame:
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        *row_key(), text_or_empty()
    )
    signatures_df = materialize(_compute_signatures(texts_df, search))
    representative = F.min(struct(*ROW_KEY, "n_bytes", "signature")).alias("first")
    distinct_sets_df = (
        signatures_df.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(representative, count("*").alias("copies"))
    )
    distinct_sets_df = materialize(
        distinct_sets_df.select(
            "fingerprint", "copies", "first.*", col("first.row_id").alias("node")
        )
    )

    candidate_groups_df = find_connected_components(
        build_spanning_edges(
            _bucket_members(distinct_sets_df, search),
            _make_signature_matcher(search),
            _as_single_candidate_group,
        )
    )
    members = _candidate_group_members(
        candidate_groups_df,
        distinct_sets_df.select("node", "n_bytes", *ROW_KEY),
        search,
    )
    members = _deduplicate(texts_df.join(members, ROW_KEY)).withColumnRenamed(
        "text", "payload"
    )
    components_df = find_connected_components(
        build_spanning_edges(
            members,
            _make_shingle_set_matcher(search),
            partial(_link_by_rare_shingles, search),
        )
    )

    labels_df = distinct_sets_df.join(components_df, "node", "left").filter(
        (col("copies") > 1) | col("root").isNotNull()
    )
    labels_df = labels_df.select(
        "fingerprint", "copies", coalesce("root", "node").alias("root")
    )
    labelled_df = lookup_join(
        signatures_df.drop("signature"),
        labels_df,
        ["fingerprint"],
        "left",
        weight="copies",
    )
    return labelled_df.select(
        *ROW_KEY, "n_shingles", coalesce("root", "row_id").alias("component_id")
    )


def _compute_signatures(texts_df: DataFrame, search: MinHash) -> DataFrame:
    """Return one signature row per id. Identical shingle sets share a `fingerprint`, unless they are empty."""

    def compute_batch_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        compute_signature = search.signer()
        for batch in text_batches(batches):
            shingle_sets = list(search.shingle_sets(batch["text"]))
            yield {
                "row_id": batch["row_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "n_bytes": pc.binary_length(batch["text"]),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [compute_signature(shingles) for shingles in shingle_sets],
            }

    signatures_df = map_batches(texts_df, compute_batch_signatures, _SIGNATURE_SCHEMA)
    deduplicated_df = (
        signatures_df.groupBy("row_id")
        .agg(F.min(struct(*signatures_df.columns[1:])).alias("text"))
        .select("row_id", "text.*")
    )
    fingerprint = when(col("n_shingles") > 0, col("fingerprint")).otherwise(
        unhex(F.hex("row_id"))
    )
    return deduplicated_df.withColumn("fingerprint", fingerprint)


def _bucket_members(distinct_sets_df: DataFrame, search: MinHash) -> DataFrame:
    band_bytes = 2 * search.band_rows
    band_hashes = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(search.bands)
    )
    memberships_df = distinct_sets_df.select(
        "node", explode(array(*band_hashes)).alias("group")
    )
    buckets_df = _aggregate_groups(
        memberships_df, count("*") / search.part_signatures
    ).filter(col("size") > 1)
    members = salted_join(memberships_df, buckets_df, ["group"], weight="size")
    return members.join(
        distinct_sets_df.select("node", col("signature").alias("payload")), "node"
    )


def _as_single_candidate_group(members: DataFrame) -> DataFrame:
    return members.select("node", "first")


def _candidate_group_members(
    candidate_groups_df: DataFrame, node_sizes_df: DataFrame, search: MinHash
) -> DataFrame:
    nodes_df = candidate_groups_df.select(
        col("root").alias("group"), explode(array("node", "root")).alias("node")
    ).distinct()
    memberships_df = materialize(nodes_df.join(node_sizes_df, "node"))
    n_partitions = greatest(
        count("*") / search.part_texts, F.sum("n_bytes") / search.part_bytes
    )
    return lookup_join(
        memberships_df,
        _aggregate_groups(memberships_df, n_partitions),
        ["group"],
        weight="size",
    )


def _link_by_rare_shingles(search: MinHash, members: DataFrame) -> DataFrame:
    """Return verified edges among `members`, using prefix filtering to form candidate groups.

    With shingles sorted rarest first, the whole intersection of two matching sets lies at or after their first shared
    shingle. For threshold t, it covers at least a fraction t of either set and 2t / (1 + t) of the smaller one.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in text_batches(batches):
            shingle_sets = list(search.shingle_sets(batch["text"]))
            sizes = [len(shingles) for shingles in shingle_sets]
            nodes = np.repeat(batch["node"].to_numpy(), sizes)
            yield {
                "node": nodes,
                "size": np.repeat(sizes, sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return col("from_end") >= col("size") * min_overlap_ratio - 1e-6

    texts_df = members.select(
        "node", "payload", octet_length("payload").alias("n_bytes")
    )
    shingles_df = map_batches(
        texts_df.selectExpr("node", "payload AS text"),
        explode_shingles,
        "node long, size long, shingle long",
    )
    shared_shingles_df = salted_join(
        shingles_df,
        shingles_df.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        weight="count",
    )
    rank_from_end = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    prefix_df = materialize(
        shared_shingles_df.withColumn("from_end", rank_from_end)
        .filter(is_in_prefix(search.threshold))
        .drop("count")
    )

    hub_node = F.min(
        when(is_in_prefix(2 * search.threshold / (1 + search.threshold)), col("node"))
    ).alias("hub")
    hubs_df = (
        prefix_df.groupBy("shingle")
        .agg(hub_node, count("*").alias("count"))
        .filter("count > 1")
    )
    candidate_groups_df = find_connected_components(
        salted_join(prefix_df, hubs_df, ["shingle"], weight="count")
        .select("node", "hub")
        .dropna()
    )
    return build_spanning_edges(
        _candidate_group_members(candidate_groups_df, texts_df, search),
        _make_shingle_set_matcher(search),
    )


def _aggregate_groups(memberships_df: DataFrame, n_partitions: Column) -> DataFrame:
    aggregations = (
        count("*").alias("size"),
        F.min("node").alias("first"),
        ceil(n_partitions).alias("parts"),
    )
    return memberships_df.groupBy("group").agg(*aggregations)


def _deduplicate(keyed_df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return keyed_df.withColumn("copy", row_number).filter(col("copy") == 1).drop("copy")


def _make_signature_matcher(search: MinHash):
    min_matches = search.least_agreement()

    def build_matcher(payloads: list[bytes]):
        signatures = np.frombuffer(b"".join(payloads), "<u2").reshape(len(payloads), -1)
        return (
            lambda member, candidates: (
                signatures[candidates] == signatures[member]
            ).sum(axis=1)
            >= min_matches
        )

    return build_matcher


def _make_shingle_set_matcher(search: MinHash):
    numerator, denominator = (
        Fraction(search.threshold).limit_denominator(10**6).as_integer_ratio()
    )

    def build_matcher(texts: list[str]):
        shingle_sets = list(search.shingle_sets(pa.array(texts, pa.large_string())))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = _intersection_sizes(shingle_sets, sizes)
        is_match = denominator * intersection_sizes >= numerator * (
            sizes[:, None] + sizes - intersection_sizes
        )
        return lambda member, candidates: is_match[member, candidates]

    return build_matcher


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of a tile's shingle sets.

    Uses products of the incidence matrix restricted to shared shingles, so only off-diagonal entries are valid.
    """
    shingles = np.concatenate(shingle_sets)
    sort_order = np.argsort(shingles)
    shingles = shingles[sort_order]
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[sort_order]
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = set_indices[is_shared]
    column_indices = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, column_indices.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(column_indices, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(shingle_sets), column_indices[batch_slice][-1] - start + 1), np.float32
        )
        incidence[set_indices[batch_slice], column_indices[batch_slice] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
