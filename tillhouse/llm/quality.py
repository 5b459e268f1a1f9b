"""Quality filtering with two heuristic rules and gradient-boosted trees over document statistics.

Words are delimited by ASCII whitespace, and null text has no words. Each row is scored on its own text, so null and
duplicate ids pass through. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tillhouse.llm.boosting import BoostingParams, Forest, fit_forest
from tillhouse.llm.columns import doc_id, text_or_empty
from tillhouse.llm.runtime import bounded_ranges, map_batches, ship_package
from tillhouse.llm.words import Words, text_batches, text_bytes, window_hashes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MAX_TRAINING_ROWS = 20_000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature is (numerator, denominator, monotonic constraint). The constraint makes the score non-decreasing in the
# feature (1), non-increasing (-1) or unconstrained (0).
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_stutters", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_top_word", "n_words", -1),
    ("n_letters", "word_chars", 1),
    ("n_digits", "word_chars", 0),
    ("n_stops", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_words", None, 0),
)
# Non-ASCII characters are classified as letters by their UTF-8 lead byte, which excludes emoji and most symbols.
_BYTE_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": range(ord("A"), ord("Z") + 1),
    "n_letters": [
        *range(ord("A"), ord("Z") + 1),
        *range(ord("a"), ord("z") + 1),
        *set(range(0xC3, 0xF0)) - {0xE2},
    ],
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
    "n_stops": b".?",
}
_SCORE_SCHEMA = (
    ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    + ", base_failed boolean, kept boolean, quality_score double"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model on `labels` (`doc_id`, `quality` 0 or 1), sampling at most `max_rows` by a hash of the id.

    Labels containing nulls are dropped, conflicts resolve to the lower label, and rows are deduplicated. Unless both
    classes are present, the model always scores 0.5, so only the heuristic rules filter documents.
    """
    valid_labels = labels.select(
        doc_id(), (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("good").alias("good"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in text_batches(batches):
            features = feature_matrix(text_statistics(batch["text"]))
            yield {
                "doc_id": batch["doc_id"],
                "good": batch["good"],
                "features": list(features),
            }

    labelled_docs = docs.select(doc_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    featurized = map_batches(
        labelled_docs,
        extract_features,
        "doc_id long, good boolean, features array<double>",
    )
    examples = sorted(
        featurized.groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
        .collect()
    )
    features = np.array([example.features for example in examples]).reshape(
        -1, len(FEATURES)
    )
    targets = np.array([example.good for example in examples], float)
    return fit_forest(
        features, targets, [constraint for _, _, constraint in FEATURES], params
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS` from `text_statistics`, `base_failed`, `kept` and `quality_score` per row.

    `base_failed` is true if the text has fewer than `MIN_WORDS` words (including null or empty text) or more than
    `MAX_REPEATED_PERCENT` of them are in repeated n-grams. Other documents are kept if they score at least `min_score`.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        doc_id(), _score_column(docs, model, min_score).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, preserving all input columns."""
    return docs.filter(_score_column(docs, model, min_score)["kept"])


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word, character and line counts for each text in a batch.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words in any n-gram of `REPEAT_WINDOW` words that occurs more than once in the text.
    """
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    doc_word_keys = words.owners.astype(np.int64) << 32 | words.codes
    distinct_keys, frequencies = np.unique(doc_word_keys, return_counts=True)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_keys >> 32, frequencies)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.per_text(lengths),
        "n_short_words": words.per_text(lengths <= 3),
        "n_stutters": words.per_text(np.diff(doc_word_keys, prepend=-1) == 0),
        "n_repeat_words": words.per_text(_in_repeated_window(words)),
        "n_distinct_words": np.bincount(distinct_keys >> 32, minlength=len(texts)),
        "n_top_word": top_word_counts,
        **_character_and_line_counts(texts),
    }


def feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry of `FEATURES`."""
    ratios = [
        statistics[name] / (np.maximum(statistics[denom], 1) if denom else 1)
        for name, denom, _ in FEATURES
    ]
    return np.column_stack(ratios)


def _score_column(docs: DataFrame, model: Forest, min_score: float) -> Column:
    ship_package(docs.sparkSession)

    def score_texts(texts: pa.Array) -> pa.Array:
        slices = bounded_ranges(pc.binary_length(texts).to_numpy())
        results = pa.concat_arrays(
            [_score_batch(texts[row_slice], model, min_score) for row_slice in slices]
        )
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(score_texts, _SCORE_SCHEMA)(text_or_empty())


def _score_batch(texts: pa.Array, model: Forest, min_score: float) -> pa.StructArray:
    statistics = text_statistics(texts)
    n_words = statistics["n_words"]
    failed = (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )
    score = model.probability(feature_matrix(statistics))
    score_columns = {
        "base_failed": failed,
        "kept": ~failed & (score >= min_score),
        "quality_score": score,
    }
    return pa.record_batch(
        {name: statistics[name] for name in COUNT_COLUMNS} | score_columns
    ).to_struct_array()


def _in_repeated_window(words: Words) -> np.ndarray:
    hashes = window_hashes(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.owners[: len(hashes)] == words.owners[REPEAT_WINDOW - 1 :]
    )
    keys = hashes[starts] + words.owners[starts].astype(np.uint64)
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    repeated_starts = starts[
        pc.is_in(keys, pa.array(duplicate_keys)).to_numpy(zero_copy_only=False)
    ]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _character_and_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = text_bytes(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    n_lines, n_dup_lines = np.zeros((2, len(texts)), np.int64)
    for index, text in enumerate(np.split(content, offsets[1:-1])):
        histograms[index] = np.bincount(text, minlength=256)
        nonblank_lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
        n_lines[index], n_dup_lines[index] = len(nonblank_lines), len(
            nonblank_lines
        ) - len(set(nonblank_lines))
    class_counts = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return {"n_lines": n_lines, "n_dup_lines": n_dup_lines, **class_counts}
