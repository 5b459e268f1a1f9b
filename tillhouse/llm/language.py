"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is compressed with every dictionary and assigned the
language with the smallest output (Benedetto, Caglioti and Loreto, "Language Trees and Zipping", 2002).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tillhouse.llm.columns import doc_id, text_or_empty
from tillhouse.llm.runtime import map_batches
from tillhouse.llm.words import text_batches
from tillhouse.operators.ordering import top_per_group

UNDETERMINED = "und"
SAMPLES_PER_LANGUAGE = 512
SAMPLE_CHARS = 512
MAX_LANGUAGES = 500
MIN_MARGIN = 0.02
COMPRESSION_LEVEL = 3
# In larger blocks, back-references within the text would take the place of dictionary matches.
BLOCK_BYTES = 4096
_PREDICTION_SCHEMA = "doc_id long, language string, best_language string, margin double, rejected boolean"


def fit_dictionaries(
    labelled_docs: DataFrame,
    samples: int = SAMPLES_PER_LANGUAGE,
    sample_chars: int = SAMPLE_CHARS,
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` from the middle `sample_chars` characters of up to `samples` texts.

    Languages are ordered by descending frequency. Texts are sampled by hash and deduplicated. Rows with a null language
    or no letters are ignored. Raises ValueError for more than `MAX_LANGUAGES` languages, which bounds the model size.
    """
    texts = labelled_docs.select(col("lang").cast("string"), text_or_empty())
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = (
        texts.groupBy("lang")
        .agg(approx_count_distinct("text").alias("texts"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")

    # Downsample to about twice the sample size first, to avoid shuffling all of a language's texts to one task.
    with_counts = texts.join(
        broadcast(labelled_docs.sparkSession.createDataFrame(counts)), "lang"
    )
    downsampled = with_counts.filter(
        pmod(xxhash64("text"), greatest("texts", lit(1))) < 2 * samples
    )
    start = greatest(((length("text") - sample_chars) / 2).cast("int"), lit(1))
    excerpts = downsampled.select(
        "lang", substring("text", start, sample_chars).alias("text")
    ).distinct()
    sampled = top_per_group(
        excerpts, "draw", samples, [xxhash64("text"), col("text")], ["lang"]
    ).toArrow()
    sampled = sampled.join(counts, "lang").sort_by(
        [("texts", "descending"), ("lang", "ascending"), ("draw", "ascending")]
    )

    excerpts_by_language: dict[str, list[bytes]] = {}
    for language, excerpt in zip(
        sampled["lang"].to_pylist(), _normalise_texts(sampled["text"])
    ):
        excerpts_by_language.setdefault(language, []).append(excerpt)
    return {
        language: b"".join(excerpts).ljust(8)
        for language, excerpts in excerpts_by_language.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each row's language using only its full text.

    Returns `doc_id`, `language`, `best_language`, `margin` and `rejected`. `margin`, from 0 to 1, is the best language's
    relative reduction in compressed size over the second best. Ties go to the earlier dictionary, and the margin is 1
    if there is only one language. Predictions below `min_margin` are rejected and `language` is "und". If the text is
    null or has no letters, or there are no dictionaries, `best_language` is also "und". Null and duplicate ids pass
    through, other columns are ignored, and empty input produces no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        compressors = {
            language: _build_compressor(content)
            for language, content in model.value.items()
        }
        for batch in text_batches(batches):
            best_languages, margins = zip(
                *(
                    _classify(text, compressors)
                    for text in _normalise_texts(batch["text"])
                )
            )
            rejected = np.array(margins) < min_margin
            yield {
                "doc_id": batch["doc_id"],
                "language": np.where(rejected, UNDETERMINED, best_languages).tolist(),
                "best_language": best_languages,
                "margin": margins,
                "rejected": rejected,
            }

    return map_batches(
        docs.select(doc_id(), text_or_empty()), predict_batches, _PREDICTION_SCHEMA
    )


def _normalise_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text's distinct lowercase words, since case, non-letters and repetition carry no language signal."""
    cleaned_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM ]+", " "
    ).cast(pa.large_binary())
    for text, has_letter in zip(
        cleaned_texts.to_pylist(), pc.match_substring_regex(texts, r"\pL").to_pylist()
    ):
        yield (
            b" " + b" ".join(dict.fromkeys(text.split())) + b" " if has_letter else b""
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # A four-byte minimum match length captures function words and suffixes.
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _classify(
    text: bytes, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not text or not compressors:
        return UNDETERMINED, 0.0
    blocks = [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]
    sizes = {
        lang: sum(len(compressor.compress(block)) for block in blocks)
        for lang, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0
