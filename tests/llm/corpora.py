"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.samples import create_df
from tillhouse.llm.tokens import vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\n\nleading and trailing  \n",
    "no\N{NO-BREAK SPACE}break \N{IDEOGRAPHIC SPACE} wide\x1f\x85 nul\x00",
    "ÉCOLE école İstanbul ΟΔΟΣ 茶碗 \N{TEACUP WITHOUT HANDLE} e\N{COMBINING ACUTE ACCENT}",
    "it's  <|endoftext|> 12,345.6 !!! ",
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """row row_id text_hash kept words dropped changes line lines node root group count copy verdict piece rank
    length start offset sequence_id ids seed item_id matches bigrams kind component_id good _salt _part""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> str:
    """Generate text made of random words, nearly all of them distinct."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: int = 0) -> str:
    """Replace the words at `positions` with words that occur nowhere else."""
    words = text.split(" ")
    for position in positions:
        words[position] = generate_text(
            seed * 10_000 + position, 1, "qa qe qi qo qu wa we wi wo wu xa xe xi xo xu"
        )
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with multiple partitions."""
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def encode_reference(name: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text directly with the `tokenizers` library."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
