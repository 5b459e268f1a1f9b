"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substring, trim, when

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = (
    "\N{SPACE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}\N{EN QUAD}\N{EM QUAD}\N{EN SPACE}\N{EM SPACE}"
    "\N{THREE-PER-EM SPACE}\N{FOUR-PER-EM SPACE}\N{SIX-PER-EM SPACE}\N{FIGURE SPACE}\N{PUNCTUATION SPACE}"
    "\N{THIN SPACE}\N{HAIR SPACE}\N{NARROW NO-BREAK SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def trim_spaces(text: Column) -> Column:
    """Strip leading and trailing space separators. Uses the much cheaper `trim` if it leaves ASCII at both ends."""
    trimmed = trim(text)
    encoded = trimmed.cast("binary")
    min_non_ascii = lit(b"\x80")
    has_ascii_ends = (encoded < min_non_ascii) & (
        substring(encoded, -1, 1) < min_non_ascii
    )
    return when(has_ascii_ends, trimmed).otherwise(btrim(text, lit(SPACE_SEPARATORS)))
