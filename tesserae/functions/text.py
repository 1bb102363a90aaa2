"""Text expressions: word tokens, positional fields and header values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, decimal digits and underscores. Spark's ``\w`` is ASCII
# only and would break "Canción" apart, hence the explicit classes.
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"


def words(text: Column) -> Column:
    """``array<string>`` of the word tokens of a text, as written (not lower-cased); ``[]`` for NULL text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def fields(line: Column, sep: str) -> Column:
    """Split a record on every occurrence of a literal separator, keeping empty trailing fields."""
    return F.split(line, _quote_regex(sep), -1)


def field(parts: Column, index: int) -> Column:
    """Zero-based field of a split record; NULL when the record is too short."""
    return F.get(parts, index)


def text_after(text: Column, marker: str) -> Column:
    """Text after the first occurrence of ``marker``, trimmed of U+0020 spaces; NULL when the marker is absent."""
    position = F.instr(text, marker)
    tail = F.substring(text, position + F.lit(len(marker)), F.lit(2**31 - 1))
    return F.when(position > 0, F.trim(tail))


def _quote_regex(literal: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in literal)
