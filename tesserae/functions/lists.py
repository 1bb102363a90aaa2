"""Python-style list literals stored as text, such as ``['RPG', "Jo's Lab"]``.

Two readings are offered:

- :func:`parse_list_literal` understands the literal: quoted items may hold commas, brackets and the
  other quote, and backslash escapes are decoded. A cell that is not a well-formed list of string
  literals gives NULL, so callers can quarantine it.
- :func:`split_list_raw` is the naive reading that deletes brackets and splits on every comma,
  keeping quotes; it reproduces results computed that way.

Both are pure JVM expressions (regular expressions and higher-order array functions), so they stay
inside Spark's generated code and need no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted item. Possessive quantifiers keep the Java regex engine from recursing per character on
# long reviews.
_ITEM = r"""'(?:[^'\\]++|\\[\s\S])*+'|"(?:[^"\\]++|\\[\s\S])*+\""""

# A whole cell: brackets around zero or more items separated by commas, an optional trailing comma
# after at least one item, and white space anywhere between tokens.
LIST_LITERAL_PATTERN = rf"^\[\s*+(?:(?:{_ITEM})\s*+(?:,\s*+(?:{_ITEM})\s*+)*+(?:,\s*+)?)?\]\z"

# Pieces of an item's body: a hex escape, any other escape, or a run of plain characters.
_ESCAPE_TOKEN = r"\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[\s\S]|[^\\]+"

# Single-character escapes of Python string literals and the characters they stand for.
_SIMPLE_ESCAPES = {
    "\\n": "\n",
    "\\t": "\t",
    "\\r": "\r",
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\a": "\x07",
    "\\b": "\x08",
    "\\f": "\x0c",
    "\\v": "\x0b",
    "\\\n": "",
}


def _decode_token(token: Column) -> Column:
    out = F.when(~token.startswith("\\"), token)
    for escape, char in _SIMPLE_ESCAPES.items():
        out = out.when(token == F.lit(escape), F.lit(char))
    # \xNN, \uNNNN and \UNNNNNNNN name a code point; UTF-32 turns its 4 bytes into that character.
    code_point = F.decode(F.unhex(F.lpad(F.substring(token, 3, 8), 8, "0")), "UTF-32")
    return out.when(token.rlike(r"^\\[xuU][0-9a-fA-F]"), code_point).otherwise(token)


def decode_escapes(body: Column) -> Column:
    """Decode the backslash escapes of a Python string literal body; bodies without a backslash pass as they are."""
    decoded = F.array_join(F.transform(F.regexp_extract_all(body, F.lit(_ESCAPE_TOKEN), 0), _decode_token), "")
    return F.when(F.instr(body, "\\") == 0, body).otherwise(decoded)


def is_list_literal(cell: Column) -> Column:
    """True when the text is a well-formed list of quoted string items, NULL for NULL text."""
    return cell.rlike(LIST_LITERAL_PATTERN)


def parse_list_literal(cell: Column) -> Column:
    """``array<string>`` of the decoded items; NULL for NULL or malformed text, ``[]`` for an empty list."""
    items = F.regexp_extract_all(cell, F.lit(_ITEM), 0)
    decoded = F.transform(items, lambda item: decode_escapes(F.substring(item, F.lit(2), F.length(item) - 2)))
    return F.when(is_list_literal(cell), decoded)


def split_list_raw(cell: Column) -> Column:
    """Delete every bracket and split on every comma, quotes kept; ``[]`` gives one empty piece."""
    return F.split(F.regexp_replace(cell, r"[\[\]]", ""), ",", -1)


def trim_items(items: Column) -> Column:
    """Trim leading and trailing U+0020 spaces from every item (tabs and other white space stay)."""
    return F.transform(items, lambda item: F.trim(item))
