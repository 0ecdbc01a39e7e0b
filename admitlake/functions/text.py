"""Text and number cleaning rules for raw admission fields.

The source system pads codes with spaces, tabs and other separators, so every
code is cleaned the same way before it is used: whitespace removed from both
ends, and an empty result treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace at either end of a field: ASCII tab to carriage
# return, the file/group/record/unit separators U+001C-U+001F, space, NEL, NBSP and
# the Unicode space separators (Ogham, U+2000-U+200A, line/paragraph separators,
# narrow NBSP, medium mathematical space, ideographic space).
WHITESPACE_CHARS = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """The text without whitespace at either end; null stays null."""
    return F.trim(as_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Stripped text, with an empty result turned into null."""
    stripped = strip_whitespace(c)
    return F.when(stripped != "", stripped)


def first_non_blank(*cols: Column | str) -> Column:
    """The first argument that is non-blank after cleaning, cleaned."""
    return F.coalesce(*[clean_text(c) for c in cols])


def lenient_int(c: Column | str) -> Column:
    """An integer from any value: numbers lose their fraction, text that is no whole number gives null."""
    return as_col(c).try_cast("int")


def money_or_zero(c: Column | str) -> Column:
    """A cost as DOUBLE, with null or unparseable values counted as 0.0."""
    return F.coalesce(as_col(c).try_cast("double"), F.lit(0.0))
