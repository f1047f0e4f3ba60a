"""Transcript expressions, all JVM-side.

Words are runs of characters without the Unicode White_Space property; nothing is
case-folded, stripped of punctuation or normalised, so composed and decomposed
letters stay different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points, as a regex class usable by Java and RE2 alike.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITE_SPACE_RUN = WHITE_SPACE_CLASS + "+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Array of the words of ``text``; null text gives an empty array."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), WHITE_SPACE_RUN)
    return F.filter(parts, lambda w: w != F.lit(""))


def joined_words(text) -> Column:
    """The words joined by single spaces: the character string scored by CER."""
    return F.array_join(words(text), " ")


def code_points(text) -> Column:
    """Array of the code points (as ints) of a string; a surrogate pair is one code point."""
    utf32 = F.hex(F.encode(_col(text), "UTF-32"))
    n = F.length(utf32) / 8
    return F.transform(
        F.sequence(F.lit(0), (n - 1).cast("int")),
        lambda i: F.conv(F.substring(utf32, i * 8 + 1, 8), 16, 10).cast("int"),
    )


def char_count(text) -> Column:
    """Number of code points (Spark's ``length`` counts code points)."""
    return F.length(_col(text))


def code_point_char(n) -> Column:
    """The one-character string of code point ``n``."""
    return F.decode(F.unhex(F.lpad(F.hex(_col(n)), 8, "0")), "UTF-32")


def is_blank(text) -> Column:
    """True for null, empty, or White_Space-only text."""
    return _col(text).isNull() | (F.size(words(text)) == 0)
