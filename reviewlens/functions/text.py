"""Text normalisation for matching reviews that differ only in form.

Review text arrives with padding, CRLF, doubled or zero-width spaces, mixed
case and decomposed accents. Matching keys fold those differences away while
the stored text stays byte for byte as delivered.

Everything except Unicode composition runs as JVM expressions; NFC has no
Spark built-in, so it is a vectorised pandas UDF with an ASCII fast path.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space as Python's str.isspace() sees it: the Unicode
# White_Space property plus the ASCII information separators 0x1C-0x1F.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
ZERO_WIDTH_SPACE = "\u200b"


def _nfc_value(value):
    if value is None or value.isascii() or unicodedata.is_normalized("NFC", value):
        return value
    return unicodedata.normalize("NFC", value)


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(_nfc_value)


def nfc(text: Column) -> Column:
    """Unicode NFC form of a string column (NULL stays NULL)."""
    return _nfc(text)


def collapse_white_space(text: Column) -> Column:
    """Replace each run of white space with one space and trim the ends."""
    collapsed = F.regexp_replace(text, WHITE_SPACE_CLASS + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware, unlike ``trim``)."""
    return F.regexp_replace(text, "^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + "+$", "")


def remove_zero_width(text: Column) -> Column:
    return F.replace(text, F.lit(ZERO_WIDTH_SPACE), F.lit(""))


def text_key(text: Column, *, drop_zero_width: bool = True) -> Column:
    """Matching key: NFC, zero-width spaces removed, white space collapsed, lower case."""
    normalised = nfc(text)
    if drop_zero_width:
        normalised = remove_zero_width(normalised)
    return F.lower(collapse_white_space(normalised))


def is_blank(text: Column) -> Column:
    """True for empty text or text made only of white space and zero-width spaces."""
    return ~F.regexp_like(text, F.lit(r"[^\p{IsWhite_Space}\x{1C}-\x{1F}\x{200B}]"))


def code_points(text: Column) -> Column:
    """Number of Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.length(text).cast("long")


def estimated_tokens(text: Column) -> Column:
    """Token estimate used for budgets and costs: ceil(code points / 4)."""
    return F.ceil(code_points(text) / F.lit(4)).cast("long")
