"""Column rules for typed values: money text, text lengths, whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, and optionally a point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``F.trim`` removes only spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_plain_decimal(text: Column) -> Column:
    """True when the text, stripped of white space, is a plain decimal; null for null text."""
    return strip_ws(text).rlike(PLAIN_DECIMAL)


def money_value(text: Column) -> Column:
    """Money text as a 4-byte float; null when it is not a plain decimal."""
    stripped = strip_ws(text)
    return F.when(stripped.rlike(PLAIN_DECIMAL), stripped.cast("float"))


def decimal_value(text: Column) -> Column:
    """Text as a double when it is a plain decimal after stripping white space, else null."""
    stripped = strip_ws(text)
    return F.when(stripped.rlike(PLAIN_DECIMAL), stripped.cast("double"))


def text_length(col: Column) -> Column:
    """Length ignoring trailing spaces, as a VARCHAR(n) limit counts it."""
    return F.length(F.rtrim(col))


def too_long(col: Column, limit: int) -> Column:
    return F.coalesce(text_length(col) > limit, F.lit(False))
