"""Lenient number parsing that never throws, whatever the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwright.functions.text import strip_controls

# Optional sign, ASCII digits, optionally '.' and more digits; group 1 is the integer part.
LENIENT_INTEGER = r"\A([+-]?[0-9]+)(\.[0-9]+)?\z"
PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def lenient_integer(text: Column, dtype: str = "int") -> Column:
    """Integer part of numeric text, toward zero; NULL on overflow or other text.

    ``' 12 '`` gives 12, ``'1.9'`` 1, ``'-1.9'`` -1, ``'+1'`` 1; ``'.5'``, ``'1e3'``,
    ``'abc'``, full-width digits and ``''`` give NULL, and so does text with a U+0000,
    which is a binary number read as text.
    """
    trimmed = strip_controls(text)
    return F.when(
        trimmed.rlike(LENIENT_INTEGER) & ~F.contains(text, F.lit("\0")),
        F.regexp_extract(trimmed, LENIENT_INTEGER, 1).try_cast(dtype),
    )


def cast_with_default(text: Column, dtype: str = "int", default: int = 0) -> Column:
    """Lenient integer, or ``default`` when missing or invalid."""
    return F.coalesce(lenient_integer(text, dtype), F.lit(default).cast(dtype))


def epoch_or_zero(text: Column) -> Column:
    """Numeric epoch text as a long; anything else becomes 0."""
    return cast_with_default(text, "long", 0)
