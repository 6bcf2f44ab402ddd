"""Text helpers shared by decoding, cleaning and search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is one Han character, or a maximal run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# Characters up to U+0020 (controls and space) are trimmed from both ends.
EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def tokens(text: Column) -> Column:
    """Lower-case ``text`` and split it into search tokens (NULL stays NULL)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0))


def strip_controls(text: Column) -> Column:
    """Remove leading and trailing characters <= U+0020."""
    return F.regexp_replace(text, EDGE_CONTROLS, "")


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def like_pattern(wildcard: str) -> str:
    """Translate a ``*``/``?`` wildcard into a LIKE pattern with ``\\`` as escape.

    Every other character, including ``%``, ``_`` and backslash, matches itself.
    """
    out = []
    for ch in wildcard:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)
