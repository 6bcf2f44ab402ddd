"""Delimited text feeds split into positional fields."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_fields(value: Column, delimiter: str) -> Column:
    """Split on every occurrence of ``delimiter`` (taken literally), keeping empty fields."""
    return F.split(value, re.escape(delimiter), -1)


def field(parts: Column, position: int) -> Column:
    """Field ``position`` (counting from 1), NULL when the line is shorter."""
    return F.get(parts, position - 1)


def delimited_ingest(lines: DataFrame, delimiter: str, names: list[str], value_col: str = "value") -> DataFrame:
    """One row per line with the named positional fields and ``n_fields``.

    Fields are never trimmed; missing ones are NULL rather than errors.
    """
    parts = split_fields(F.col(value_col), delimiter)
    return lines.select(
        *[field(parts, i + 1).alias(n) for i, n in enumerate(names)],
        F.size(parts).alias("n_fields"),
    )
