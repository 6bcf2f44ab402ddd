"""JSON documents as typed columns and back, parsed on the JVM.

Members are read into VARIANT values so that each field's JSON type can be
checked: text fields take a JSON string's value or a number's JSON text,
everything else is NULL.  Repeated member names resolve to the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwright.functions.numbers import PLAIN_DECIMAL, PLAIN_INTEGER

_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_INTEGER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (NULL and other values give false)."""
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def member_names(text: Column) -> Column:
    """Top-level member names of a JSON object, in document order (NULL if not an object)."""
    return F.json_object_keys(text)


def parse_members(text: Column, names: Sequence[str]) -> Column:
    """Struct of the named top-level members as VARIANT values (last repeat wins)."""
    schema = ", ".join(f"`{n}`: variant" for n in names)
    return F.from_json(text, f"struct<{schema}>")


def kind(v: Column) -> Column:
    """JSON type name of a VARIANT value (STRING, BIGINT, BOOLEAN, ARRAY<..>, ...)."""
    return F.schema_of_variant(v)


def as_text(v: Column) -> Column:
    """A JSON string's value or a number's JSON text; NULL for other JSON values."""
    k = kind(v)
    return F.when((k == "STRING") | k.rlike(_NUMBER_KIND), F.try_variant_get(v, "$", "string"))


def as_string(v: Column) -> Column:
    """A JSON string's value; NULL for any other JSON value."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_string_list(v: Column) -> Column:
    """The JSON strings of a JSON list, in order; NULL if the value is not a list."""
    items = F.try_variant_get(v, "$", "array<variant>")
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.transform(strings, lambda x: F.try_variant_get(x, "$", "string"))


def as_json_integer(v: Column, dtype: str = "bigint") -> Column:
    """A JSON integer if it fits ``dtype``; NULL for any other JSON value."""
    return F.when(kind(v).rlike(_INTEGER_KIND), F.try_variant_get(v, "$", dtype))


def as_integer(v: Column, dtype: str = "bigint") -> Column:
    """A JSON integer, or a JSON string of ``[+-]?digits``, if it fits ``dtype``."""
    k = kind(v)
    text = F.try_variant_get(v, "$", "string")
    from_text = F.when((k == "STRING") & text.rlike(PLAIN_INTEGER), text.try_cast(dtype))
    return F.coalesce(as_json_integer(v, dtype), from_text)


def as_decimal_number(v: Column) -> Column:
    """A JSON number, or a string of ``[+-]?digits[.digits]``, as a double."""
    k = kind(v)
    text = F.try_variant_get(v, "$", "string")
    from_number = F.when(k.rlike(_NUMBER_KIND), F.try_variant_get(v, "$", "double"))
    from_text = F.when((k == "STRING") & text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    return F.coalesce(from_number, from_text)


def field_map(text: Column) -> Column:
    """Top-level members as a text map: strings unquoted, other values as compact JSON.

    NULL when the text is not a JSON object.  A repeated member name keeps its
    last value.
    """
    raw = F.from_json(text, "map<string,string>")
    entries = F.map_entries(raw)
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda x: x["key"] == e["key"]),
    )
    return F.when(is_json_object(text), F.map_from_entries(last_only))


def rows_to_json(*cols: Column | str) -> Column:
    """One JSON object per row with a member per non-NULL column."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
