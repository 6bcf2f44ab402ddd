"""Document collections exported from a search index: ``_id``, ``_source`` JSON, ``_version``.

A document's key is ``_id``; its ``id`` member is free text and is never the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.functions import dates
from cellwright.functions import json as J

# Members of an article document, in output order.
ARTICLE_FIELDS = ["catid", "classify", "author", "id", "title", "content", "tags", "post_date", "view_count"]


def with_document_state(df: DataFrame, source: str, name: str, fields=ARTICLE_FIELDS) -> DataFrame:
    """Add ``name``: the JSON document in ``source`` as a struct of text fields (``tags`` a list of strings).

    A text field holds a JSON string's value or a number's JSON text; other JSON
    values are NULL.  A source that is not a JSON object gives all-NULL fields.  The parsed
    members stand in a column of their own first, so each document is parsed once.
    """
    parsed = df.withColumn("_members", F.when(J.is_json_object(F.col(source)), J.parse_members(F.col(source), fields)))
    p = F.col("_members")
    members = [(J.as_string_list(p[f]) if f == "tags" else J.as_text(p[f])).alias(f) for f in fields]
    return parsed.withColumn(name, F.struct(*members)).drop("_members")


def doc_scan(docs: DataFrame) -> DataFrame:
    """Every exported row as ``_id`` plus a ``doc`` state struct (unreadable rows all NULL)."""
    return with_document_state(docs.select("_id", "_source"), "_source", "doc").drop("_source")


def typed_articles(docs: DataFrame) -> DataFrame:
    """Readable articles with declared types; rows whose ``_source`` is not an object are left out.

    Text members take JSON strings only; ``classify`` and ``view_count`` a JSON integer
    or a string of ``[+-]?digits`` that fits a long; ``post_date`` a JSON integer as
    epoch milliseconds or a valid ``yyyy-MM-dd`` string, as a UTC date.
    """
    members = J.parse_members(F.col("_source"), ARTICLE_FIELDS).alias("_members")
    readable = docs.filter(J.is_json_object(F.col("_source"))).select("_id", "_version", members)
    p = F.col("_members")
    post_ms = J.as_json_integer(p["post_date"])
    post = F.coalesce(dates.epoch_millis_to_utc_date(post_ms), dates.iso_date_text(J.as_string(p["post_date"])))
    return readable.select(
        "_id",
        J.as_string(p["catid"]).alias("catid"),
        J.as_integer(p["classify"]).alias("classify"),
        J.as_string(p["author"]).alias("author"),
        J.as_string(p["id"]).alias("id"),
        J.as_string(p["title"]).alias("title"),
        J.as_string(p["content"]).alias("content"),
        J.as_string_list(p["tags"]).alias("tags"),
        post.alias("post_date"),
        J.as_integer(p["view_count"]).alias("view_count"),
        "_version",
    )


def doc_scan_raw(docs: DataFrame) -> DataFrame:
    """Documents as (``_id``, field map) pairs with no schema: every member as text."""
    return docs.select("_id", J.field_map(F.col("_source")).alias("fields"))


def searchable_articles(docs: DataFrame, fields=("catid", "classify", "author", "id", "title", "content"),
                        strings=()) -> DataFrame:
    """Readable articles with their text fields (a JSON string's value or a number's text).

    Each name in ``strings`` adds ``<name>_string``: the member only if it is a JSON string.
    """
    members = J.parse_members(F.col("_source"), list(dict.fromkeys([*fields, *strings]))).alias("_members")
    p = F.col("_members")
    return docs.filter(J.is_json_object(F.col("_source"))).select("_id", members).select(
        "_id", *[J.as_text(p[f]).alias(f) for f in fields], *[J.as_string(p[f]).alias(f"{f}_string") for f in strings]
    )
