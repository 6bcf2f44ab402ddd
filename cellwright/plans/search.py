"""Search jobs over the article collection and the company names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.functions import json as J
from cellwright.operators import cells as C
from cellwright.operators import search as S
from cellwright.sources.documents import searchable_articles
from cellwright.sources.tables import read_table

TEXT_FIELDS = ["catid", "author", "id", "title", "content"]


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searchable_articles(read_table(spark, tables_dir, "article_docs"))


def search_match_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable article with score 1.0."""
    return S.match_all(_articles(spark, tables_dir))


def search_title_match(spark: SparkSession, tables_dir: str, q: str = "grile") -> DataFrame:
    """Articles whose title shares a token with ``q``, ranked by BM25."""
    return S.match(spark, _articles(spark, tables_dir), "title", q)


def search_multi_match(spark: SparkSession, tables_dir: str, q: str = "苯 zovenven") -> DataFrame:
    """Articles matching ``q`` in author or title, scored by the better field."""
    return S.multi_match(spark, _articles(spark, tables_dir), ["author", "title"], q)


def search_title_terms(spark: SparkSession, tables_dir: str,
                       terms: Sequence[str] = ("zovenven", "Grile", "淨", "grile potarri")) -> DataFrame:
    """Articles whose title holds one of the exact terms."""
    return S.terms_match(_articles(spark, tables_dir), "title", list(terms))


def search_classify_range(spark: SparkSession, tables_dir: str, lo: int | None = 1, hi: int | None = 40) -> DataFrame:
    """Articles whose integer ``classify`` lies in ``[lo, hi]``."""
    docs = read_table(spark, tables_dir, "article_docs").filter(J.is_json_object(F.col("_source")))
    classify = J.as_integer(J.parse_members(F.col("_source"), ["classify"])["classify"])
    return S.range_match(docs, classify, lo, hi)


def search_author_wildcard(spark: SparkSession, tables_dir: str, p: str = "苯*") -> DataFrame:
    """Articles whose author has a token matched by the wildcard ``p``."""
    return S.wildcard_match(_articles(spark, tables_dir), "author", p)


def search_author_prefix(spark: SparkSession, tables_dir: str, p: str = "po") -> DataFrame:
    """Articles whose author has a token starting with ``p``."""
    return S.prefix_match(_articles(spark, tables_dir), "author", p)


def search_id_fuzzy(spark: SparkSession, tables_dir: str, term: str = "aac") -> DataFrame:
    """Articles whose ``id`` field has a token within a few edits of ``term``."""
    return S.fuzzy_match(_articles(spark, tables_dir), "id", term)


def search_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable articles whose keys are requested in the lookup table."""
    keys = read_table(spark, tables_dir, "article_lookups")
    return S.ids_match(_articles(spark, tables_dir), keys)


def search_required_excluded(spark: SparkSession, tables_dir: str, r: str = "zovenven", x: str = "grile") -> DataFrame:
    """Articles with required text ``r`` and none of ``x`` across the text fields."""
    return S.required_excluded(spark, _articles(spark, tables_dir), TEXT_FIELDS, r, x)


def search_bool(spark: SparkSession, tables_dir: str, m: str = "苯 鄿 marrine potarne", n: str = "grile",
                s: str = "zovenven", lo: str = "1") -> DataFrame:
    """Author must match ``m``, title must not match ``n``, should match ``s``; an id token must be >= ``lo``."""
    return S.bool_search(spark, _articles(spark, tables_dir), ("author", m), ("title", n), ("title", s), ("id", lo))


def article_search_page(spark: SparkSession, tables_dir: str, q: str = "zovenven", offset: int = 0,
                        size: int = 10) -> DataFrame:
    """One page of title-match hits with rank, score and title."""
    articles = searchable_articles(read_table(spark, tables_dir, "article_docs"), strings=["title"])
    hits = S.match(spark, articles, "title", q, keep=["title_string"])
    page = S.top_hits(hits, offset, size)
    return page.select("rank", "_id", "_score", F.col("title_string").alias("title")).orderBy("rank")


def article_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A search for each distinct tag of the articles: ``query_id`` and ``text``, both the tag."""
    docs = read_table(spark, tables_dir, "article_docs").filter(J.is_json_object(F.col("_source")))
    tags = J.as_string_list(J.parse_members(F.col("_source"), ["tags"])["tags"])
    return docs.select(F.explode(tags).alias("text")).filter("text is not null").distinct().select(F.col("text").alias("query_id"), "text")


def saved_search_pages(spark: SparkSession, tables_dir: str, queries: DataFrame | None = None, size: int = 10) -> DataFrame:
    """The best title hits of every search in a table (``query_id``, ``text``), by default one for each tag."""
    articles = searchable_articles(read_table(spark, tables_dir, "article_docs"), ["title"], strings=["title"])
    asked = article_tags(spark, tables_dir) if queries is None else queries
    pages = S.match_many(articles, "title", asked, size, keep=["title_string"])
    return pages.withColumnRenamed("title_string", "title")


def search_hit_documents(spark: SparkSession, tables_dir: str, q: str = "zovenven", includes: Sequence[str] = (),
                         excludes: Sequence[str] = (), offset: int = 0, size: int = 100) -> DataFrame:
    """One page of title-match hits as documents with only the fields asked for.

    No ``includes`` means all fields; a name in ``excludes`` is left out in any case.
    """
    page = article_search_page(spark, tables_dir, q, offset, size).select("rank", "_id", "_score")
    hits = page.join(read_table(spark, tables_dir, "article_docs").select("_id", "_source"), "_id")

    def asked_for(name: Column, _: Column) -> Column:
        wanted = name.isin(list(includes)) if includes else F.lit(True)
        return wanted & ~name.isin(list(excludes))

    fields = F.map_filter(J.field_map(F.col("_source")), asked_for)
    return hits.select("rank", "_id", "_score", fields.alias("fields")).orderBy("rank")


def search_whole_values(spark: SparkSession, tables_dir: str, field: str = "title",
                        terms: Sequence[str] = ("Potarri shapopa", "净蜉譩癛郿侪标")) -> DataFrame:
    """Articles where the whole value of ``field``, or one of its tags, is one of the terms."""
    docs = read_table(spark, tables_dir, "article_docs").filter(J.is_json_object(F.col("_source")))
    value = J.parse_members(F.col("_source"), [field])[field]
    values = J.as_string_list(value) if field == "tags" else F.array(J.as_text(value))
    return S.match_all(docs.filter(F.exists(values, lambda v: v.isin(list(terms)))))


def company_name_search(spark: SparkSession, tables_dir: str, q: str = "grile 有限公司", size: int = 100) -> DataFrame:
    """Top companies by BM25 of ``q`` over their name fields (best field counts)."""
    fields = ["obj_name", "the_enterprise_referred_to_as", "brand_name"]
    companies = C.cells_to_table(read_table(spark, tables_dir, "company_cells"), fields)
    hits = S.multi_match(spark, companies, fields, q, key="row_key", keep=["obj_name"])
    return S.top_hits(hits, 0, size, key="row_key").select("rank", "row_key", "obj_name", "_score").orderBy("rank")


# Reference SQL (DuckDB dialect) for the unscored searches; the tests compare them with the jobs.
SEARCH_MATCH_ALL_SQL = """
SELECT _id, 1.0 AS _score FROM article_docs
WHERE CASE WHEN json_valid(_source) THEN json_type(_source) = 'OBJECT' ELSE false END
"""

SEARCH_IDS_SQL = """
SELECT _id, 1.0 AS _score FROM article_docs
WHERE CASE WHEN json_valid(_source) THEN json_type(_source) = 'OBJECT' ELSE false END
  AND _id IN (SELECT _id FROM article_lookups WHERE _id IS NOT NULL)
"""
