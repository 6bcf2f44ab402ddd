"""Search operators on a small hand-made corpus and BM25 against a Python model."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cellwright.operators import search as S
from cellwright.plans import search as SJ
from cellwright.sources.documents import searchable_articles
from tests import brute

# A made-up five-article corpus with Han and Latin text.
CORPUS = [
    ("1", {"author": "林晓舟", "title": "晨雾", "id": "1", "classify": 5}),
    ("2", {"author": "林晓舟", "title": "秋江水", "id": "2", "classify": 40}),
    ("3", {"author": "林青石", "title": "雪", "id": "abc", "classify": 41}),
    ("4", {"author": "qqq", "title": "林晓舟", "id": "aca", "classify": 100}),
    ("5", {"author": "林晓舟", "title": None, "id": "5", "classify": None}),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, json.dumps(v, ensure_ascii=False), 1) for k, v in CORPUS] + [("6", '{"title": "雪', 1)]
    raw = spark.createDataFrame(rows, "_id string, _source string, _version long")
    return searchable_articles(raw).cache()


def _ids(df):
    return sorted(r["_id"] for r in df.collect())


def test_match_all_skips_unreadable(docs):
    assert _ids(S.match_all(docs)) == ["1", "2", "3", "4", "5"]


def test_match_and_multi_match(spark, docs):
    assert _ids(S.match(spark, docs, "title", "雪")) == ["3"]
    assert _ids(S.multi_match(spark, docs, ["author", "title"], "林晓舟晨雾")) == ["1", "2", "3", "4", "5"]
    assert _ids(S.match(spark, docs, "title", "")) == []


def test_terms_are_not_analysed(docs):
    assert _ids(S.terms_match(docs, "title", ["林晓舟", "晨雾"])) == []
    assert _ids(S.terms_match(docs, "title", ["晨", "Xu", "雪"])) == ["1", "3"]


def test_range_wildcard_prefix_fuzzy_ids(spark, docs):
    raw = spark.createDataFrame([(k, json.dumps(v, ensure_ascii=False), 1) for k, v in CORPUS],
                                "_id string, _source string, _version long")
    from cellwright.functions import json as J

    classify = J.as_integer(J.parse_members(F.col("_source"), ["classify"])["classify"])
    assert _ids(S.range_match(raw, classify, 1, 40)) == ["1", "2"]
    assert _ids(S.wildcard_match(docs, "author", "林*")) == ["1", "2", "3", "5"]
    assert _ids(S.wildcard_match(docs, "author", "%")) == []
    assert _ids(S.prefix_match(docs, "author", "林")) == ["1", "2", "3", "5"]
    assert _ids(S.fuzzy_match(docs, "id", "aac")) == ["3", "4"]
    keys = spark.createDataFrame([("1",), ("2",), ("4",), ("9",), (None,)], "_id string")
    assert _ids(S.ids_match(docs, keys)) == ["1", "2", "4"]


def test_required_excluded_and_bool(spark, docs):
    assert _ids(S.required_excluded(spark, docs, ["author", "title", "id"], "林晓舟", "qqq")) == ["1", "2", "3", "5"]
    hits = S.bool_search(spark, docs, ("author", "林晓舟"), ("title", "秋江水"), ("title", "晨雾"), ("id", "1"))
    ranked = S.top_hits(hits, 0, 10).orderBy("rank").collect()
    assert [r["_id"] for r in ranked][0] == "1" and sorted(r["_id"] for r in ranked) == ["1", "3", "5"]


def test_bm25_matches_python_model(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/article_docs.parquet")
    articles = searchable_articles(raw)
    titles = {r["_id"]: brute.tokens(r["title"]) for r in articles.select("_id", "title").collect()}
    for q in ["grile", "zovenven potarri", "淨 grile"]:
        expected = brute.bm25(titles, brute.tokens(q))
        got = {r["_id"]: r["_score"] for r in S.match(spark, articles, "title", q).collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_search_page_ranks_and_pages(spark, sf001):
    page1 = SJ.article_search_page(spark, sf001, q="zovenven", offset=0, size=5).collect()
    page2 = SJ.article_search_page(spark, sf001, q="zovenven", offset=5, size=5).collect()
    assert [r["rank"] for r in page1] == [1, 2, 3, 4, 5] and [r["rank"] for r in page2] == [6, 7, 8, 9, 10]
    scores = [round(r["_score"], 6) for r in page1 + page2]
    assert scores == sorted(scores, reverse=True)


def test_bool_score_is_must_plus_should(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/article_docs.parquet")
    articles = searchable_articles(raw)
    rows = articles.select("_id", "author", "title", "id").collect()
    authors = {r["_id"]: brute.tokens(r["author"]) for r in rows}
    titles = {r["_id"]: brute.tokens(r["title"]) for r in rows}
    m, n, s = "苯 鄿 marrine potarne", "grile", "zovenven"
    bm_a, bm_t = brute.bm25(authors, brute.tokens(m)), brute.bm25(titles, brute.tokens(s))
    expected = {}
    for r in rows:
        k = r["_id"]
        if k in bm_a and not set(titles[k]) & set(brute.tokens(n)) and any(t >= "1" for t in brute.tokens(r["id"])):
            expected[k] = bm_a[k] + bm_t.get(k, 0.0)
    got = {r["_id"]: r["_score"] for r in SJ.search_bool(spark, sf001, m, n, s, "1").collect()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_company_name_search_matches_model(spark, sf001):
    from cellwright.operators import cells as C

    fields = ["obj_name", "the_enterprise_referred_to_as", "brand_name"]
    table = C.cells_to_table(spark.read.parquet(f"{sf001}/company_cells.parquet"), fields).collect()
    q = brute.tokens("grile 有限公司")
    per_field = [brute.bm25({r["row_key"]: brute.tokens(r[f]) for r in table}, q) for f in fields]
    best = {}
    for scores in per_field:
        for k, v in scores.items():
            best[k] = max(best.get(k, 0.0), v)
    top = sorted(best.items(), key=lambda kv: (-round(kv[1], 6), kv[0].encode()))[:100]
    got = SJ.company_name_search(spark, sf001, q="grile 有限公司").orderBy("rank").collect()
    assert [r["row_key"] for r in got] == [k for k, _ in top]
    assert [r["rank"] for r in got] == list(range(1, len(top) + 1))
