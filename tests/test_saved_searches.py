"""Many searches in one job give the pages of as many single ones."""

from __future__ import annotations

from cellwright.plans import search as S


def test_each_page_equals_a_single_search(spark, odd):
    # Made-up queries: common and rare words, several words, repeated text, nothing to find.
    texts = ["zovenven", "Grile", "grile zovenven 净", "净 grile", "zovenven grile grile", "nowhere", "", None, " ?! ", "grile"]
    queries = spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(texts)], "query_id string, text string")
    got = S.saved_search_pages(spark, odd, queries, size=5).collect()
    want = []
    for i, text in enumerate(texts):
        page = S.article_search_page(spark, odd, text, size=5).collect() if text and text.strip(" ?!") else []
        want += [(f"q{i}", *r) for r in page]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 20


def test_default_searches_are_the_tags(spark, odd):
    tags = {r.text for r in S.article_tags(spark, odd).collect()}
    pages = S.saved_search_pages(spark, odd).collect()
    assert len(tags) > 10 and {r.query_id for r in pages} <= tags and max(r.rank for r in pages) <= 10
