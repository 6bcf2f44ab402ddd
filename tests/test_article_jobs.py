"""Jobs over articles, deals and company flags on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cellwright.plans import articles, companies, loads

CELLS = "row_key string, family string, qualifier string, value binary, ts long"
CHANGES = "seq long, op string, _id string, doc string, upsert_doc string, sent_at timestamp"


@pytest.fixture()
def tables(spark, scratch):
    docs = [("1", json.dumps({"title": "Ahorn", "id": "12", "classify": " 7", "view_count": "5", "post_date": 86400000, "tags": ["x", 1]}), 2),
            ("2", json.dumps({"title": 5, "id": "1.5", "classify": "abc", "post_date": "2020-02-30"}), 1),
            ("3", '{"title": "cut', 1), ("4", None, 1), ("5", "{}", 3), ("6", json.dumps({"id": "x99", "title": None, "author": "B"}), 1)]
    changes = [(1, " PUT", "1", '{"title": "New", "classify": 3}', None), (1, " PUT", "1", '{"title": "New", "classify": 3}', None),
               (2, "patch", "2", '{"author": null, "view_count": "+4"}', None), (3, "put", "9", None, None), (4, "delete", "1", None, None)]
    lookups = [(1, "1"), (2, "1"), (3, None), (4, "6"), (5, "none")]
    spark.createDataFrame(docs, "_id string, _source string, _version long").write.parquet(f"{scratch}/article_docs.parquet")
    spark.createDataFrame([(*c, dt.datetime(2024, 1, 1)) for c in changes], CHANGES).write.parquet(f"{scratch}/article_changes.parquet")
    spark.createDataFrame(lookups, "lookup_id long, _id string").write.parquet(f"{scratch}/article_lookups.parquet")
    return scratch


def test_typed_articles_and_report(spark, tables):
    got = {r["_id"]: r for r in articles.read_article_docs(spark, tables, out_dir=f"{tables}/out").collect()}
    assert set(got) == {"1", "2", "5", "6"}
    first = got["1"]
    assert (first.title, first.id, first.view_count, first.post_date, first._version) == ("Ahorn", "12", 5, dt.date(1970, 1, 2), 2)
    assert (got["2"].title, got["2"].classify, got["2"].post_date) == (None, None, None)
    assert [tuple(r) for r in spark.read.parquet(f"{tables}/out/report").collect()] == [(6, 4, 2)]
    assert {r["_id"] for r in spark.read.parquet(f"{tables}/out/quarantine").collect()} == {"3", "4"}


def test_articles_to_json_leaves_out_nulls(spark, tables):
    docs = {r["_id"]: json.loads(r[1]) for r in articles.articles_to_json(spark, tables).collect()}
    assert docs["6"] == {"id": "x99", "author": "B"}
    assert docs["1"]["title"] == "Ahorn" and "catid" not in docs["1"]


def test_payload_rows_keep_which_fields_were_set(spark, tables):
    rows = {r.seq: r for r in articles.change_payloads_to_rows(spark, tables).collect()}
    assert set(rows) == {1, 2} and rows[1].title == "New" and rows[1].classify == 3 and rows[1].set_fields == ["classify", "title"]
    assert rows[2].author is None and rows[2].view_count == 4 and rows[2].set_fields == ["author", "view_count"]


def test_greatest_numeric_id(spark, tables):
    assert articles.max_article_id_value(spark, tables).collect()[0][0] == 12.0


def test_only_requested_articles_are_stamped(spark, tables):
    at = dt.datetime(2024, 5, 1, tzinfo=dt.UTC)
    got = {r["_id"]: (r.title, r.stamped_at is not None) for r in articles.stamp_articles(spark, tables, "!", at).collect()}
    assert got == {"1": ("Ahorn!", True), "2": (None, False), "3": (None, False), "4": (None, False), "5": (None, False), "6": (None, True)}


def test_puts_are_appended_and_earlier_files_stay(spark, tables):
    first = articles.append_article_puts(spark, tables, f"{tables}/target")
    files = set(first.inputFiles())
    assert [tuple(r) for r in first.collect()] == [("1", '{"title": "New", "classify": 3}', 1)]
    again = articles.append_article_puts(spark, tables, f"{tables}/target")
    assert again.count() == 2 and files < set(again.inputFiles())


def test_deals_are_keyed_by_site_and_code(spark, scratch):
    lines = ["s1@2x@nut@5@eur@2020-01-01", "s1@2x@bolt@@usd@2020-01-02", "s12@x@pin@1@eur@d", "alone", "s2@y@four@9"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.parquet(f"{scratch}/deal_lines.parquet")
    got = {r.row_key: bytes(r.value).decode() for r in loads.deal_lines_to_cells(spark, scratch).collect()}
    assert got == {"s12x": "pin:1:eur:d", "s2y": "four:9::"}


def test_companies_named_by_people_are_flagged(spark, scratch):
    def cells(name, *rows):
        spark.createDataFrame([(k, "info", q, bytearray(v.encode()), 1) for k, q, v in rows], CELLS).write.parquet(f"{scratch}/{name}.parquet")

    cells("company_cells", ("a", "id", "k1"), ("b", "id", "k2"), ("c", "obj_name", "no id"), ("d", "id", "z"))
    cells("person_cells", ("p", "company_id", "k1"), ("q", "company_id", "k1"), ("r", "company_id", "z"), ("s", "name", "x"))
    got = companies.flag_companies_by_person(spark, scratch, key_part="k", out_dir=f"{scratch}/flags").collect()
    assert sorted((r.row_key, r.company_flag) for r in got) == [("a", 1), ("b", 0)]
