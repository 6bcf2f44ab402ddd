"""Number, date, text and JSON expressions against fixed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellwright.functions import dates, numbers, text
from cellwright.functions import json as J
from cellwright.sources.documents import doc_scan


def _col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_lenient_integer_cases(spark):
    cases = {"12": 12, " 12 ": 12, "1.9": 1, "1.": None, "12\u0085": None, "12\n": 12, "+1": 1, "01": 1, "-1.9": -1, ".5": None, "1e3": None,
             "abc": None, "true": None, "": None, "3000000000": None, None: None, "１２": None}
    df = _col(spark, list(cases))
    got = {r["v"]: r["n"] for r in df.select("v", numbers.lenient_integer(F.col("v"), "int").alias("n")).collect()}
    assert got == cases
    defaults = df.select(numbers.cast_with_default(F.col("v"), "int").alias("d")).collect()
    assert [r["d"] for r in defaults] == [0 if v is None else v for v in cases.values()]


def test_epoch_or_zero_keeps_epochs(spark):
    df = _col(spark, ["1262275200000", "1998", "2020-02-24 21:21:21", None])
    assert [r[0] for r in df.select(numbers.epoch_or_zero(F.col("v"))).collect()] == [1262275200000, 1998, 0, 0]


MIXED = ["-28800000", "1599926400000", "-86428800000", "951753600000", "1709136000000", "2017-07-08 09:10:11"]


@pytest.mark.parametrize(
    "tz,expected",
    [
        ("Asia/Shanghai", ["1970-01-01", "2020-09-13", "1967-04-07", "2000-02-29", "2024-02-29", "2017-07-08"]),
        ("UTC", ["1969-12-31", "2020-09-12", "1967-04-06", "2000-02-28", "2024-02-28", "2017-07-08"]),
    ],
)
def test_normalize_date_string_in_two_zones(spark, tz, expected):
    df = _col(spark, MIXED)
    got = [r[0] for r in df.select(dates.normalize_date_string(F.col("v"), tz)).collect()]
    assert got == expected


def test_date_edge_cases_utc(spark):
    df = _col(spark, ["1998", "-1", "junk", "", None, "2020/02/24", "2020-02-30", " 2020-01-02 ",
                      "2021-03-04T05:06:07.123456789", "99999999999999999999"])
    rows = df.select(
        dates.normalize_date_string(F.col("v")).alias("d"),
        dates.normalize_timestamp_string(F.col("v")).alias("s"),
    ).collect()
    assert [r["d"] for r in rows] == ["1970-01-01", "1970-01-01", None, None, None, None, None, "2020-01-02",
                                      "2021-03-04", None]
    assert rows[0]["s"] == "1970-01-01 00:00:01.0000"
    assert rows[8]["s"] == "2021-03-04 05:06:07.1234"


def test_timestamp_text_shanghai_midnight(spark):
    df = _col(spark, MIXED[:5])
    got = [r[0] for r in df.select(dates.normalize_timestamp_string(F.col("v"), "Asia/Shanghai")).collect()]
    assert all(s.endswith("00:00:00.0000") for s in got)


def test_typed_date_and_epoch_millis(spark):
    df = _col(spark, ["1262275200000"])
    row = df.select(
        dates.normalize_date_typed(F.col("v"), "Asia/Shanghai").alias("sh"),
        dates.normalize_date_typed(F.col("v"), "UTC").alias("utc"),
        dates.date_to_epoch_millis(dates.normalize_date_typed(F.col("v"), "Asia/Shanghai"), "Asia/Shanghai").alias("ms"),
    ).first()
    assert row["sh"] == dt.date(2010, 1, 1) and row["utc"] == dt.date(2009, 12, 31)
    assert row["ms"] == 1262275200000


def test_reformat_datetime_partial_text(spark):
    df = _col(spark, ["1998", "2020-02", "2020-02-24 21:21", "2020-02-24T21:21:21.5", "12345", "2020-13-01", None])
    got = [r[0] for r in df.select(dates.reformat_datetime(F.col("v"))).collect()]
    assert got == ["1998-01-01 00:00:00", "2020-02-01 00:00:00", "2020-02-24 21:21:00", "2020-02-24 21:21:21",
                   None, None, None]


def test_tokens_split_han_and_words(spark):
    df = _col(spark, ["Hello 林晓舟, it's 3.14!", None, ""])
    got = [r[0] for r in df.select(text.tokens(F.col("v"))).collect()]
    assert got == [["hello", "林", "晓", "舟", "it", "s", "3", "14"], None, []]


def test_like_pattern_escapes_literals():
    assert text.like_pattern("林*") == "林%"
    assert text.like_pattern("a?%_\\") == "a_\\%\\_\\\\"


def test_json_members_by_type(spark):
    # Made-up documents, some deliberately truncated or not objects.
    df = _col(spark, ['{"a": 54, "b": "x", "c": null, "d": true, "e": ["p", 1, "q"], "f": {"z": 1}}',
                      '{"a": "85"', "{}", None, "[1]", '{"a": 1, "a": 2}', '{"a": " 7"}'])
    p = J.parse_members(F.col("v"), ["a", "b", "c", "d", "e", "f"])
    rows = df.select(
        J.is_json_object(F.col("v")).alias("obj"),
        J.as_text(p["a"]).alias("a"), J.as_text(p["b"]).alias("b"), J.as_text(p["c"]).alias("c"),
        J.as_text(p["d"]).alias("d"), J.as_string_list(p["e"]).alias("e"), J.as_text(p["f"]).alias("f"),
        J.as_integer(p["a"]).alias("ai"),
    ).collect()
    assert [r["obj"] for r in rows] == [True, False, True, False, False, True, True]
    assert (rows[0]["a"], rows[0]["b"], rows[0]["c"], rows[0]["d"], rows[0]["e"], rows[0]["f"]) == (
        "54", "x", None, None, ["p", "q"], None)
    assert rows[5]["a"] == "2" and rows[6]["ai"] is None and rows[0]["ai"] == 54


def test_field_map_keeps_last_repeat(spark):
    # Made-up documents: a repeated member name and a non-JSON string.
    df = _col(spark, ['{"a": 1, "b": [1, "x"], "a": "y", "c": true, "d": null}', "oops"])
    rows = df.select(J.field_map(F.col("v")).alias("m")).collect()
    assert rows[0]["m"] == {"a": "y", "b": '[1,"x"]', "c": "true", "d": None}
    assert rows[1]["m"] is None


def test_no_result_depends_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = _col(spark, ["2020-03-08 02:30:00", "2020-01-01 12:00:60", "2020-01-01\n"])
        rows = df.select(dates.normalize_timestamp_string(F.col("v")), dates.reformat_datetime(F.col("v"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [("2020-03-08 02:30:00.0000", "2020-03-08 02:30:00"), (None, None),
                                        ("2020-01-01 00:00:00.0000", "2020-01-01 00:00:00")]


def test_only_whole_json_objects_and_true_integers(spark):
    texts = ['{"a":1}', "{'a': 1}", '{"a":1} x', '{"a":1},{"a":2}', "[1]", "", None, '{"a":1,"a":2}']
    got = [r[0] for r in _col(spark, texts).select(J.is_json_object(F.col("v"))).collect()]
    assert got == [True, False, False, False, False, False, False, True]
    values = ['{"a":54}', '{"a":54.0}', '{"a":"85"}', '{"a":"85\\n"}', '{"a":"+7"}']
    member = J.parse_members(F.col("v"), ["a"])["a"]
    got = _col(spark, values).select(J.as_integer(member), J.as_json_integer(member)).collect()
    assert [tuple(r) for r in got] == [(54, 54), (None, None), (85, None), (None, None), (7, None)]


def test_each_document_is_parsed_once(spark):
    plan = doc_scan(_col(spark, ["{}"]).select(F.lit("1").alias("_id"), F.col("v").alias("_source")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant") <= 12 and plan.count("from_json(StructField(catid") == 1
