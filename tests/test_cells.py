"""Cell versions, encodings, round trips, sorted export and loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwright.sources.sinks import write_overwrite
from cellwright.operators import cells as C
from cellwright.plans import companies as P
from cellwright.plans import loads as L


def test_newest_version_wins_and_ties_go_to_greater_bytes(spark):
    cells = spark.createDataFrame(
        [("k", "info", "q", bytearray(b"\x01"), 5), ("k", "info", "q", bytearray(b"\xff"), 5),
         ("k", "info", "q", bytearray(b"\x7f"), 5), ("k", "info", "q", bytearray(b"zz"), 4),
         ("k", "info", "q", bytearray(b"\x01"), 5)],
        C.CELL_COLUMNS,
    )
    row = C.latest_cells(cells).first()
    assert bytes(row["value"]) == b"\xff" and row["ts"] == 5


def test_typed_rows_encode_to_big_endian_cells(spark):
    rows = [("110", " k9  ~~ 河流 ……！", 1, 70000000001), ("120", "north 风 | 桥", -1, -5000000007),
            ("130", "松果", 1, 42)]
    df = spark.createDataFrame(rows, "rowkey string, name string, id int, money long")
    cells = C.table_to_cells(df, "rowkey", "info", 7)
    got = {(r["row_key"], r["qualifier"]): bytes(r["value"]).hex().upper() for r in cells.collect()}
    assert len(got) == 9
    assert got[("110", "id")] == "00000001" and got[("120", "id")] == "FFFFFFFF"
    assert got[("110", "money")] == "000000104C533C01" and got[("130", "name")] == "E69DBEE69E9C"
    back = C.cells_to_table(cells, ["id", "money"], decode="binary")
    dec = back.select("row_key", C.decode_int(F.col("id")).alias("id"), C.decode_long(F.col("money")).alias("m"))
    assert {r["row_key"]: (r["id"], r["m"]) for r in dec.collect()} == {
        "110": (1, 70000000001), "120": (-1, -5000000007), "130": (1, 42)}


def test_other_types_are_rejected_before_the_job(spark):
    df = spark.createDataFrame([("a", 1.5)], "k string, x double")
    with pytest.raises(TypeError):
        C.table_to_cells(df, "k", "info", 1)
    with pytest.raises(TypeError):
        C.table_to_cells(spark.createDataFrame([(1, "x")], "k int, v string"), "k", "info", 1)


def test_null_writes_no_cell_and_empty_string_does(spark):
    df = spark.createDataFrame([("a", None, ""), ("b", None, None)], "k string, x string, y string")
    cells = C.table_to_cells(df, "k", "info", 1)
    assert [(r["row_key"], r["qualifier"], bytes(r["value"])) for r in cells.collect()] == [("a", "y", b"")]


def test_recode_then_decode_gives_the_table_minus_empty_rows(spark, odd):
    table = P.decode_company_table(spark, odd)
    cells = C.table_to_cells(table, "row_key", "info", 1)
    again = C.cells_to_table(cells, P.COMPANY_QUALIFIERS)
    non_empty = table.filter(F.size(F.array_compact(F.array(*P.COMPANY_QUALIFIERS))) > 0)

    def digests(df):
        return {r[0] for r in df.select(F.sha2(F.to_json(F.struct(*df.columns)), 256)).collect()}

    assert digests(again) == digests(non_empty) and again.count() == non_empty.count()


def test_decoding_does_not_depend_on_partitioning(spark, odd):
    cells = spark.read.parquet(f"{odd}/company_cells.parquet")
    a = C.cells_to_table(cells, P.COMPANY_QUALIFIERS)
    b = C.cells_to_table(cells.repartition(13), P.COMPANY_QUALIFIERS)

    def digests(df):
        return sorted(r[0] for r in df.select(F.sha2(F.to_json(F.struct(*df.columns)), 256)).collect())

    assert digests(a) == digests(b) and a.count() == cells.select("row_key").distinct().count()


def test_sorted_export_files_follow_byte_order(spark, odd, scratch):
    out = f"{scratch}/export"
    returned = L.sorted_company_cell_export(spark, odd, out_dir=out, num_partitions=5)
    import glob

    import pyarrow.parquet as pq

    keys = []
    for f in sorted(glob.glob(f"{out}/part-*.parquet")):
        t = pq.read_table(f, columns=["row_key", "family", "qualifier"]).to_pylist()
        keys += [(r["row_key"].encode(), r["family"].encode(), r["qualifier"].encode()) for r in t]
    assert keys == sorted(keys) and len(keys) == len(set(keys))
    assert [tuple(x.encode() for x in r) for r in returned.select(*C.CELL_KEY).collect()] == keys


def test_merge_is_idempotent_and_new_cells_win(spark, odd, scratch):
    a = L.merge_phone_cells(spark, odd, out_dir=f"{scratch}/a")
    b = L.merge_phone_cells(spark, odd, out_dir=f"{scratch}/b")
    assert a.exceptAll(b).count() == 0
    phones = C.latest_cells(spark.read.parquet(f"{odd}/phone_cells.parquet"))
    merged = a.join(phones.select(*C.CELL_KEY, F.col("value").alias("pv")), C.CELL_KEY)
    assert merged.filter(F.col("value") != F.col("pv")).count() == 0
    assert merged.filter(F.col("ts") != P.DEFAULT_LOAD_TS).count() == 0


def test_contact_lines_later_line_wins(spark, scratch):
    # Made-up feed lines: a header, a short line, a blank line, a repeated key and a trailing CR.
    lines = spark.createDataFrame([("key,name,age",), ("1,a,10",), ("2,b",), ("",), ("1,c,",), ("3,d,5,x\r",)], "value string")
    path = f"{scratch}/lines.parquet"
    lines.coalesce(1).write.parquet(path)
    cells = L.lines_to_cells(spark.read.parquet(path), ",", ["name", "age"], 9)
    got = {(r["row_key"], r["qualifier"]): bytes(r["value"]).decode() for r in cells.collect()}
    assert got == {("key", "name"): "name", ("key", "age"): "age", ("1", "name"): "c", ("1", "age"): "",
                   ("2", "name"): "b", ("3", "name"): "d", ("3", "age"): "5"}


def test_loads_into_one_store_add_up(spark, scratch):
    store = f"{scratch}/store"
    for ts, key in ((1, "a"), (3, "b"), (2, "c")):
        rows = [("x", "info", "q", bytearray(key.encode()), ts), (key, "info", "q", bytearray(b"1"), ts)]
        load = L.load_cells(spark, spark.createDataFrame(rows, C.CELL_COLUMNS), store)
        assert load.count() == 2
    got = {r["row_key"]: bytes(r["value"]) for r in L.read_store(spark, store).collect()}
    assert got == {"x": b"b", "a": b"1", "b": b"1", "c": b"1"}


def test_article_and_contact_loads_keep_earlier_cells(spark, odd, scratch):
    first = L.contact_lines_to_cells(spark, odd, store=f"{scratch}/s")
    other = L.bulk_load_article_cells(spark, odd, store=f"{scratch}/s")
    L.contact_lines_to_cells(spark, odd, store=f"{scratch}/s")
    keys = first.select(*C.CELL_KEY).union(other.select(*C.CELL_KEY)).distinct()
    assert L.read_store(spark, f"{scratch}/s").select(*C.CELL_KEY).exceptAll(keys).count() == 0
    assert L.read_store(spark, f"{scratch}/s").count() == keys.count()


def test_no_spelling_of_an_input_is_overwritten(spark, scratch):
    path = f"{scratch}/t/in put"
    spark.range(5).write.parquet(path)
    for target in (path, f"{path}/", f"file:{path}", f"file://{path}", f"{scratch}/t", f"file:{scratch}/t"):
        with pytest.raises(ValueError, match="refusing"):
            write_overwrite(spark.read.parquet(path).filter("id > 2"), target)
    assert spark.read.parquet(path).count() == 5
    write_overwrite(spark.read.parquet(path), f"{path}2")


def test_quarantine_reasons(spark):
    # Made-up cells, one for each way to fail, one that fails twice and one that passes.
    cells = [("a", "meta", "name", b"x", 1), ("b", "info", "none", b"x", 1), ("c", "info", "name", b"\xff", 1),
             ("d", "meta", "name", b"\xff", 1), ("e", "info", "name", b"x", 1), ("e", "info", "name", b"x", 1)]
    checked = C.checked_cells(spark.createDataFrame([(*c[:3], bytearray(c[3]), c[4]) for c in cells], ", ".join(
        ["row_key string", "family string", "qualifier string", "value binary", "ts long"])), ["name"])
    assert {r["row_key"]: r["reasons"] for r in checked.collect()} == {
        "a": ["other_family"], "b": ["unknown_qualifier"], "c": ["not_utf8"], "d": ["other_family", "not_utf8"], "e": []}
